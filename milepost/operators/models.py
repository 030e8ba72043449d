"""Models fitted to the outputs: mode choice, trip time, trip generation and the volume-delay curve."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from milepost.functions.hourly import free_flow_seconds, hourly_columns
from milepost.functions.residents import at_school, at_university, is_employed
from milepost.functions.sql import inline_rows
from milepost.functions.trips import is_goods_vehicle
from milepost.operators.demographics import count_by_region, build_zone_name_lookup
from milepost.operators.links import (
    HAS_CAPACITY,
    NULLABLE_CELL,
    LINK_KEY,
    RAW_CELL,
    group_by_profile,
    aggregate_link_variants,
    select_profiles,
)
from milepost.operators.report import union_by_name
from milepost.operators.skew import plan_join_salting, salted_join
from milepost.operators.trips import area_columns, get_valid_trips
from milepost.settings import DEFAULTS, HOURS, ReportSettings
from milepost.workspace import materialize

_NUM_HASHED_FEATURES = 1 << 14

# Training stops when the loss converges within the tolerance. maxIter is only a safeguard against non-convergence.
_UNTIL_SETTLED = {"tol": 1e-5, "maxIter": 1000}

# Log-scale distance buckets in steps of about 65%, from under 100 m to over 100 km.
_DISTANCE_CLASS = "int(2 * ln(least(greatest(metres, 100), 1e5)))"

# Distance added to every trip to account for the fixed time spent setting off and parking.
_ACCESS_METRES = 300


def _with_hashed_features(
    df: DataFrame, terms: list[tuple[str, ...]], numeric_cols: tuple[str, ...] = ()
) -> DataFrame:
    """Add sparse ``features``: an indicator for each term's combination of values, plus ``numeric_cols``.

    Feature hashing avoids a pass to build a vocabulary and needs no special handling of null or unseen values.
    """
    categorical_cols = {
        "_by_".join(("term", *term)): F.expr(
            " || '|' || ".join(f"coalesce(string({name}), '')" for name in term)
        )
        for term in terms
    }
    hasher = FeatureHasher(
        numFeatures=_NUM_HASHED_FEATURES,
        inputCols=[*categorical_cols, *numeric_cols],
        outputCol="features",
    )
    return hasher.transform(df.withColumns(categorical_cols))


def _materialize_training_cells(
    training_df: DataFrame, scenario: str
) -> tuple[DataFrame, int]:
    """Materialize the aggregated training rows, which the optimiser reads repeatedly, and count their trips."""
    training_df = materialize(training_df, "training-cells")
    trip_count = training_df.agg(F.sum("weight")).first()[0]
    if not trip_count:
        raise ValueError(f"Scenario {scenario!r} has no trips to learn from")
    return training_df, trip_count


def _require_convergence(
    model: LogisticRegressionModel | LinearRegressionModel,
) -> None:
    if model.summary.totalIterations >= model.getMaxIter():
        raise ArithmeticError(
            f"The fit has not converged in {model.getMaxIter()} iterations"
        )


def predict_mode_choice(
    trips: DataFrame, base: str, future: str, settings: ReportSettings = DEFAULTS
) -> DataFrame:
    """Predict each future trip's probability of every reported mode group, using a model trained on the base.

    Fits a multinomial logit on distance, purpose, period, and origin and destination areas. Trips with identical
    values are aggregated into one weighted row, so the trip log is read once and its size does not slow the iterations.
    """
    mode_groups = list(settings.trip_modes)
    feature_cols = [
        "distance_class",
        "end_activity_type",
        "period",
        *area_columns(settings.boundaries),
    ]
    prepared_trips = (
        get_valid_trips(trips, settings)
        .filter(F.col("mode_group").isin(mode_groups))
        .withColumn("distance_class", F.expr(_DISTANCE_CLASS))
        .withColumn(
            "label", F.array_position(F.lit(mode_groups), F.col("mode_group")) - 1
        )
    )

    def with_features(df: DataFrame) -> DataFrame:
        with_trend = df.withColumn(
            "distance_trend", F.expr("coalesce(distance_class - 16, 0) / 2")
        )
        return _with_hashed_features(
            with_trend, [(name,) for name in feature_cols], ("distance_trend",)
        )

    observed = (
        prepared_trips.filter(F.col("scenario") == base)
        .groupBy(*feature_cols, "label")
        .agg(F.count("*").alias("weight"))
    )
    training_df, trip_count = _materialize_training_cells(observed, base)
    # Add one pseudo-observation per mode group so that groups absent from the base get a non-zero probability.
    prior = trips.sparkSession.range(0, len(mode_groups), numPartitions=1).selectExpr(
        "id AS label", "1L AS weight"
    )
    model = LogisticRegression(
        family="multinomial",
        weightCol="weight",
        regParam=2 / trip_count,
        standardization=False,
        **_UNTIL_SETTLED,
    ).fit(with_features(union_by_name(training_df, prior)))
    _require_convergence(model)
    predictions = model.transform(
        with_features(prepared_trips.filter(F.col("scenario") == future))
    )
    return predictions.withColumn(
        "chances", vector_to_array(F.col("probability"))
    ).select(
        "trip_id",
        "mode_group",
        *(
            F.col("chances")[label].alias(f"p_{group}")
            for label, group in enumerate(mode_groups)
        ),
    )


def predict_trip_time(
    trips: DataFrame, base: str, future: str, settings: ReportSettings = DEFAULTS
) -> DataFrame:
    """Return each future trip's actual duration and the duration predicted from base scenario speeds.

    Fits a ridge regression of log seconds per metre on mode, its interactions with distance, period and council,
    and the origin and destination zones. Trips with identical features are aggregated into one weighted row.
    """
    mode_col = "longest_distance_mode"
    interactions = [
        (mode_col, name)
        for name in ("distance_class", "period", "end_regional_council")
    ]
    terms = [(mode_col,), *interactions, ("start_sa2",), ("end_sa2",)]
    prepared_trips = get_valid_trips(trips, settings).selectExpr(
        "*",
        f"{_DISTANCE_CLASS} AS distance_class",
        f"ln(least(greatest(metres, 0), 1e8) + {_ACCESS_METRES}) AS log_metres",
    )
    observed = (
        prepared_trips.filter(F.col("scenario") == base)
        .groupBy(*dict.fromkeys(name for term in terms for name in term))
        .agg(
            F.expr("avg(log1p(trav_seconds) - log_metres) AS label"),
            F.count("*").alias("weight"),
        )
    )
    training_df, trip_count = _materialize_training_cells(observed, base)
    model = LinearRegression(
        solver="l-bfgs",
        weightCol="weight",
        regParam=2 / trip_count,
        standardization=False,
        **_UNTIL_SETTLED,
    ).fit(_with_hashed_features(training_df, terms))
    _require_convergence(model)
    return model.transform(
        _with_hashed_features(prepared_trips.filter(F.col("scenario") == future), terms)
    ).selectExpr(
        "trip_id",
        mode_col,
        "trav_seconds AS actual_seconds",
        "greatest(expm1(prediction + log_metres), 0D) AS predicted_seconds",
    )


def fit_trip_generation(
    trips: DataFrame,
    persons: DataFrame,
    zones: DataFrame,
    settings: ReportSettings = DEFAULTS,
) -> DataFrame:
    """Regress zone-level work trips on employed residents, and education trips on students, per scenario."""
    residents = count_by_region(
        persons,
        {"sa2": build_zone_name_lookup(zones)},
        ["sa2"],
        work=is_employed(),
        education=at_school() | at_university(),
    )
    departures = (
        get_valid_trips(trips, settings)
        .filter(
            F.col("end_activity_type").isin("work", "education")
            & ~is_goods_vehicle(settings)
        )
        .groupBy(
            "scenario",
            F.col("end_activity_type").alias("purpose"),
            F.col("start_sa2").alias("sa2"),
        )
        .agg(F.count("*").alias("trips"))
    )
    # Each regression has one observation per named map zone.
    window = Window.partitionBy("scenario", "purpose")
    slope = F.regr_slope("trips", "residents").over(window)
    intercept = F.regr_intercept("trips", "residents").over(window)
    return (
        residents.filter("region IS NOT NULL")
        .withColumnRenamed("region", "sa2")
        .unpivot(["scenario", "sa2"], ["work", "education"], "purpose", "residents")
        .join(departures, ["scenario", "purpose", "sa2"], "left")
        .fillna({"trips": 0})
        .withColumns(
            {"slope": slope, "predicted": intercept + slope * F.col("residents")}
        )
    )


def fit_volume_delay(
    links: DataFrame, volumes: DataFrame, times: DataFrame, min_points: int
) -> DataFrame:
    """Fit ``seconds = free * (1 + alpha * (volume / capacity) ** beta)`` per council by log-log regression.

    A data point is a link-hour at half capacity or more that is slower than the link's fastest hour. Duplicate time
    and link rows become weights rather than extra points. Central moments keep the slope numerically stable when
    the volume/capacity ratios barely differ.
    """
    council_key = ["scenario", "regional_council"]
    # Spark has no weighted variance or covariance, so aggregate points of equal weight first.
    moments = (
        _build_delay_points(links, volumes, times)
        .groupBy(*council_key, "weight")
        .agg(
            F.expr("sum(weight) AS n"),
            *(
                F.expr(f"{stat}(x) AS {stat}_x")
                for stat in ("min", "max", "avg", "var_pop")
            ),
            F.expr("avg(y) AS avg_y"),
            F.expr("covar_pop(x, y) AS covariance"),
        )
    )
    window = Window.partitionBy(*council_key)
    means = {
        name: F.sum(F.expr(f"n * avg_{name}")).over(window) / F.sum("n").over(window)
        for name in ("x", "y")
    }
    return (
        moments.withColumns(means)
        .groupBy(*council_key, "x", "y")
        .agg(
            F.expr("sum(n) AS points"),
            F.expr("min(min_x) < max(max_x) AS varies"),
            F.expr("sum(n * (var_pop_x + (avg_x - x) * (avg_x - x))) AS xx"),
            F.expr("sum(n * (covariance + (avg_x - x) * (avg_y - y))) AS xy"),
        )
        .filter(F.col("points") >= min_points)
        .withColumn("beta", F.expr("if(varies, try_divide(xy, xx), NULL)"))
        .selectExpr(*council_key, "points", "exp(y - beta * x) AS alpha", "beta")
    )


def _build_delay_points(
    links: DataFrame, volumes: DataFrame, times: DataFrame
) -> DataFrame:
    """Return each link-hour's log volume/capacity ratio ``x``, mean log delay ``y`` and point count ``weight``."""
    valid_links = links.filter(f"{HAS_CAPACITY} AND regional_council IS NOT NULL")
    link_variants = aggregate_link_variants(valid_links, "regional_council", "capacity")
    volume_profiles = select_profiles(volumes, "volume", NULLABLE_CELL)
    # The logarithm is null for an hour that is no slower than the fastest.
    log_delay = f"ln({NULLABLE_CELL} / free_seconds - 1)"
    delays = group_by_profile(
        times.withColumn("free_seconds", free_flow_seconds(RAW_CELL)), LINK_KEY
    ).agg(
        *hourly_columns(f"count({log_delay}) AS delays_{{h}}"),
        *hourly_columns(f"sum({log_delay}) AS delay_{{h}}"),
    )
    [salting] = plan_join_salting(
        [(link_variants, LINK_KEY), (volume_profiles, LINK_KEY)], fan_out=len(HOURS)
    )
    volume_delays = salted_join(
        volume_profiles, delays, LINK_KEY, hot_left=salting.right
    )
    hourly_rows_sql = inline_rows(
        {name: f"{name}_{hour}" for name in ("volume", "delays", "delay")}
        for hour in HOURS
    )
    return (
        salted_join(link_variants, volume_delays, LINK_KEY, "inner", *salting)
        .selectExpr(
            "scenario", "regional_council", "capacity", "link_rows", hourly_rows_sql
        )
        .filter("volume >= capacity / 2 AND delays > 0")
        .selectExpr(
            "*",
            "ln(volume / capacity) AS x",
            "delay / delays AS y",
            "delays * link_rows AS weight",
        )
    )
