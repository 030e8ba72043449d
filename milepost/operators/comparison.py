"""Compare long-format reports across scenarios."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from milepost.operators.report import REPORT_KEY

# Relative tolerance: smaller changes are treated as floating-point error caused by summation order.
NOISE = 1e-9


def pivot_scenarios(report: DataFrame, scenarios: Sequence[str]) -> DataFrame:
    """Pivot the report to one value column per scenario, keeping only keys present in all scenarios.

    Key matching is null-safe, and a key with a null value counts as present. Requires one shuffle regardless of
    the number of scenarios.
    """
    value_columns = [
        F.max(F.when(F.col("scenario") == name, F.col("value"))).alias(name)
        for name in scenarios
    ]
    return (
        _aggregate_by_report_key(report, scenarios, *value_columns)
        .filter(F.col("_scenarios") == len(scenarios))
        .drop("_scenarios")
    )


def find_dropped_keys(report: DataFrame, base: str, future: str) -> DataFrame:
    """Return the rows ``pivot_scenarios`` drops because their key exists in only one scenario, named in ``only_in``."""
    aggregated = _aggregate_by_report_key(
        report,
        [base, future],
        F.max("scenario").alias("only_in"),
        F.max("value").alias("value"),
    )
    return aggregated.filter("_scenarios = 1").drop("_scenarios")


def _aggregate_by_report_key(
    report: DataFrame, scenarios: Sequence[str], *aggregates: Column
) -> DataFrame:
    if not scenarios or len(set(scenarios)) < len(scenarios):
        raise ValueError("Name at least one scenario, and each only once")
    filtered = report.filter(F.col("scenario").isin(*scenarios))
    return filtered.groupBy(*REPORT_KEY).agg(
        *aggregates, F.count("*").alias("_scenarios")
    )


def select_scenario(report: DataFrame, scenario: str) -> DataFrame:
    """Return one scenario's rows, with the value column renamed to the scenario name."""
    return report.filter(F.col("scenario") == scenario).select(
        *REPORT_KEY, F.col("value").alias(scenario)
    )


def plain_name(scenario: str) -> str:
    """Sanitize a scenario name for use as an unquoted SQL identifier: ``base-ref`` becomes ``base_ref``."""
    return re.sub(r"\W", "_", scenario)


def sanitize_column_names(comparison: DataFrame) -> DataFrame:
    return comparison.toDF(*map(plain_name, comparison.columns))


def with_changes(comparison: DataFrame, base: str, future: str) -> DataFrame:
    """Add ``change`` from column ``base`` to column ``future``, and ``relative_change`` as a fraction."""
    before = F.col(f"`{base}`")
    after = F.col(f"`{future}`")
    within_tolerance = F.abs(after - before) <= NOISE * F.greatest(
        F.abs(before), F.abs(after)
    )
    change = F.when(within_tolerance, 0.0).otherwise(after - before)
    return comparison.withColumns(
        {"change": change, "relative_change": F.try_divide(change, F.abs(before))}
    )


def spread_between_scenarios(report: DataFrame) -> DataFrame:
    """Compute the number of ``runs`` and summary statistics of the non-null values per key of a long-format report.

    Duplicate values, such as filled-in zeros, are pre-aggregated into counts before the shuffle. The exact median is
    derived from the cumulative counts, so no aggregate has to buffer all of a key's values. ``std_dev`` is the sample
    standard deviation, set to 0 when within floating-point tolerance.
    """
    key_window = Window.partitionBy(*REPORT_KEY).orderBy("value")
    cumulative_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    non_null_count = F.expr("if(value IS NULL, 0, _runs)")
    value_counts = (
        report.groupBy(*REPORT_KEY, "value")
        .agg(F.count("*").alias("_runs"))
        .select(
            "*",
            F.sum(non_null_count).over(cumulative_window).alias("_reached"),
            F.sum(non_null_count).over(full_window).alias("_valued"),
            F.expr("sum(value * _runs)").over(full_window).alias("_total"),
        )
        .withColumn("_mean", F.try_divide("_total", "_valued"))
    )
    std_dev_sql = (
        "sqrt(try_divide(sum(_runs * pow(value - _mean, 2)), max(_valued) - 1))"
    )
    median_low = "min(if(2 * _reached >= _valued, value, NULL))"
    median_high = "min(if(2 * _reached > _valued, value, NULL))"
    agg_exprs = {
        "runs": "sum(_runs)",
        "valued_runs": "max(_valued)",
        "mean_value": "max(_mean)",
        "std_dev": f"if({std_dev_sql} <= {NOISE} * max(abs(value)), 0D, {std_dev_sql})",
        "min_value": "min(value)",
        "median_value": f"{median_low} / 2 + {median_high} / 2",
        "max_value": "max(value)",
    }
    return value_counts.groupBy(*REPORT_KEY).agg(
        *(F.expr(sql).alias(name) for name, sql in agg_exprs.items())
    )
