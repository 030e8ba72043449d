"""Row-level expressions for the trip log."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from milepost.functions.sql import literal
from milepost.settings import DEFAULTS, ReportSettings

_TIME_PATTERN = literal(r"\A[0-9]{1,4}:[0-9]{1,4}:[0-9]{1,4}\z")

# Conditions a trip must meet to be reported, keyed by rejection reason, in order of precedence.
_VALIDATION_RULES = {
    "missing_person": "person IS NOT NULL",
    "missing_dep_time": "dep_time IS NOT NULL",
    "bad_dep_time": f"dep_time RLIKE {_TIME_PATTERN}",
    "missing_trav_time": "trav_time IS NOT NULL",
    "bad_trav_time": f"trav_time RLIKE {_TIME_PATTERN}",
    "bad_distance": "traveled_distance IS NOT NULL AND abs(traveled_distance) < double('Infinity')",
}


def is_valid_trip() -> Column:
    return F.expr(" AND ".join(_VALIDATION_RULES.values()))


def rejection_reason() -> Column:
    """Return the name of the first validation rule the trip fails, or null if it is valid."""
    cases = " ".join(
        f"WHEN NOT ({condition}) THEN '{reason}'"
        for reason, condition in _VALIDATION_RULES.items()
    )
    return F.expr(f"CASE {cases} END")


def time_to_seconds(time_expr: str) -> Column:
    """Convert a well-formed ``H:M:S`` string to seconds. The simulated day may run past hour 23."""
    parts = {
        3600: f"substring_index({time_expr}, ':', 1)",
        60: f"substring_index(substring_index({time_expr}, ':', 2), ':', -1)",
        1: f"substring_index({time_expr}, ':', -1)",
    }
    return F.expr(
        " + ".join(
            f"try_cast({part} AS bigint) * {seconds}" for seconds, part in parts.items()
        )
    )


def truncate_metres(distance: str) -> Column:
    """Truncate the distance toward zero. Doubles too large for a bigint have no fractional part and are unchanged."""
    return F.expr(
        f"if(abs({distance}) < 1e18D, double(bigint({distance})), {distance})"
    )


def is_goods_vehicle(settings: ReportSettings = DEFAULTS) -> Column:
    return F.col("person").contains(settings.freight_marker)


def effective_mode(settings: ReportSettings = DEFAULTS) -> Column:
    """Return ``freight`` for goods vehicles, which are often logged as cars, and the logged mode otherwise."""
    return F.when(is_goods_vehicle(settings), "freight").otherwise(
        F.col("longest_distance_mode")
    )


def mode_group(mode_col: Column, settings: ReportSettings = DEFAULTS) -> Column:
    """Return the group the mode belongs to, or null if it is unmapped."""
    pairs = (
        f"{literal(mode)}, {literal(group)}"
        for group, modes in settings.mode_groups.items()
        for mode in modes
    )
    return F.try_element_at(F.expr(f"map({', '.join(pairs)})"), mode_col)


def distance_band_upper_bound(distance_km: Column, max_km: int) -> Column:
    """Return the upper bound of the band (n - 1, n] containing ``distance_km``, or null outside (0, ``max_km``]."""
    return F.when(
        (distance_km > 0) & (distance_km <= max_km), F.ceil(distance_km).cast("int")
    )
