"""Arithmetic across the 24 hourly columns of a link profile.

Profiles use a wide format: one row with scalar columns such as ``volume_0`` to ``volume_23``. Joins shuffle 1/24
as many rows as in long format, and sums compile to straight-line code. A *term* is a SQL expression template with
``{h}`` as the hour placeholder, for example ``"volume_{h} * seconds_{h}"``.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from milepost.functions.sql import literal
from milepost.settings import HOURS, Periods


def hourly_exprs(term: str, hours: Sequence[int] = HOURS) -> list[str]:
    return [term.format(h=hour) for hour in hours]


def hourly_columns(term: str, hours: Sequence[int] = HOURS) -> list[Column]:
    """Expand ``term`` into one column per hour."""
    return [F.expr(expr) for expr in hourly_exprs(term, hours)]


def hourly_array(term: str) -> Column:
    return F.expr(f"array({', '.join(hourly_exprs(term))})")


def sum_sql(term: str, hours: Sequence[int] = HOURS) -> str:
    """Return SQL that sums ``term`` over ``hours`` in order, treating null and NaN as 0."""
    return " + ".join(hourly_exprs(_zero_if_missing_sql(term), hours)) or "0D"


def sum_over_hours(term: str, hours: Sequence[int] = HOURS) -> Column:
    return F.expr(sum_sql(term, hours))


def greatest_sql(term: str, hours: Sequence[int] = HOURS) -> str:
    return f"greatest(NULL, NULL, {', '.join(hourly_exprs(term, hours))})"


def zero_if_missing(expr: str) -> Column:
    """Replace null and NaN with 0."""
    return F.expr(_zero_if_missing_sql(expr))


def _zero_if_missing_sql(expr: str) -> str:
    return f"coalesce(nanvl({expr}, 0D), 0D)"


def free_flow_seconds(term: str) -> Column:
    """Return a link's minimum positive hourly travel time. Hours with no traffic are recorded as 0."""
    return F.expr(f"least({', '.join(hourly_exprs(f'if({term} > 0, {term}, NULL)'))})")


def array_sum_sql(array_expr: str) -> str:
    """Return SQL that sums an array. The array must not contain nulls."""
    return f"aggregate({array_expr}, 0D, (total, part) -> total + part)"


def period_columns(
    periods: Periods,
    agg_fn: Callable[[str, Sequence[int]], str] = sum_sql,
    **terms: str,
) -> list[str]:
    """Return SQL that aggregates each term over each period's hours, aliased ``NAME_p0``, ``NAME_p1`` and so on."""
    return [
        f"{agg_fn(term, hours)} AS {name}_p{index}"
        for name, term in terms.items()
        for index, hours in enumerate(periods.values())
    ]


def per_period(term: str, periods: Periods) -> list[Column]:
    """Expand ``term`` into one column per period, replacing ``{p}`` with the suffix from ``period_columns``."""
    return [F.expr(term.format(p=f"p{index}")) for index in range(len(periods))]


def hour_to_period(hour_expr: str, periods: Periods) -> Column:
    """Return the first period containing the hour, or null if there is none."""
    period_by_hour = {
        hour: period
        for period, hours in reversed(list(periods.items()))
        for hour in hours
    }
    period_literals = (
        literal(period_by_hour.get(hour))
        for hour in range(max(period_by_hour, default=0) + 1)
    )
    return F.expr(f"get(array({', '.join(period_literals)}), int({hour_expr}))")


def volume_over_capacity(volume: str, capacity: str) -> Column:
    """Return the volume/capacity ratio: infinity for traffic on a zero-capacity link, null for unknown capacity."""
    return F.expr(
        f"if({capacity} = 0 AND {volume} > 0, double('Infinity'), nanvl(try_divide({volume}, {capacity}), NULL))"
    )
