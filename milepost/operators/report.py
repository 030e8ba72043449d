"""Reporting steps shared by all indicator families: aggregate by area, roll up by boundary, densify and label."""

import itertools
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from milepost.functions.sql import inline_rows, literal, is_in_sql, struct_array
from milepost.settings import BOUNDARIES

REGION_KEY = ["scenario", "boundary", "region"]
REPORT_KEY = ["metric_group", "boundaries", "region", "metric", "time_period", "mode"]


@dataclass(frozen=True)
class Indicator:
    """A metric reported for each row of regional totals where ``applies`` is true. Fields are SQL over that row."""

    metric_group: str
    metric: str
    value: str
    time_period: str = literal(None)
    mode: str = literal(None)
    applies: str = "true"


def explode_boundaries(
    df: DataFrame,
    boundaries: Sequence[str] = BOUNDARIES,
    *,
    prefix: str = "",
    overall: bool = False,
) -> DataFrame:
    """Explode each row by geographic level, replacing the area columns with ``boundary`` and ``region``.

    This lets a single aggregation cover all levels. ``overall`` adds a level whose only region is ``all``.
    """
    region_exprs = {boundary: f"`{prefix}{boundary}`" for boundary in boundaries}
    if overall:
        region_exprs["all"] = "'all'"
    levels_sql = inline_rows(
        {"boundary": literal(name), "region": sql} for name, sql in region_exprs.items()
    )
    return df.selectExpr("*", levels_sql).drop(*(prefix + name for name in boundaries))


def get_distinct_regions(
    df: DataFrame, boundaries: Sequence[str] = BOUNDARIES
) -> DataFrame:
    """Return the distinct regions per scenario and boundary, including the null region."""
    return explode_boundaries(df, boundaries).select(*REGION_KEY).distinct()


def densify_regions(
    partial_sums: DataFrame, grid: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Aggregate partial sums into one row per region and combination of grid values.

    Combinations with no input get null sums. Input rows outside the grid only ensure that their region appears.
    A region's input size depends on its number of areas and combinations, not on the underlying row count.

    Needs one shuffle and one sort. The last input row of each combination generates the empty rows up to the next
    one. These can far outnumber the input rows, so they are generated last and no task has to buffer them.
    """
    measures = [
        name
        for name in partial_sums.columns
        if name not in REGION_KEY and name not in grid
    ]
    combinations = [
        dict(zip(grid, map(literal, values)))
        for values in itertools.product(*grid.values())
    ]
    cells_sql = struct_array(
        {**values, "_filled": str(index)} for index, values in enumerate(combinations)
    )
    region_window = Window.partitionBy("region", "boundary", "scenario").orderBy(
        "_cell"
    )
    cell_window = region_window.rangeBetween(Window.currentRow, Window.currentRow)
    return (
        partial_sums.withColumn(
            "_cell", F.expr(f"coalesce({_grid_index_sql(grid)}, {len(combinations)})")
        )
        .select(
            *REGION_KEY,
            "_cell",
            F.when(F.row_number().over(region_window) == 1, 0)
            .otherwise(F.col("_cell"))
            .alias("_from"),
            F.lead("_cell", default=len(combinations))
            .over(region_window)
            .alias("_until"),
            *(F.sum(name).over(cell_window).alias(name) for name in measures),
        )
        .selectExpr("*", f"inline(slice({cells_sql}, _from + 1, _until - _from))")
        .selectExpr(
            *REGION_KEY,
            *grid,
            *(f"if(_filled = _cell, {name}, NULL) AS {name}" for name in measures),
        )
    )


def _grid_index_sql(grid: Mapping[str, Sequence[str]]) -> str:
    """Build SQL for a row's zero-based index among the combinations of grid values; null outside the grid."""
    index_sql = "0"
    for name, values in grid.items():
        cases = " ".join(
            f"WHEN {literal(value)} THEN {position}"
            for position, value in enumerate(values)
        )
        index_sql = f"({index_sql}) * {len(values)} + CASE {name} {cases} END"
    return index_sql


def report_rows(totals: DataFrame, indicators: Iterable[Indicator]) -> DataFrame:
    """Unpivot regional totals into the long-format report: ``scenario``, the six report keys and ``value``."""
    rows_sql = inline_rows(
        {**asdict(indicator), "value": f"double({indicator.value})"}
        for indicator in indicators
    )
    unpivoted = totals.selectExpr(
        "scenario", "boundary AS boundaries", "region", rows_sql
    )
    return unpivoted.filter("applies").selectExpr("scenario", *REPORT_KEY, "value")


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def share_of_total(measure: str, *group_cols: str) -> Column:
    """Return a row's share of its group total, or null if the total is 0. Intended for small, aggregated groups."""
    return F.try_divide(
        F.col(measure), F.sum(measure).over(Window.partitionBy(*group_cols))
    )
