"""Tests for filling in each region's missing dimension combinations."""

from milepost.operators.report import densify_regions
from tests.support import assert_same_rows, get_physical_plan, collect_tuples


def test_sums_duplicate_keys_and_fills_gaps_without_aggregate_node(spark):
    rows = [
        ("A", "bus", "PM", 1),
        ("A", "bus", "PM", 2),
        ("A", "rail", "AM", None),
        ("A", "rail", "AM", 4),
    ]
    rows += [
        ("A", None, "AM", 8),
        ("B", "ferry", "AM", 16),
        ("B", "bus", "night", 32),
        (None, "rail", "PM", 64),
    ]
    schema = "scenario string, boundary string, region string, mode string, period string, trips long"
    df = spark.createDataFrame([("run", "sa2", *row) for row in rows], schema)
    densified = densify_regions(
        df, {"mode": ["bus", "pv", "rail"], "period": ["AM", "PM"]}
    )
    expected_sums = {
        ("A", "bus", "PM"): 3,
        ("A", "rail", "AM"): 4,
        (None, "rail", "PM"): 64,
    }
    combinations = [
        (mode, period) for mode in ("bus", "pv", "rail") for period in ("AM", "PM")
    ]
    keys = [
        (region, *combination)
        for region in ("A", "B", None)
        for combination in combinations
    ]
    assert_same_rows(
        collect_tuples(densified),
        [("run", "sa2", *key, expected_sums.get(key)) for key in keys],
    )
    assert "Aggregate" not in get_physical_plan(densified)
