"""Tests that spread statistics across runs are exact and computed in bounded partitions, using synthetic runs."""

import random
import statistics

import pytest
from pyspark.sql import functions as F

from milepost.operators import assignment, comparison
from milepost.operators.report import REPORT_KEY
from milepost.operators.skew import ROWS_PER_TASK_CONF
from milepost.plans import calibration
from milepost.session import session_settings
from tests.support import assert_same_rows, get_physical_plan, collect_tuples
from tests.test_calibration import write_deliveries


@pytest.fixture
def sixty_runs(tmp_path):
    return write_deliveries(
        tmp_path,
        **{f"run-{n}": {"link_table.csv": f"a,{n},9,1,North,A"} for n in range(60)},
    )


def test_run_report_partitions_scale_with_input_record_count(
    spark, sixty_runs, monkeypatch
):
    # Replace each row's value with its partition ID so the result shows how the runs were distributed.
    original_report = assignment.assignment_report
    partition_id = F.spark_partition_id().cast("double")
    monkeypatch.setattr(
        assignment,
        "assignment_report",
        lambda *tables: original_report(*tables).withColumn("value", partition_id),
    )
    with session_settings(spark, {ROWS_PER_TASK_CONF: "100"}):
        partition_sizes = dict(
            calibration.calibration_run_report(spark, sixty_runs)
            .groupBy("value")
            .count()
            .collect()
        )
    assert max(partition_sizes.values()) < sum(partition_sizes.values()) / 10


def test_report_read_partitions_are_sized_by_row_count_not_bytes(
    spark, sixty_runs, monkeypatch
):
    original_spread = comparison.spread_between_scenarios
    partition_sizes = []

    def spread_spy(report_df):
        partition_sizes.extend(
            count
            for _, count in report_df.groupBy(F.spark_partition_id()).count().collect()
        )
        return original_spread(report_df)

    monkeypatch.setattr(comparison, "spread_between_scenarios", spread_spy)
    with session_settings(spark, {ROWS_PER_TASK_CONF: "300"}):
        conf_before = spark.conf.getAll
        result = calibration.calibration_run_spread(spark, sixty_runs).collect()
        assert spark.conf.getAll == conf_before
    assert {row.runs for row in result} == {60} and sum(partition_sizes) == 60 * len(
        result
    )
    assert max(partition_sizes) <= 600


def test_statistics_are_exact_without_object_hash_aggregate(spark):
    rng = random.Random(0)
    values = {
        f"{size} around {centre}": [
            centre + rng.choice([0, 0, 1, rng.uniform(-9, 9)]) for _ in range(size)
        ]
        for size in (*range(2, 12), 500, 501)
        for centre in (0.0, -1e7)
    }
    rows = [
        (region, value) for region in values for value in (None, *values[region], None)
    ]
    null_keys = dict.fromkeys(
        (key for key in REPORT_KEY if key != "region"), F.lit(None).cast("string")
    )
    report_df = spark.createDataFrame(rows, "region string, value double").withColumns(
        null_keys
    )
    spread_df = comparison.spread_between_scenarios(report_df).drop(*null_keys)
    stat_funcs = (len, statistics.mean, statistics.stdev, min, statistics.median, max)
    expected = [
        (region, len(sample) + 2, *(func(sample) for func in stat_funcs))
        for region, sample in values.items()
    ]
    assert_same_rows(collect_tuples(spread_df), expected)
    assert "ObjectHashAggregate" not in get_physical_plan(spread_df)
