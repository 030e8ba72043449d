"""Scalability tests covering physical plan structure and data skew handling."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from milepost import ReportSettings
from milepost.operators import deliveries
from milepost.operators.assignment import link_periods
from milepost.operators.skew import (
    BROADCAST_BYTES_CONF,
    ROWS_PER_TASK_CONF,
    detect_hot_keys,
    plan_join_salting,
    join_lookup,
    salted_join,
)
from milepost.plans import (
    changes,
    indicators,
    ingest,
    network,
    reports,
    reports_sql,
    streams,
    streams_sql,
)
from milepost.session import session_settings
from milepost.sources.outputs import ModelOutputs
from tests.support import (
    NO_BROADCAST_CONF,
    assert_matches_sql,
    assert_same_rows,
    link,
    get_physical_plan,
    profile,
    collect_tuples,
    write_tables,
)


def operators(df):
    return re.findall(r"^\(\d+\) (\w+)", get_physical_plan(df), re.MULTILINE)


def test_full_report_runs_in_jvm_without_broadcast(spark, sample_root):
    with session_settings(spark, NO_BROADCAST_CONF):
        plan = get_physical_plan(reports.compare_scenarios(spark, sample_root))
    assert not re.search("Python|Pandas|Arrow|Cartesian|Broadcast", plan)
    assert plan.count("joined_trips.parquet") == 1
    for scan in re.findall(r"PushedFilters: .*\nReadSchema: .*scenario.*", plan):
        assert "In(scenario, [base-ref,future-ref])" in scan


def test_batch_prunes_partitions_and_stream_reads_all_partitions(
    spark, sample_root, tmp_path
):
    trips = pq.read_table(f"{sample_root}/joined_trips.parquet")
    pq.write_to_dataset(
        trips, tmp_path / "joined_trips.parquet", partition_cols=["scenario"]
    )
    batch_df = reports.trip_report(spark, str(tmp_path), scenario="base-ref")
    assert re.search(
        r"PartitionFilters: .*scenario#\d+ = base-ref", get_physical_plan(batch_df)
    )
    streamed_df = streams.stream_trip_indicators(spark, str(tmp_path))
    assert_matches_sql(streamed_df, sample_root, streams_sql.STREAM_TRIP_INDICATORS)


def test_extra_periods_modes_and_thresholds_add_no_shuffles(spark, sample_root):
    detailed_settings = ReportSettings(
        link_periods={f"hour {hour}": [hour] for hour in range(24)},
        private_modes=["pv", "freight"],
        congestion_thresholds=[0.5, 0.8, 1.0, 1.2],
    )
    with session_settings(spark, NO_BROADCAST_CONF):
        default_ops = operators(reports.assignment_report(spark, sample_root))
        detailed_ops = operators(
            reports.assignment_report(spark, sample_root, settings=detailed_settings)
        )
    assert 0 < default_ops.count("Exchange") == detailed_ops.count("Exchange") <= 7


def test_prepare_trips_does_not_shuffle(spark, sample_root):
    assert set(operators(ingest.prepare_trips(spark, sample_root))) == {
        "Scan",
        "ColumnarToRow",
        "Filter",
        "Project",
    }


@pytest.mark.parametrize(
    ("job", "tables"),
    [
        (indicators.road_supply, 0),
        (indicators.vehicle_km, 1),
        (indicators.vehicle_hours, 2),
    ],
)
def test_indicator_prunes_unused_hour_columns(spark, sample_root, job, tables):
    assert (
        len(re.findall("ReadSchema: .*h7:", get_physical_plan(job(spark, sample_root))))
        == tables
    )


@pytest.mark.parametrize("job", [network.top_bottlenecks, changes.top_regional_changes])
def test_rankings_apply_window_group_limit_before_shuffle(spark, sample_root, job):
    assert operators(job(spark, sample_root)).count("WindowGroupLimit") == 2


@pytest.mark.usefixtures("tiny_tasks")
@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join(spark, how):
    def make_df(key_counts, value_col):
        rows = [(key, i) for key, count in key_counts.items() for i in range(count)]
        return spark.createDataFrame(rows, f"key string, {value_col} int")

    left_df = make_df(
        {
            "both": 30,
            "left": 30,
            "right": 2,
            "only left": 30,
            "cold": 2,
            "lone": 1,
            None: 30,
        },
        "a",
    )
    right_df = make_df(
        {"both": 30, "left": 2, "right": 30, "only right": 30, "cold": 2, None: 30}, "b"
    )
    hot_left = detect_hot_keys(left_df, ["key"])
    hot_right = detect_hot_keys(right_df, ["key"])
    salted_df = salted_join(
        left_df, right_df, ["key"], how, hot_left=hot_left, hot_right=hot_right
    )
    assert_same_rows(
        collect_tuples(salted_df), collect_tuples(left_df.join(right_df, "key", how))
    )


def test_lookup_join_distributes_hot_key_across_partitions(spark):
    facts_df = spark.range(0, 300_000, numPartitions=16).selectExpr(
        "if(id % 3 = 0, 0, id % 5000) AS key"
    )
    lookup_df = spark.range(5000).selectExpr("id AS key", "id * 2 AS value")
    conf = {
        ROWS_PER_TASK_CONF: "10000",
        BROADCAST_BYTES_CONF: "1000",
        "spark.sql.shuffle.partitions": "16",
    }
    with session_settings(
        spark, {**conf, **NO_BROADCAST_CONF, "spark.sql.adaptive.enabled": "false"}
    ):
        joined_df = join_lookup(facts_df, lookup_df, ["key"]).withColumn(
            "task", F.spark_partition_id()
        )
        sizes = [
            size
            for _, size in collect_tuples(
                joined_df.groupBy("task").agg(F.count("value"))
            )
        ]
    assert sum(sizes) == 300_000 and max(sizes) < 40_000


@pytest.mark.parametrize(
    ("left", "right", "hot"),
    [
        (1, 4, False),
        (200, 200, False),
        (1, 60_000, True),
        (30, 2000, True),
        (250, 250, True),
    ],
)
def test_detects_join_explosion_regardless_of_which_side_has_duplicates(
    spark, left, right, hot
):
    tables = [
        (spark.range(1 - copies, 50_000).selectExpr("greatest(id, 0) AS id"), ["id"])
        for copies in (left, right)
    ]
    [salting_plan] = plan_join_salting(tables, fan_out=5)
    assert any(salting_plan) == hot


def get_partition_sizes(df):
    return [
        size
        for _, size in collect_tuples(
            df.select(F.spark_partition_id().alias("task")).groupBy("task").count()
        )
    ]


@pytest.mark.parametrize("exact_copies", [True, False])
def test_join_on_duplicate_id_from_single_file_is_distributed_across_partitions(
    spark, tmp_path, exact_copies
):
    values = [1] * 60 if exact_copies else range(60)
    hourly = [profile("hot", every_hour=value) for value in values] + [profile("cold")]
    links = [link("hot", length=value) for value in values] + [link("cold")]
    root = write_tables(
        tmp_path,
        link_table=links,
        link_volumes=[*hourly, profile("hot", "bus")],
        link_times=hourly,
    )
    with session_settings(spark, NO_BROADCAST_CONF):
        sizes = get_partition_sizes(network.link_hourly_measures(spark, root))
    assert sum(sizes) == 24 * (60**3 + 60 + 1) and max(sizes) < sum(sizes) / 4


def test_many_to_many_capacity_volume_join_is_distributed_across_partitions(
    spark, tmp_path
):
    links = [link("hot", capacity=n) for n in range(400)]
    volumes = [profile("hot", h7=n) for n in range(2000)]
    outputs = ModelOutputs(
        spark, write_tables(tmp_path, link_table=links, link_volumes=volumes)
    )
    with session_settings(spark, NO_BROADCAST_CONF):
        sizes = get_partition_sizes(
            link_periods(outputs.links(), outputs.volumes()).where("loaded")
        )
    assert sum(sizes) == 5 * 400 * 2000 and max(sizes) < sum(sizes) / 4


@pytest.mark.parametrize(
    "parse", [deliveries.run_totals, deliveries.parse_hourly, deliveries.parse_trips]
)
def test_delivered_file_contents_are_shuffled_once(spark, sample_root, parse):
    with session_settings(spark, NO_BROADCAST_CONF):
        plan = get_physical_plan(
            parse(
                deliveries.get_latest_files(
                    ModelOutputs(spark, sample_root).deliveries()
                )
            )
        )
    assert len(re.findall(r"\) Exchange\nInput .*(content|lines)#", plan)) == 1


def test_run_totals_scan_deliveries_once_to_parse_and_once_to_count(spark, sample_root):
    plan = get_physical_plan(ingest.calibration_run_totals(spark, sample_root))
    assert plan.count("scenario_files.parquet") == 2
    assert re.search(
        r"if \(file_name#\d+ IN \(joined_trips.csv,synthetic_persons.csv\)\) greatest.*split",
        plan,
    )


def test_report_avoids_join_explosion_when_id_is_duplicated_in_every_table(
    spark, tmp_path
):
    copies = 3000
    root = write_tables(
        tmp_path,
        link_table=[
            link("hot", f"Zone {n % 100}", capacity=1 + n % 3) for n in range(copies)
        ],
        link_volumes=[profile("hot", "bus", h7=n) for n in range(copies)],
        link_times=[profile("hot", "bus", every_hour=3600)] * copies,
        link_passengers=[profile("hot", "bus", every_hour=1)] * copies,
    )
    report_df = reports.public_transport_report(spark, root).where(
        "region = 'North' AND time_period = 'AM'"
    )
    metrics = dict(
        collect_tuples(report_df.where("mode = 'bus'").select("metric", "value"))
    )
    assert metrics["Service Kilometers Travelled"] == pytest.approx(
        copies**3 * sum(range(copies))
    )
    assert metrics["Passengers Hours Travelled"] == pytest.approx(copies**4 * 2)


def test_plan_without_hot_keys_handles_edge_case_values(spark, awkward_root):
    assert_matches_sql(
        reports.assignment_report(spark, awkward_root),
        awkward_root,
        reports_sql.ASSIGNMENT_REPORT,
    )


def test_lookup_is_broadcast_only_when_measured_size_is_within_threshold(spark):
    facts_df = spark.range(100)
    lookup_df = spark.range(10).withColumn("name", F.lit("x" * 100))
    for threshold, expect_broadcast in {"2000": True, "1000": False}.items():
        with session_settings(
            spark, {BROADCAST_BYTES_CONF: threshold, **NO_BROADCAST_CONF}
        ):
            assert (
                "BroadcastHashJoin"
                in operators(join_lookup(facts_df, lookup_df, ["id"]))
            ) == expect_broadcast
