"""Tests that a network too large to broadcast is joined in partitions of bounded size."""

from pyspark.sql import functions as F

from milepost.operators.skew import BROADCAST_BYTES_CONF, ROWS_PER_TASK_CONF
from milepost.plans import streams
from milepost.session import session_settings
from milepost.streaming import links
from milepost.streaming.runner import STATE_PARTITIONS_KEY
from tests.support import NO_BROADCAST_CONF, link, profile, write_tables


def test_join_partitions_scale_with_network_size_not_state_partitions(
    spark, tmp_path, monkeypatch
):
    link_ids = list(map(str, range(200)))
    volumes = [profile(link_id, every_hour=1) for link_id in link_ids]
    root = write_tables(
        tmp_path, link_table=list(map(link, link_ids)), link_volumes=volumes
    )
    # Replace each joined row's zone with its partition ID so the result shows how the links were distributed.
    by_period = links.by_period
    partition_id = F.spark_partition_id().cast("string")
    monkeypatch.setattr(
        links,
        "by_period",
        lambda df, *args: by_period(df.withColumn("sa2", partition_id), *args),
    )
    with session_settings(
        spark,
        {
            STATE_PARTITIONS_KEY: "2",
            ROWS_PER_TASK_CONF: "100",
            BROADCAST_BYTES_CONF: "0",
            **NO_BROADCAST_CONF,
        },
    ):
        totals = (
            streams.stream_vehicle_km(spark, root)
            .filter("boundary = 'sa2' AND period = 'Daily'")
            .collect()
        )
    assert (
        sum(row.vehicle_km for row in totals) == 24 * 200
        and max(row.link_rows for row in totals) < 30
    )
