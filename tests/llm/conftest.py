import pytest

from milepost.session import session_settings


@pytest.fixture
def small_batches(spark):
    """Use small Arrow batches so that groups, documents and shards often span batch boundaries."""
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "97"}
    ):
        yield
