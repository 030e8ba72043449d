"""Compare every job that can be expressed in SQL against the reference query of the same name."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from milepost.plans.catalog import discover_jobs
from milepost.session import session_settings
from tests.support import SMALL_TASK_CONF, assert_matches_sql


def get_reference_sql(job):
    module = f"{job.__module__}_sql"
    return importlib.util.find_spec(module) and getattr(
        importlib.import_module(module), job.__name__.upper(), None
    )


@pytest.fixture(scope="module", params=["sample", "awkward"])
def comparisons(request, spark):
    """Yield a comparison future per selected job. They run concurrently because one job leaves most cores idle."""
    root = request.getfixturevalue(f"{request.param}_root")
    selected_jobs = dict.fromkeys(
        item.callspec.params["job"]
        for item in request.session.items
        if item.path == request.path
    )

    def compare(job):
        assert_matches_sql(job(spark, root), root, get_reference_sql(job))

    with session_settings(
        spark, SMALL_TASK_CONF if request.param == "awkward" else {}
    ), ThreadPoolExecutor(6) as pool:
        yield {job: pool.submit(compare, job) for job in selected_jobs}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "job", [job for job in discover_jobs().values() if get_reference_sql(job)]
)
def test_job_matches_reference_sql(comparisons, job):
    comparisons[job].result()
