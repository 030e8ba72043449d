"""Test that jobs return the same rows after repeatedly losing the worker that holds their shuffle output."""

from concurrent.futures import ThreadPoolExecutor, wait

import pytest

from milepost.llm import jobs
from tests.support import assert_same_rows, collect_tuples

JOBS = [
    jobs.near_duplicate_texts,
    jobs.repeated_passages,
    jobs.best_matching_vectors,
    jobs.benchmark_like_sample,
    jobs.filter_interactions,
]


def run_with_simulated_failures(spark, action):
    """Run ``action`` with one simulated worker loss per Spark job; return its result and the retried stage count."""
    tracker = spark.sparkContext.statusTracker()
    scheduler = spark.sparkContext._jsc.sc().dagScheduler()
    host = spark.sparkContext._jsc.sc().env().blockManager().blockManagerId().host()
    affected_job_ids = set()
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(action)
        while wait([future], timeout=0.01).not_done:
            if (
                active_job_ids := set(tracker.getActiveJobsIds())
            ) and active_job_ids.isdisjoint(affected_job_ids):
                affected_job_ids |= active_job_ids
                scheduler.workerRemoved("worker", host, "staged by a test")
    stage_ids = (
        stage_id
        for job in filter(None, map(tracker.getJobInfo, affected_job_ids))
        for stage_id in job.stageIds
    )
    stages = filter(None, map(tracker.getStageInfo, stage_ids))
    return future.result(), sum(stage.currentAttemptId > 0 for stage in stages)


@pytest.mark.parametrize("job", JOBS)
def test_worker_loss_does_not_change_result(spark, sample_root, job):
    actual, n_retried_stages = run_with_simulated_failures(
        spark, lambda: collect_tuples(job(spark, sample_root))
    )
    assert n_retried_stages > 0
    assert_same_rows(actual, collect_tuples(job(spark, sample_root)))
