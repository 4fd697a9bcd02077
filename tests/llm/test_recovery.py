"""The operators that shuffle give the same rows when shuffled data is lost on the way, as with a lost executor."""

import threading
from contextlib import contextmanager

import pytest

from tests.support import assert_same_rows, collect_records
from turnout.llm import queries


@contextmanager
def losing_shuffles(spark):
    """Unregister all map outputs once during each job, forcing Spark to recompute them."""
    sc = spark.sparkContext
    stop_event = threading.Event()
    map_output_tracker = sc._jsc.sc().env().mapOutputTracker()
    status_tracker = sc.statusTracker()

    def inject_shuffle_loss():
        seen_job_ids = set()
        while not stop_event.wait(0.002):
            if new_job_ids := set(status_tracker.getActiveJobsIds()) - seen_job_ids:
                map_output_tracker.removeOutputsOnExecutor("driver")
                seen_job_ids |= new_job_ids

    thread = threading.Thread(target=inject_shuffle_loss)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()


def count_retried_stages(spark, job_group):
    tracker = spark.sparkContext.statusTracker()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return sum(
        stage.currentAttemptId > 0
        for stage in filter(None, map(tracker.getStageInfo, stage_ids))
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.near_duplicates,
        queries.shard_manifest,
        queries.nearest_embeddings,
        queries.packed_sequences,
        queries.benchmark_leaks,
        queries.repeated_passages,
        queries.document_likelihoods,
    ],
)
def test_results_are_unchanged_after_shuffle_loss(spark, small_dir, query):
    expected = collect_records(query(spark, small_dir))
    assert expected
    spark.sparkContext.setJobGroup(query.__name__, "")
    # The loss may occur too late to trigger a stage retry, so repeat until recovery is exercised.
    for _ in range(5):
        with losing_shuffles(spark):
            assert_same_rows(collect_records(query(spark, small_dir)), expected)
        if count_retried_stages(spark, query.__name__):
            return
    pytest.fail("no stage had to be computed again")
