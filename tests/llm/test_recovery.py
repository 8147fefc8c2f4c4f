"""The corpus jobs give the same rows when Spark keeps losing what they have shuffled."""

import threading
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import corpus_pipeline
from spendlens.runtime import map_concurrently
from tests.llm.test_queries import REPORTS

POLL_INTERVAL_SECONDS = 0.05


@contextmanager
def losing_machines(spark):
    """Tell the scheduler that the machine with all shuffle output is gone, and again once the jobs hit have ended."""
    context = spark.sparkContext._jsc.sc()
    status = spark.sparkContext.statusTracker()
    host = context.env().blockManager().blockManagerId().host()
    done = threading.Event()

    def lose_until_done() -> int:
        retried = 0
        while not done.wait(POLL_INTERVAL_SECONDS):
            context.dagScheduler().workerRemoved("worker", host, "lost for the test")
            hit = set(status.getActiveJobsIds())
            while hit.intersection(status.getActiveJobsIds()) and not done.is_set():
                done.wait(POLL_INTERVAL_SECONDS)
            stages = {
                stage
                for job in filter(None, map(status.getJobInfo, hit))
                for stage in job.stageIds
            }
            retried += sum(
                stage.currentAttemptId > 0
                for stage in filter(None, map(status.getStageInfo, stages))
            )
        return retried

    with ThreadPoolExecutor(1) as pool:
        retried_stages = pool.submit(lose_until_done)
        try:
            yield
        finally:
            done.set()
    assert retried_stages.result() > 0


def test_lost_shuffle_output_changes_no_row(spark, small_dir):
    def rows_of(job):
        return job.__name__, sorted(job(spark, small_dir).collect())

    jobs = (corpus_pipeline.run, *reversed(REPORTS))
    undisturbed = dict(map_concurrently(spark, rows_of, jobs))
    with losing_machines(spark):
        disturbed = dict(map_concurrently(spark, rows_of, jobs))
    assert [
        name
        for name, rows in undisturbed.items()
        if not rows or rows != disturbed[name]
    ] == []
