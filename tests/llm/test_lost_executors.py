"""Results stay the same when shuffle output disappears in the middle of a job, as it does with a lost executor."""

from concurrent.futures import ThreadPoolExecutor, wait

import pytest

from patchrank.llm import queries
from tests.support.tables import values

# The queries that write files, number rows by partition, or iterate.
RETRY_SENSITIVE_QUERIES = (
    queries.stored_tokens,
    queries.archived_pages,
    queries.document_shards,
    queries.similar_documents,
)
EXECUTOR_LOSSES = 30


@pytest.mark.slow
def test_files_slots_and_classes_survive_the_loss_of_shuffle_output(
    spark, many_partitions, sample_dir, tokenizer_path
):
    shuffles = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    tracker = spark.sparkContext.statusTracker()

    def run(query) -> list[tuple]:
        spark.sparkContext.setJobGroup("corpus with losses", query.__name__)
        return values(query(spark, sample_dir))

    with ThreadPoolExecutor() as pool:
        undisturbed = list(pool.map(run, RETRY_SENSITIVE_QUERIES))
        running = [pool.submit(run, query) for query in RETRY_SENSITIVE_QUERIES]
        for _ in range(EXECUTOR_LOSSES):
            wait(running, timeout=0.5)
            shuffles.removeOutputsOnExecutor(spark.conf.get("spark.executor.id"))

    assert [result.result() for result in running] == undisturbed
    jobs = filter(
        None, map(tracker.getJobInfo, tracker.getJobIdsForGroup("corpus with losses"))
    )
    stages = filter(
        None, (tracker.getStageInfo(stage) for job in jobs for stage in job.stageIds)
    )
    assert any(
        stage.currentAttemptId > 0 for stage in stages
    ), "no loss hit a running job"
