"""Test that results stay correct when shuffle output is lost mid-job, as happens on executor failure."""

from concurrent.futures import ThreadPoolExecutor, wait

import pytest

from patchrank.queries import get_queries
from tests.support.expected import Expected
from tests.support.odd_inputs import generate_edge_case_inputs
from tests.support.tables import (
    assert_same_rows,
    collect_rows,
    settings_of,
    write_inputs,
)

# Queries that assign row numbers per partition or run iteratively.
RETRY_SENSITIVE_QUERIES = (
    "cve_priorities",
    "backtest_ranks",
    "package_version_order",
    "advisory_alias_groups",
)
EXECUTOR_LOSSES = 40


@pytest.mark.slow
def test_ranking_and_graph_traversal_tolerate_shuffle_output_loss(spark, tmp_path):
    inputs = generate_edge_case_inputs(4)
    data_dir = write_inputs(tmp_path, **inputs)
    map_output_tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    status_tracker = spark.sparkContext.statusTracker()

    def run_query(name: str) -> list[dict]:
        spark.sparkContext.setJobGroup("with losses", name)
        return collect_rows(get_queries()[name](spark, data_dir))

    with settings_of(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ), ThreadPoolExecutor() as pool:
        futures = {
            name: pool.submit(run_query, name) for name in RETRY_SENSITIVE_QUERIES
        }
        for _ in range(EXECUTOR_LOSSES):
            wait(futures.values(), timeout=0.5)
            map_output_tracker.removeOutputsOnExecutor(
                spark.conf.get("spark.executor.id")
            )

    expected = Expected(inputs)
    for name, future in futures.items():
        assert_same_rows(future.result(), expected.rows(name))
    jobs = filter(
        None,
        map(status_tracker.getJobInfo, status_tracker.getJobIdsForGroup("with losses")),
    )
    stages = filter(
        None,
        (
            status_tracker.getStageInfo(stage_id)
            for job in jobs
            for stage_id in job.stageIds
        ),
    )
    assert any(
        stage.currentAttemptId > 0 for stage in stages
    ), "no loss hit a running job"
