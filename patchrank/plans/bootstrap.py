"""Build a warehouse from landed files only, for initial setup or disaster recovery."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame

from patchrank.functions.expressions import sql_literal_list, sql_literal
from patchrank.operators import gates, priorities
from patchrank.operators.relational import union_all
from patchrank.plans import build, ingest, publish
from patchrank.plans.load_nvd import FeedOptions
from patchrank.settings import Settings
from patchrank.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def bootstrap(
    warehouse: Warehouse,
    data_dir: str,
    now: datetime,
    export_dir: str | None = None,
    fleet_dir: str | None = None,
    settings: Settings = Settings(),
    min_score_rows: int = gates.EPSS_MIN_ROWS,
    feed_options: FeedOptions = FeedOptions(),
) -> DataFrame:
    """Ingest each source, then build, validate and export. Return the ``outcome`` and warehouse status after each step.

    Tables from earlier loads in ``data_dir`` are ignored. The fleet in ``fleet_dir`` is scanned if present. A failed
    step does not block later steps and is logged at the end. Unpublished tables are exported as empty datasets.
    """
    steps: list[DataFrame] = []
    all_failures: list[str] = []

    def record_step(name: str, failures: list[str] | None, *extra_exprs: str) -> None:
        outcome = "skipped" if failures is None else "failed" if failures else "ok"
        step_exprs = (
            f"{len(steps)} AS step",
            f"{sql_literal(name)} AS step_name",
            f"{sql_literal(outcome)} AS outcome",
        )
        steps.append(
            build.published_tables(warehouse).status.selectExpr(
                *step_exprs, "*", *extra_exprs
            )
        )
        all_failures.extend(failures or [])

    def ingest_source(source: str, input_dir: str) -> list[str]:
        outcomes = ingest.ingest(
            warehouse, input_dir, now, [source], min_score_rows, feed_options
        )
        return [outcome.describe() for outcome in outcomes if not outcome.ok]

    record_step("start", [])
    ingest.start_empty(warehouse)
    for source in ("kev", "epss", "nvd"):
        record_step(source, ingest_source(source, data_dir))
    record_step(
        "deps",
        (
            ingest_source("deps", fleet_dir)
            if ingest.has_fleet(warehouse.spark, fleet_dir)
            else None
        ),
    )

    build_result = build.build(warehouse, None, settings)
    tables = build.published_tables(warehouse)
    with publish.create_export(warehouse, export_dir) as export:
        publish.stage_dashboard(export, tables)
        publish.stage_alerts(export, tables)
    top_cve_ids = priorities.collect_top_ids(build_result.tables.cve_priorities)
    missing_kev_count = sum(
        failure.violations
        for failure in build_result.failures
        if failure.check_name == "kev_in_profile"
    )
    record_step(
        "build",
        [failure.describe() for failure in build_result.failures],
        f"CAST(array({sql_literal_list(top_cve_ids)}) AS ARRAY<STRING>) AS top_cves",
        f"{missing_kev_count}L AS kev_missing",
    )
    for message in all_failures:
        log.warning("%s", message)
    return union_all(steps)
