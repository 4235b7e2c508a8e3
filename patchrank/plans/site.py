"""JSON documents that the static site and the ticket sync fetch by name, limited to the fields they use."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patchrank.plans import publish
from patchrank.plans.tables import Tables
from patchrank.session import run_concurrently
from patchrank.sources.exports import Export
from patchrank.sources.inputs import MissingTable, empty_table

_STATUS_DATASET = "status"
_OMITTED_COLUMNS = {
    "recent_kev": ("position", "high_epss"),
    "backtest_coverage": ("caught", "efficiency"),
    "backtest_by_period": ("budget", "caught"),
    "backtest_reach": ("late_share",),
    "assets": (
        "location",
        "direct_packages",
        "in_kev",
        "act_or_attend",
        "without_fix",
        "scanned_at",
    ),
    "upgrades": ("in_kev", "priority_rank"),
    publish.ALERTS: ("cve_id", "epss", "priority_rank"),
}
_SHARE_COLUMN_ALIASES = {
    "nvd_share": "nvd",
    "cna_share": "cna",
    "other_share": "other",
    "unscored_share": "none",
}


class StagedDocuments(NamedTuple):
    """The ``names`` of the written documents, with an error message in ``problem`` if one was skipped."""

    names: list[str]
    problem: str | None


def stage_documents(export: Export, tables: Tables) -> StagedDocuments:
    """Write each dashboard dataset and the alerts to ``<name>.json`` as an array, or a single object for the status.

    A dashboard dataset with a missing source is written as an empty array. Alerts with a missing source are skipped
    instead, because an empty list would cause the ticket sync to close every ticket.
    """
    names = [*publish.DASHBOARD, publish.ALERTS]
    *_, alerts_error = run_concurrently(
        tables.spark,
        *(partial(_stage_document, export, tables, name) for name in names),
    )
    return StagedDocuments(names[:-1] if alerts_error else names, alerts_error)


def _stage_document(export: Export, tables: Tables, name: str) -> str | None:
    try:
        if name == _STATUS_DATASET:
            export.write_object(name, _select_status(tables))
        else:
            df = (
                publish.ranked_alerts(tables)
                if name == publish.ALERTS
                else publish.DASHBOARD[name](tables)
            )
            export.write_array(
                name,
                df.drop(*_OMITTED_COLUMNS.get(name, ())).withColumnsRenamed(
                    _SHARE_COLUMN_ALIASES
                ),
            )
    except MissingTable as error:
        if name == publish.ALERTS:
            return f"the alerts were not published: {error}"
        export.write_array(name, empty_table(tables.spark, "missing STRING"))
    return None


def _select_status(tables: Tables) -> DataFrame:
    status = tables.status.withColumnsRenamed({"live_cves": "cves", "kev_rows": "kev"})
    latest_epss_date = (
        tables.cve_profile.agg(F.max("epss_date")).scalar().alias("epss_date")
    )
    return status.select(
        "updated_at",
        "kev_version",
        "nvd_covered_until",
        "cves",
        "kev",
        latest_epss_date,
    )
