"""What to load and what was loaded: sync windows, changed feeds, change counts and the load log."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from patchrank.functions.expressions import columns, case_when, sql_literal
from patchrank.operators.relational import latest_per_key, look_up
from patchrank.sources.nvd import FEED_YEAR

# A change can become visible after its own timestamp, so each sync reaches back a little. Past the longer gap the
# watermark is not trusted at all.
SYNC_OVERLAP = timedelta(days=1)
STALE_AFTER = timedelta(days=90)

LOG_COLUMNS = ("source", "version", "row_count", "url", "sha256", "loaded_at")

Window = tuple[datetime | None, datetime | None]


def watermark(syncs: DataFrame) -> datetime | None:
    """The change time up to which the records are complete, whichever sync finished last."""
    return syncs.agg(F.max("covered_until")).first()[0]


def is_stale(covered_until: datetime | None, now: datetime) -> bool:
    """Whether there is no watermark to go by."""
    return covered_until is None or now - covered_until > STALE_AFTER


def sync_window(covered_until: datetime | None, now: datetime) -> Window:
    """The first and last change time of the next sync; unbounded when it must take everything."""
    return (
        (None, None)
        if is_stale(covered_until, now)
        else (covered_until - SYNC_OVERLAP, now)
    )


def changed_between(start: datetime | None, end: datetime | None) -> str:
    """Whether a record was last modified from ``start`` to ``end``, both included and both optional."""
    bounds = [
        f"last_modified {test} {sql_literal(bound)}"
        for test, bound in ((">=", start), ("<=", end))
        if bound
    ]
    return " AND ".join(["last_modified IS NOT NULL", *bounds])


def count_upserts(before: DataFrame, merged: DataFrame) -> DataFrame:
    """``(inserted, updated)``: of the records that were ``merged`` in, those of new CVEs and those of a later version.

    The join is an inner one, so the few merged keys can go to the table, and only their stored versions come back.
    """
    known = merged.join(before.selectExpr("cve_id", "last_modified AS known"), "cve_id")
    tallies = merged.selectExpr("1 AS new", "false AS rose").union(
        known.selectExpr("-1", "last_modified > known")
    )
    return tallies.selectExpr(
        "coalesce(sum(new), 0) AS inserted", "count_if(rose) AS updated"
    )


def change_counts(
    stored: DataFrame, changes: DataFrame, batches: DataFrame
) -> DataFrame:
    """For each batch, how its records compare with the table as all earlier batches left it.

    The table's version of a CVE is simply the greatest seen so far, so no batch has to be replayed. A CVE has at
    most one row per batch in the window.
    """
    earlier_batches = "PARTITION BY cve_id ORDER BY fetched_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    compared = (
        changes.select("cve_id", "fetched_at", "last_modified")
        .join(stored.selectExpr("cve_id", "last_modified AS stored"), "cve_id", "left")
        .selectExpr(
            "*",
            f"greatest(stored, max(last_modified) OVER ({earlier_batches})) AS known",
        )
    )
    counts = compared.groupBy("fetched_at").agg(
        *columns(
            "count(*) AS records",
            "count_if(known IS NULL) AS inserted",
            "count_if(last_modified > known) AS updated",
            "count_if(last_modified = known) AS same",
            "count_if(last_modified < known) AS outdated",
        )
    )
    return batches.select("fetched_at").join(counts, "fetched_at", "left").fillna(0)


def feed_states(feeds: DataFrame, load_log: DataFrame) -> DataFrame:
    """Each feed file's ``state``, by its manifest's hash against that of its latest load."""
    last_loads = load_log.where("source = 'nvd'").groupBy("url")
    last_loads = last_loads.agg(
        expr("max(struct(loaded_at, sha256)).sha256 AS last_sha256")
    )
    state = case_when(
        {
            "unknown": "sha256 IS NULL",
            "new": "last_sha256 IS NULL",
            "changed": "sha256 <> last_sha256",
        },
        "unchanged",
    )
    files = feeds.selectExpr(
        "path", "fetched_at", "url", "expected_sha256 AS sha256", "verdict"
    )
    return look_up(files, last_loads, ["url"], "left").selectExpr(
        "*", f"{state} AS state"
    )


def filter_changed_feeds(states: DataFrame) -> DataFrame:
    """The feed files worth loading."""
    changed = states.where("state IN ('new', 'changed')")
    return changed.selectExpr("path", "url", "sha256", "last_sha256", "state AS reason")


def kev_log_rows(files: DataFrame) -> DataFrame:
    """The provenance of catalog files."""
    return _log_rows(files, "kev", version="catalog_version")


def epss_log_rows(files: DataFrame) -> DataFrame:
    """The provenance of score files."""
    return _log_rows(files, "epss", version="string(score_date)")


def change_log_rows(pages: DataFrame) -> DataFrame:
    """The provenance of change pages."""
    return _log_rows(
        pages,
        "nvd",
        version="'api to ' || replace(left(string(fetched_at), 16), ' ', 'T')",
    )


def feed_log_rows(pages: DataFrame) -> DataFrame:
    """The provenance of yearly feed files."""
    return _log_rows(pages, "nvd", version=f"concat_ws(' ', 'feed', {FEED_YEAR})")


def filter_unlogged_rows(rows: DataFrame, load_log: DataFrame) -> DataFrame:
    """The log rows that the log lacks, in its columns."""
    return rows.select(*LOG_COLUMNS).join(load_log, list(LOG_COLUMNS), "left_anti")


def latest_loads(load_log: DataFrame) -> DataFrame:
    """Each source's most recent load."""
    loads = load_log.distinct().groupBy("source", "loaded_at")
    loads = loads.agg(
        *columns(
            "max(version) AS version",
            "count(*) AS files",
            "sum(row_count) AS row_count",
        )
    )
    return latest_per_key(loads, ["source"], ["loaded_at"])


def _log_rows(files: DataFrame, source: str, version: str) -> DataFrame:
    return files.selectExpr(
        "path",
        f"'{source}' AS source",
        f"{version} AS version",
        "bigint(row_count) AS row_count",
        "url",
        "sha256",
        "fetched_at AS loaded_at",
    )
