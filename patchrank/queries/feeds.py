"""Queries that inspect and validate landed files without modifying the warehouse."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from patchrank.operators import gates, loads
from patchrank.plans import load_nvd
from patchrank.plans.tables import Tables
from patchrank.sources import epss, kev, nvd


def read_kev_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the landed KEV catalog files into one typed row per entry."""
    return kev.catalog_entries(
        kev.parse_catalogs(Tables(spark, data_dir).landed("kev"))
    ).drop("loaded_at")


def kev_entry_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invalid entries in the landed KEV catalogs, with their validation errors."""
    return gates.kev_entry_problems(
        kev.parse_catalogs(Tables(spark, data_dir).landed("kev"))
    )


def validate_kev_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result for each landed KEV snapshot: accepted, invalid, empty or shrunk."""
    tables = Tables(spark, data_dir)
    catalogs = kev.stage_catalogs(tables.landed("kev"))
    return gates.validate_kev(
        catalogs, gates.kev_entry_problems(catalogs), tables.kev_entries.count()
    )


def epss_file_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each landed EPSS file's format, model version and score date, or the reason it is invalid."""
    headers = epss.read_headers(Tables(spark, data_dir).landed("epss"))
    return headers.select(
        "path", "score_date", "model_version", "has_percentile", "problem"
    )


def read_epss_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the landed EPSS files, in any of their three formats, into one typed row per line."""
    return epss.read_scores(Tables(spark, data_dir).landed("epss")).lines.drop(
        "fetched_at", "loaded_at"
    )


def validate_epss_batches(
    spark: SparkSession, data_dir: str, min_score_rows: int = gates.EPSS_MIN_ROWS
) -> DataFrame:
    """Return the validation errors for each landed daily EPSS batch and whether it can be loaded."""
    return gates.validate_epss(
        epss.read_scores(Tables(spark, data_dir).landed("epss")), min_score_rows
    )


def read_nvd_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the landed NVD feeds and API change pages into one typed row per CVE, with its vulnerable products."""
    return nvd.parse_records(
        Tables(spark, data_dir).landed(nvd.FEED_SOURCE, nvd.API_SOURCE)
    ).selectExpr(
        "path",
        "position",
        "cve_id",
        "source_identifier",
        "published",
        "last_modified",
        "vuln_status",
        "description_en",
        "cpes",
        "coalesce(array_size(refs), 0) AS reference_count",
    )


def validate_nvd_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation errors for each landed NVD batch and whether it can be merged."""
    return gates.validate_nvd(
        nvd.stage_records(
            Tables(spark, data_dir).landed(nvd.FEED_SOURCE, nvd.API_SOURCE)
        )
    )


def verify_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify each landed feed file against the size and checksum in its manifest."""
    feeds = nvd.verify_feeds(Tables(spark, data_dir).landed(nvd.FEED_SOURCE).digests())
    return feeds.select(
        "path",
        "expected_size",
        "expected_sha256",
        "actual_size",
        "actual_sha256",
        "verdict",
    )


def changed_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed files that were never loaded or have changed since their latest load."""
    tables = Tables(spark, data_dir)
    return loads.filter_changed_feeds(
        loads.feed_states(
            nvd.verify_feeds(tables.landed(nvd.FEED_SOURCE).digests()), tables.load_log
        )
    )


def nvd_change_counts(spark: SparkSession, data_dir: str, now: datetime) -> DataFrame:
    """Count the new, updated, unchanged and outdated CVEs in each accepted change batch."""
    return load_nvd.preview_changes(Tables(spark, data_dir), now)


def latest_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest load for each source."""
    return loads.latest_loads(Tables(spark, data_dir).load_log)


def warehouse_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row summary of the loaded data and each source's high-water mark."""
    return Tables(spark, data_dir).status
