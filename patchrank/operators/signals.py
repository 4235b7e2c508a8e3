"""Detect exploitation signals in landed files that the loaded tables do not reflect yet.

Each detector returns ``(cve_id, signal, files, fetched_at, path)``, with one row per file that contains a signal.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from patchrank.functions.expressions import columns, sql_literal
from patchrank.operators import records
from patchrank.operators.priorities import HIGH_EPSS_PERCENTILE
from patchrank.operators.relational import compute_once, look_up

IS_LIKELY = f"percentile >= {sql_literal(HIGH_EPSS_PERCENTILE)}"


def detect_newly_listed(landed_entries: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return a 'listed' signal for each landed KEV entry whose CVE is not in the loaded catalog."""
    entries = landed_entries.withColumnRenamed("loaded_at", "fetched_at")
    return _to_signal_rows(
        look_up(entries, catalog.select("cve_id"), ["cve_id"], "left_anti"), "listed"
    )


def detect_newly_likely(
    scores: DataFrame, already_likely: DataFrame, last_loaded_date: date | None
) -> DataFrame:
    """Return a 'likely' signal for each high EPSS percentile after ``last_loaded_date``.

    CVEs that were ``already_likely`` on that date are excluded.
    """
    new_high_scores = scores.where(IS_LIKELY).where(
        f"score_date > {sql_literal(last_loaded_date)}" if last_loaded_date else "true"
    )
    return _to_signal_rows(
        look_up(
            new_high_scores, already_likely.select("cve_id"), ["cve_id"], "left_anti"
        ),
        "likely",
    )


def detect_newly_assessed(
    landed_records: DataFrame, assessments: DataFrame
) -> DataFrame:
    """Return an 'assessed' signal for each record whose SSVC exploitation status is 'poc' or 'active'.

    Records are excluded if the loaded status is the same or is already 'active'.
    """
    facts = records.record_facts(landed_records, carried=("fetched_at", "path"))
    incoming = compute_once(facts, found="ssvc_exploitation").select(
        "cve_id", "fetched_at", "path", "found"
    )
    existing = assessments.selectExpr("cve_id", "ssvc_exploitation AS known")
    joined = look_up(
        incoming.where("found IN ('poc', 'active')"), existing, ["cve_id"], "left"
    )
    return _to_signal_rows(
        joined.where("(known IN (found, 'active')) IS NOT TRUE"), "assessed"
    )


def aggregate_signals(signals: DataFrame) -> DataFrame:
    """Return the file count and earliest file per CVE and signal. The output can be re-aggregated."""
    aggregations = columns(
        "sum(files) AS files", "min(struct(fetched_at, path)) AS earliest"
    )
    return (
        signals.groupBy("cve_id", "signal")
        .agg(*aggregations)
        .select("cve_id", "signal", "files", "earliest.*")
    )


def _to_signal_rows(df: DataFrame, signal_name: str) -> DataFrame:
    return df.selectExpr(
        "cve_id",
        f"{sql_literal(signal_name)} AS signal",
        "1L AS files",
        "fetched_at",
        "path",
    )
