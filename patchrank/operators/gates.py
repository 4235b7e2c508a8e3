"""Data quality gates that validate each landed batch before anything is written.

A batch is the files of one source that share ``fetched_at``; streaming jobs pass ``batch="path"`` to validate per file.
A single batch may hold most of the data, so its rows are counted with partial aggregation and never collected.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patchrank.functions.expressions import columns, case_when
from patchrank.functions.text import is_cve_id, parse_iso_date
from patchrank.operators.relational import look_up
from patchrank.sources import epss, kev, nvd

KEV_MIN_PERCENT = 95
EPSS_MIN_ROWS = 20_000

_KEV_REQUIRED_FIELDS = (
    "cveID",
    "vendorProject",
    "product",
    "vulnerabilityName",
    "dateAdded",
)

# Error counts that must all be zero for a batch to be accepted.
_EPSS_ERROR_COLUMNS = (
    "bad_files",
    "unparsable",
    "duplicates",
    "bad_ids",
    "bad_scores",
    "bad_percentiles",
)
_NVD_ERROR_COLUMNS = ("bad_files", "bad_ids", "bad_dates", "no_status")


def rejection_reason_expr(source: str) -> str:
    """Build a SQL expression over a source's validation results that returns the first failed check, or null."""
    if source == "kev":
        return "nullif(verdict, 'accepted')"
    if source == "epss":
        error_columns, other_checks = _EPSS_ERROR_COLUMNS, {
            "no_single_day": "score_date IS NULL",
            "too_few_rows": "NOT accepted",
        }
    else:
        error_columns, other_checks = _NVD_ERROR_COLUMNS, {"empty": "NOT accepted"}
    return case_when(
        {column: f"{column} > 0" for column in error_columns} | other_checks
    )


def kev_entry_problems(catalogs: kev.Catalogs, batch: str = "fetched_at") -> DataFrame:
    """Return the invalid entries in the parsed catalogs, each with its first validation error."""
    missing_field = " OR ".join(
        f"coalesce(entry.{field}, '') = ''" for field in _KEV_REQUIRED_FIELDS
    )
    format_error = case_when(
        {
            "not_object": "entry IS NULL",
            "missing_field": missing_field,
            "bad_id": f"NOT {is_cve_id('entry.cveID')}",
        }
    )
    bad_due_date = f"entry.dueDate <> '' AND {parse_iso_date('entry.dueDate')} IS NULL"
    entries = catalogs.entries.selectExpr(
        "path",
        "position",
        "fetched_at",
        "entry.cveID AS cve_id",
        f"{format_error} AS malformed",
        f"{parse_iso_date('entry.dateAdded')} IS NULL OR ({bad_due_date}) AS bad_date",
    )
    duplicates = (
        entries.where("malformed IS NULL")
        .groupBy(batch, "cve_id")
        .agg(
            *columns("min(struct(path, position)) AS first_place", "count(*) AS copies")
        )
        .where("copies > 1")
    )
    content_error = case_when(
        {"repeated_id": "struct(path, position) > first_place", "bad_date": "bad_date"}
    )
    return (
        look_up(entries, duplicates, [batch, "cve_id"], "left")
        .selectExpr(
            "path",
            "position",
            "fetched_at",
            "cve_id",
            f"coalesce(malformed, {content_error}) AS problem",
        )
        .where("problem IS NOT NULL")
    )


def validate_kev(
    catalogs: kev.Catalogs,
    entry_errors: DataFrame,
    stored_row_count: int,
    min_percent: int = KEV_MIN_PERCENT,
) -> DataFrame:
    """Accept each snapshot, or reject it as 'invalid', 'empty' or 'shrunk' (below ``min_percent`` of the table).

    Each accepted snapshot sets the baseline row count for the next, so validation is a fold in fetch order. The fold
    runs over one summary row per fetch, regardless of catalog size.
    """
    batches = _kev_batch_stats(catalogs, entry_errors, "fetched_at")
    verdict_expr = partial(_kev_verdict_expr, min_percent=min_percent)
    last_size = "element_at(sizes, -1)"
    sizes = f"""aggregate(batches, CAST(array({stored_row_count}) AS ARRAY<BIGINT>), (sizes, batch) ->
        array_append(sizes, IF({verdict_expr(last_size)} = 'accepted', batch.entries, {last_size})))"""
    return (
        batches.agg(F.expr("sort_array(collect_list(struct(*))) AS batches"))
        .selectExpr(
            f"inline(arrays_zip(batches, slice({sizes}, 1, size(batches)))) AS (batch, rows_before)"
        )
        .selectExpr(
            "batch.*", "rows_before", f"{verdict_expr('rows_before')} AS verdict"
        )
    )


def validate_kev_files(catalogs: kev.Catalogs) -> DataFrame:
    """Accept each file independently, or reject it as 'invalid' or 'empty'. A file may hold a partial catalog."""
    file_stats = _kev_batch_stats(
        catalogs, kev_entry_problems(catalogs, "path"), "path"
    )
    return file_stats.alias("batch").selectExpr(
        "*", f"{_kev_verdict_expr('0', min_percent=0)} AS verdict"
    )


def _kev_batch_stats(
    catalogs: kev.Catalogs, entry_errors: DataFrame, batch: str
) -> DataFrame:
    file_stats = catalogs.files.groupBy(batch).agg(
        *columns(
            "count(*) AS files",
            "count_if((row_count = stated_count) IS NOT TRUE) AS bad_files",
            "coalesce(sum(row_count), 0) AS entries",
        )
    )
    error_counts = entry_errors.groupBy(batch).agg(F.expr("count(*) AS bad_entries"))
    return file_stats.join(error_counts, batch, "left").fillna(0, ["bad_entries"])


def _kev_verdict_expr(rows_before: str, min_percent: int) -> str:
    rejection_rules = {
        "invalid": "batch.bad_files + batch.bad_entries > 0",
        "empty": "batch.entries = 0",
        "shrunk": f"batch.entries * 100 < {rows_before} * {min_percent}",
    }
    return case_when(rejection_rules, otherwise="accepted")


def summarize_epss_batches(files: DataFrame, batch: str = "fetched_at") -> DataFrame:
    """Return each batch's total and invalid file counts, and the score date its valid files share (null if none)."""
    valid_date = "IF(problem IS NULL, score_date, NULL)"
    shared_date = f"IF(min({valid_date}) = max({valid_date}), min({valid_date}), NULL) AS score_date"
    return files.groupBy(batch).agg(
        *columns(shared_date, "count(*) AS files", "count(problem) AS bad_files")
    )


def validate_epss(
    scores: epss.ScoreFiles, min_rows: int = EPSS_MIN_ROWS, batch: str = "fetched_at"
) -> DataFrame:
    """Count errors per batch. Accept batches with no errors, a single score date and at least ``min_rows`` rows."""
    count_exprs = {
        "row_count": "count(*)",
        "unparsable": "count_if(unparsable)",
        "duplicates": "count(*) - count(DISTINCT cve_id)",
        "bad_ids": f"count_if(NOT {is_cve_id('cve_id')})",
        "bad_scores": "count_if(epss IS NULL OR epss < 0 OR epss > 1)",
        "bad_percentiles": "count_if(percentile < 0 OR percentile > 1)",
    }
    line_stats = scores.lines.groupBy(batch).agg(
        *columns(*(f"{expr} AS {name}" for name, expr in count_exprs.items()))
    )
    batches = (
        summarize_epss_batches(scores.files, batch)
        .join(line_stats, batch, "left")
        .selectExpr(
            batch,
            "score_date",
            "files",
            "bad_files",
            *(f"coalesce({name}, 0) AS {name}" for name in count_exprs),
        )
    )
    error_count = " + ".join(_EPSS_ERROR_COLUMNS)
    return batches.selectExpr(
        "*",
        f"score_date IS NOT NULL AND {error_count} = 0 AND row_count >= {min_rows} AS accepted",
    )


def validate_nvd(
    staged: nvd.StagedRecords, extra_aggregates: Mapping[str, str] | None = None
) -> DataFrame:
    """Count errors in each batch's deduplicated records. Accept error-free batches, except for empty feeds.

    ``extra_aggregates`` maps column names to aggregates over those records' ``last_modified``, run in the same pass.
    """
    is_record = "position >= 0"
    counts = staged.rows.groupBy(*staged.batch).agg(
        *columns(
            "count(file.row_count) AS files",
            "count_if(file.bad_file) AS bad_files",
            f"count_if({is_record}) AS kept",
            f"sum(file.row_count) - count_if({is_record}) AS collapsed",
            f"count_if({is_record} AND NOT {is_cve_id('cve_id')}) AS bad_ids",
            f"count_if({is_record} AND (published IS NULL OR last_modified IS NULL)) AS bad_dates",
            f"count_if({is_record} AND vuln_status IS NULL) AS no_status",
            *(
                f"{aggregate} AS {name}"
                for name, aggregate in (extra_aggregates or {}).items()
            ),
        )
    )
    return counts.selectExpr(
        "*",
        f"{' + '.join(_NVD_ERROR_COLUMNS)} = 0 AND (kept > 0 OR source <> '{nvd.FEED_SOURCE}') AS accepted",
    )
