"""Parse daily exploit probability (EPSS) scores from landed CSV files.

There are three formats: ``cve,epss``; ``cve,epss,percentile``; and the latter preceded by a comment line with the model
version and score date. Files in a directory are read with Spark's splittable line scan and joined to their headers, so
that a daily file of any size is parsed in parallel. Spark's CSV parser is not used, as it would skip or repair
malformed lines.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from patchrank.functions.expressions import case_when, is_in
from patchrank.functions.text import (
    parse_iso_date,
    lines,
    is_full_match,
    strip,
    lookup_value,
)
from patchrank.operators.relational import compute_once, look_up
from patchrank.sources.landing import (
    CONTENT_HASH_EXPR,
    Landed,
    LandedFolders,
    with_digests,
)
from patchrank.sources.scratch import materialize

SCORE_COLUMNS = (
    "score_date",
    "cve_id",
    "epss",
    "percentile",
    "model_version",
    "loaded_at",
)

SHORT_HEADER = "cve,epss"
FULL_HEADER = "cve,epss,percentile"
_NUMBER_OR_EMPTY = r"(?:[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?)?"


class ScoreFiles(NamedTuple):
    """Parsed EPSS files.

    ``files`` holds each file's header metadata and ``row_count``. ``lines`` holds one typed row per data line of the
    valid files. Malformed lines are flagged rather than dropped.
    """

    files: DataFrame
    lines: DataFrame

    def where(self, condition: str) -> ScoreFiles:
        """Filter both DataFrames by a condition on ``path``, ``fetched_at`` or ``score_date``."""
        return ScoreFiles(self.files.where(condition), self.lines.where(condition))


def read_headers(landed: Landed) -> DataFrame:
    """Return one row per EPSS file with its format, model version, score date and any validation error."""
    landed = landed.where("source = 'epss'")
    if isinstance(landed, LandedFolders):
        return _with_header(landed.digests(head_lines=2), "head")
    return _with_header(with_digests(landed.rows), r"substring_index(text, '\n', 2)")


def read_scores(landed: Landed) -> ScoreFiles:
    """Read and parse the landed EPSS files."""
    if isinstance(landed, LandedFolders):
        return _scan(landed.where("source = 'epss'"))
    files_df = read_headers(landed)
    lines_df = files_df.where("problem IS NULL").selectExpr(
        "*", f"posexplode({lines('text')}) AS (index, line)"
    )
    counted_df = files_df.selectExpr(
        "*", f"size(array_remove({lines('text')}, '')) - header_lines AS row_count"
    )
    return ScoreFiles(
        counted_df,
        _parse_score_lines(lines_df.withColumn("line_no", expr("index + 1"))),
    )


def _scan(landed: LandedFolders) -> ScoreFiles:
    files_df = materialize(read_headers(landed))
    invalid_paths = [
        row.path
        for row in files_df.where("problem IS NOT NULL").select("path").collect()
    ]
    lines_df = look_up(
        landed.where(f"NOT {is_in('path', invalid_paths)}").lines(), files_df, ["file"]
    )
    strip_cr_expr = r"IF(endswith(line, '\r') AND line_no <= line_feeds, left(line, length(line) - 1), line)"
    parsed_df = _parse_score_lines(lines_df.withColumn("line", expr(strip_cr_expr)))
    counts_df = parsed_df.groupBy("path", "fetched_at").agg(
        expr("count(*) AS row_count")
    )
    return ScoreFiles(
        files_df.join(counts_df, ["path", "fetched_at"], "left").fillna(
            0, ["row_count"]
        ),
        parsed_df,
    )


def _with_header(files_df: DataFrame, head_expr: str) -> DataFrame:
    files_df = compute_once(
        files_df, top=rf"transform(split({head_expr}, '\n'), line -> {strip('line')})"
    )
    comment_fields_expr = (
        "IF(startswith(top[0], '#'), split(substr(top[0], 2), ','), NULL)"
    )
    files_df = compute_once(
        files_df,
        header_lines="IF(startswith(top[0], '#'), 2, 1)",
        header="IF(startswith(top[0], '#'), coalesce(get(top, 1), ''), top[0])",
        model_version=lookup_value("model_version", comment_fields_expr),
        stated_day=parse_iso_date(
            f"left({lookup_value('score_date', comment_fields_expr)}, 10)"
        ),
    )
    error_expr = case_when(
        {
            "bad_header": f"header NOT IN ('{SHORT_HEADER}', '{FULL_HEADER}')",
            "date_mismatch": "stated_day <> requested_day",
            "no_date": "stated_day IS NULL AND requested_day IS NULL",
        }
    )
    return files_df.selectExpr(
        "* EXCEPT (top, header, stated_day)",
        CONTENT_HASH_EXPR,
        "coalesce(stated_day, requested_day) AS score_date",
        f"header = '{FULL_HEADER}' AS has_percentile",
        f"{error_expr} AS problem",
    )


def _parse_score_lines(lines_df: DataFrame) -> DataFrame:
    fields_df = lines_df.where("line_no > header_lines AND line <> ''").selectExpr(
        "*", "split(line, ',') AS fields"
    )
    is_parsable_expr = f"""size(fields) = IF(has_percentile, 3, 2)
        AND {is_full_match("get(fields, 1)", _NUMBER_OR_EMPTY)}
        AND (NOT has_percentile OR {is_full_match("get(fields, 2)", _NUMBER_OR_EMPTY)})"""
    flagged_df = fields_df.selectExpr("*", f"NOT ({is_parsable_expr}) AS unparsable")
    return flagged_df.selectExpr(
        "path",
        "int(line_no) AS line_no",
        "score_date",
        "nullif(fields[0], '') AS cve_id",
        "IF(unparsable, NULL, try_cast(get(fields, 1) AS DOUBLE)) AS epss",
        "IF(unparsable, NULL, try_cast(get(fields, 2) AS DOUBLE)) AS percentile",
        "model_version",
        "unparsable",
        "fetched_at",
        "fetched_at AS loaded_at",
    )
