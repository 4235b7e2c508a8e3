"""Parse NVD CVE records from landed yearly feeds and API change pages, which share one JSON schema.

Files in a landing folder are split into chunks on read, so records are parsed, deduplicated, typed and written in
parallel. Validation, merges and load logs all start from those rows, so no step holds a whole file in memory.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from patchrank.functions.arrays import flatten_non_null, sorted_distinct
from patchrank.functions.expressions import (
    case_when,
    let,
    sql_literal_list,
    sql_literal,
)
from patchrank.functions.text import (
    parse_iso_timestamp,
    lines,
    is_full_match,
    strip,
    lookup_value,
)
from patchrank.operators.relational import latest_per_key
from patchrank.sources.inputs import CVE_TAGS, REFERENCES, TRANSLATIONS, WEAKNESSES
from patchrank.sources.landing import CONTENT_HASH_EXPR, Landed
from patchrank.sources.scratch import materialize

FEED_SOURCE = "nvd_feed"
API_SOURCE = "nvd_api"

# Batch keys for validation: either all files from one fetch, or each file individually.
FETCH_KEY = ("source", "fetched_at")
FILE_KEY = (*FETCH_KEY, "path")

# Columns of a stored record. Metrics are kept as raw JSON so that a new scoring version does not require a reload.
RECORD_COLUMNS = (
    "cve_id",
    "source_identifier",
    "published",
    "last_modified",
    "vuln_status",
    "cve_tags",
    "description_en",
    "metrics",
    "weaknesses",
    "refs",
    "cpes",
    "loaded_at",
)

_ELEMENT_SCHEMA = f"""STRUCT<cve: STRUCT<id: STRING, sourceIdentifier: STRING, published: STRING, lastModified: STRING,
    vulnStatus: STRING, cveTags: ARRAY<STRUCT<sourceIdentifier: STRING, tags: ARRAY<STRING>>>,
    descriptions: {TRANSLATIONS}, metrics: STRING, weaknesses: {WEAKNESSES}, `references`: {REFERENCES},
    configurations: ARRAY<STRUCT<nodes: ARRAY<STRUCT<
        cpeMatch: ARRAY<STRUCT<vulnerable: BOOLEAN, criteria: STRING>>>>>>>>"""

_IS_RECORD_FILE = f"source IN ({sql_literal_list([FEED_SOURCE, API_SOURCE])})"
_FILE_YEAR_PATTERN = r"(?<!\d)(20\d\d)(?!\d)[^/]*\z"
FEED_YEAR = (
    f"try_cast(regexp_extract(url, {sql_literal(_FILE_YEAR_PATTERN)}, 1) AS INT)"
)


class StagedRecords(NamedTuple):
    """Materialized ``rows``: one per file, with its metadata in ``file``, and one per CVE in each ``batch``."""

    rows: DataFrame
    batch: Sequence[str]

    @property
    def files(self) -> DataFrame:
        return self.rows.where("position < 0").select(*FILE_KEY, "file.*")

    @property
    def records(self) -> DataFrame:
        """The latest record for each CVE in each batch. Ties go to the last record in the last file."""
        return self.rows.where("position >= 0").drop("file")

    def where(self, condition: str) -> StagedRecords:
        """Filter the rows by a condition on the ``batch`` columns."""
        return self._replace(rows=self.rows.where(condition))


def stage_records(
    landed: Landed, batch_key: Sequence[str] = FETCH_KEY
) -> StagedRecords:
    """Parse each landed feed and API page once, and materialize the deduplicated records."""
    return StagedRecords(
        materialize(_deduplicate_records(landed, batch_key)), batch_key
    )


def parse_records(landed: Landed) -> DataFrame:
    """Return one typed row per CVE record in the landed files, including duplicates."""
    cves = _parse_pages(landed).selectExpr(
        *FILE_KEY, "first", "posexplode(cves) AS (place, cve)"
    )
    return _extract_cve_columns(
        cves.selectExpr(*FILE_KEY, "first + place AS position", "cve")
    )


def verify_feeds(digests: DataFrame) -> DataFrame:
    """Check each feed file in ``digests`` against the size and hash in its manifest."""
    return _with_manifest_verdict(digests.where(f"source = '{FEED_SOURCE}'"))


def _parse_pages(landed: Landed) -> DataFrame:
    """Return chunks of ``cves``, with ``file`` metadata once per file.

    ``bad_file`` flags unreadable files and feeds that fail manifest validation.
    """
    chunks = _with_manifest_verdict(
        landed.where(_IS_RECORD_FILE).json_lists("vulnerabilities", _ELEMENT_SCHEMA)
    )
    file_struct = f"""struct(url, sha256, {CONTENT_HASH_EXPR}, length IS NULL OR (source = '{FEED_SOURCE}' AND verdict <> 'ok') AS bad_file,
        coalesce(length, 0) AS row_count)"""
    return chunks.selectExpr(
        *FILE_KEY,
        f"IF(is_file, {file_struct}, NULL) AS file",
        "first",
        "elements.cve AS cves",
    )


def _deduplicate_records(landed: Landed, batch_key: Sequence[str]) -> DataFrame:
    """Keep the latest record per CVE and batch, plus one metadata row per file.

    A null prepended to each file's array becomes its metadata row, which is keyed by path so that it is never dropped.
    """
    explode_expr = (
        "posexplode(concat(array(NULL), coalesce(cves, array()))) AS (place, cve)"
    )
    exploded = _parse_pages(landed).selectExpr(*FILE_KEY, "file", "first", explode_expr)
    records = exploded.where("place > 0 OR file IS NOT NULL").selectExpr(
        *FILE_KEY,
        "first + place - 1 AS position",
        "cve",
        "IF(place = 0, file, NULL) AS file",
        "IF(place = 0, path, NULL) AS own_path",
        "cve.id AS id",
        f"{parse_iso_timestamp('cve.lastModified')} AS version",
    )
    deduplicated = latest_per_key(
        records, ["id", *batch_key, "own_path"], ["version", "path", "position"]
    )
    return _extract_cve_columns(deduplicated.drop("own_path", "id", "version"))


def _extract_cve_columns(cves: DataFrame) -> DataFrame:
    cpe_matches = flatten_non_null(
        f"{flatten_non_null('cve.configurations.nodes')}.cpeMatch"
    )
    return cves.selectExpr(
        "* EXCEPT (cve)",
        "cve.id AS cve_id",
        "cve.sourceIdentifier AS source_identifier",
        f"{parse_iso_timestamp('cve.published')} AS published",
        f"{parse_iso_timestamp('cve.lastModified')} AS last_modified",
        "cve.vulnStatus AS vuln_status",
        f"CAST(cve.cveTags AS {CVE_TAGS}) AS cve_tags",
        "get(filter(cve.descriptions, text -> text.lang = 'en'), 0).value AS description_en",
        "cve.metrics",
        "cve.weaknesses",
        "cve.`references` AS refs",
        f"{sorted_distinct(f'filter({cpe_matches}, cpe -> cpe.vulnerable).criteria')} AS cpes",
        "fetched_at AS loaded_at",
    )


def _with_manifest_verdict(files: DataFrame) -> DataFrame:
    pairs = f"transform({lines('manifest')}, line -> {strip('line')})"
    size = let(
        "size",
        lookup_value("size", pairs),
        f"IF({is_full_match('size', '[0-9]+')}, try_cast(size AS BIGINT), NULL)",
    )
    comparison = files.selectExpr(
        "*",
        f"{size} AS expected_size",
        f"lower({lookup_value('sha256', pairs)}) AS expected_sha256",
        "bytes AS actual_size",
        "sha256 AS actual_sha256",
    )
    verdict = case_when(
        {
            "bad_manifest": "expected_size IS NULL OR expected_sha256 IS NULL",
            "size_mismatch": "actual_size <> expected_size",
            "hash_mismatch": "actual_sha256 <> expected_sha256",
        },
        otherwise="ok",
    )
    return comparison.selectExpr("*", f"{verdict} AS verdict")
