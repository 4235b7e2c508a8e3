"""Parse package advisories in OSV format."""

from pyspark.sql import DataFrame

from patchrank.functions.arrays import last_where, drop_nulls, sorted_distinct
from patchrank.functions.documents import parse_json_document
from patchrank.functions.text import CVE_PREFIX
from patchrank.operators.relational import compute_once

_ADVISORY_SCHEMA = """STRUCT<aliases: ARRAY<STRING>, summary: STRING, severity: ARRAY<STRUCT<type: STRING, score: STRING>>,
    affected: ARRAY<STRUCT<package: STRUCT<name: STRING, ecosystem: STRING>, versions: ARRAY<STRING>,
        ranges: ARRAY<STRUCT<type: STRING,
            events: ARRAY<STRUCT<introduced: STRING, fixed: STRING, last_affected: STRING>>>>>>>"""


def read_advisories(raw_df: DataFrame) -> DataFrame:
    """Parse fetched advisories into typed rows, dropping documents that are not valid JSON objects."""
    return filter_readable(parse_advisories(raw_df))


def filter_readable(parsed_df: DataFrame) -> DataFrame:
    """Keep only the advisories that parsed successfully."""
    return parsed_df.where("is_readable").drop("is_readable")


def parse_advisories(raw_df: DataFrame) -> DataFrame:
    """Parse each fetched document into a typed row, setting ``is_readable`` if it is a valid JSON object.

    ``vuln_key`` identifies the vulnerability, so that advisories can be deduplicated across publishers. It is the
    lexicographically smallest CVE ID among the advisory's ID and aliases, falling back to the smallest ID of any kind.
    """
    parsed_df = compute_once(
        raw_df, advisory=parse_json_document("doc", _ADVISORY_SCHEMA)
    )
    ids_expr = f"array_append({drop_nulls('advisory.aliases')}, osv_id)"
    return parsed_df.selectExpr(
        "*", f"{sorted_distinct(ids_expr)} AS aliases"
    ).selectExpr(
        "osv_id",
        f"coalesce(get(filter(aliases, alias -> startswith(alias, '{CVE_PREFIX}')), 0), aliases[0]) AS vuln_key",
        "aliases",
        "advisory.summary",
        f"{_vector_expr('CVSS_V3')} AS cvss3_vector",
        f"{_vector_expr('CVSS_V4')} AS cvss4_vector",
        "modified",
        "fetched_at",
        "advisory.affected",
        "advisory IS NOT NULL AS is_readable",
    )


def _vector_expr(severity_type: str) -> str:
    return (
        last_where("advisory.severity", f"entry -> entry.type = '{severity_type}'")
        + ".score"
    )
