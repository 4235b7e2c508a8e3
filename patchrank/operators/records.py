"""Parse CVE records into scores, assessments, weaknesses, references and products.

Every derived value depends on a single record, so it is computed per row with array functions. Exploding each array,
aggregating it and joining it back would require five shuffles. This approach needs none, and Spark prunes any columns
that the caller does not use.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from patchrank.functions import cvss
from patchrank.functions.arrays import (
    first_non_null,
    flatten_non_null,
    most_frequent,
    drop_nulls,
    sorted_distinct,
)
from patchrank.functions.documents import json_lists
from patchrank.functions.expressions import (
    case_when,
    sql_literal_list,
    ordinal_position,
)
from patchrank.functions.text import parse_iso_timestamp, trim_spaces
from patchrank.operators.relational import compute_once, latest_per_key

# Score providers, highest priority first: NVD analysts, the CNA that published the CVE, then any other source.
PROVIDERS = ("nvd", "cna", "other")
# CVSS versions in each family, newest first.
FAMILY_VERSIONS = {"cvss3": ("3.1", "3.0"), "cvss4": ("4.0",), "cvss2": ("2.0",)}
COORDINATOR_ROLE = "CISA Coordinator"
REFERENCE_FLAGS = {
    "has_exploit_reference": "Exploit",
    "has_patch_reference": "Patch",
    "has_vendor_advisory": "Vendor Advisory",
}

# The largest fact columns: arrays holding every entry of a record. The profile needs only values selected from them.
ENTRY_LISTS = ("scores", "assessments", "weaknesses", "refs")
SSVC_COLUMNS = (
    "ssvc_assessed_at",
    "ssvc_exploitation",
    "ssvc_automatable",
    "ssvc_technical_impact",
)
_FAMILY_FIELDS = ("score", "severity", "vector", "provider")

_METRIC = """STRUCT<source: STRING, type: STRING, baseSeverity: STRING,
    cvssData: STRUCT<version: STRING, vectorString: STRING, baseScore: DECIMAL(3,1), baseSeverity: STRING>,
    ssvcData: STRUCT<timestamp: STRING, role: STRING, version: STRING,
        options: ARRAY<STRUCT<exploitation: STRING, automatable: STRING, technicalImpact: STRING>>>>"""


def current_records(records: DataFrame) -> DataFrame:
    """Return the latest version of each CVE, regardless of load order."""
    return latest_per_key(records, ["cve_id"], ["last_modified", "loaded_at"])


def record_facts(records: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """Parse each record into one wide row of facts, passing the ``carried`` columns through.

    The tables below are views of this DataFrame.
    """
    parsed_df = records.selectExpr("*", f"{json_lists('metrics', _METRIC)} AS lists")
    extracted_df = parsed_df.selectExpr(
        *carried,
        "cve_id",
        "source_identifier",
        "published",
        "last_modified",
        "vuln_status",
        "vuln_status = 'Rejected' AS is_rejected",
        f"{trim_spaces('description_en')} AS description",
        f"{sorted_distinct(flatten_non_null('cve_tags.tags'))} AS cve_tags",
        "loaded_at",
        f"{_scores()} AS scores",
        f"{_assessments_expr()} AS assessments",
        f"{_weaknesses_expr()} AS weaknesses",
        "refs",
        f"{flatten_non_null('refs.tags')} AS reference_tags",
        f"{_product_pairs_expr()} AS pairs",
    )
    resolved_df = extracted_df.selectExpr(
        "*",
        *(
            f"{_best_score_expr(versions)} AS {family}"
            for family, versions in FAMILY_VERSIONS.items()
        ),
        *(
            f"{_highest_v31_score_expr(provider)} AS {provider}_v31_score"
            for provider in ("nvd", "cna")
        ),
        f"{_latest_assessment_expr()} AS ssvc",
        f"{most_frequent('pairs')} AS main_pair",
    )
    preferred_family_expr = case_when(
        {family[-1]: f"{family}.score IS NOT NULL" for family in cvss.CVSS_VERSIONS}
    )
    return resolved_df.selectExpr(
        f"* EXCEPT ({', '.join(FAMILY_VERSIONS)}, ssvc, pairs, main_pair, reference_tags)",
        *(
            f"{family}.{field} AS {family}_{field}"
            for family in FAMILY_VERSIONS
            for field in _FAMILY_FIELDS
        ),
        "nvd_v31_score <> cna_v31_score AS cvss3_sources_disagree",
        "coalesce(cvss3.score, cvss4.score, cvss2.score) AS cvss_score",
        "coalesce(cvss3.severity, cvss4.severity, cvss2.severity) AS cvss_severity",
        f"{preferred_family_expr} AS cvss_family",
        *(
            f"ssvc.{column.removeprefix('ssvc_')} AS {column}"
            for column in SSVC_COLUMNS
        ),
        f"{sorted_distinct('filter(weaknesses, weakness -> weakness.is_specific).cwe_id')} AS cwe_ids",
        *(
            f"array_contains(reference_tags, '{tag}') IS TRUE AS {flag}"
            for flag, tag in REFERENCE_FLAGS.items()
        ),
        "sort_array(array_distinct(transform(pairs, pair -> pair.vendor || ':' || pair.product))) AS products",
        "main_pair.vendor AS main_vendor",
        "main_pair.product AS main_product",
    )


def with_stored_part(facts: DataFrame, part: DataFrame) -> DataFrame:
    """Replace columns in ``facts`` with those of the stored view ``part``, using a left join on ``cve_id``.

    CVEs missing from ``part`` get nulls or defaults rather than their original values.
    """
    defaults = {"cwe_ids": "array()", "products": "array()"} | dict.fromkeys(
        REFERENCE_FLAGS, "false"
    )
    joined_df = facts.drop(*part.drop("cve_id").columns).join(part, "cve_id", "left")
    return joined_df.withColumns(
        {
            c: expr(f"coalesce({c}, {defaults[c]})")
            for c in part.columns
            if c in defaults
        }
    )


def exclude_rejected(facts: DataFrame) -> DataFrame:
    """Filter out rejected CVEs."""
    return facts.where("NOT is_rejected")


def record_headers(facts: DataFrame) -> DataFrame:
    """Select the cleaned top-level fields of each CVE."""
    return facts.select(
        "cve_id",
        "source_identifier",
        "published",
        "last_modified",
        "vuln_status",
        "is_rejected",
        "description",
        "cve_tags",
        "loaded_at",
    )


def cvss_scores(facts: DataFrame) -> DataFrame:
    """Return one row per CVSS score, across all versions and sources."""
    return facts.selectExpr("cve_id", "inline(coalesce(scores, array()))").drop(
        "provider"
    )


def ssvc_assessments(facts: DataFrame) -> DataFrame:
    """Return one row per SSVC assessment (exploitation, automatability and impact), across all roles."""
    return facts.selectExpr("cve_id", "inline(coalesce(assessments, array()))")


def weakness_entries(facts: DataFrame) -> DataFrame:
    """Return each CVE's distinct CWE entries with their sources, including placeholder CWEs."""
    return facts.selectExpr(
        "cve_id", "inline(coalesce(weaknesses, array()))"
    ).distinct()


def reference_entries(facts: DataFrame) -> DataFrame:
    """Return one row per reference with its URL, source and tags."""
    references_df = facts.selectExpr("cve_id", "explode(refs) AS link")
    return references_df.selectExpr(
        "cve_id", "link.url", "link.source", "coalesce(link.tags, array()) AS tags"
    )


def chosen_cvss(facts: DataFrame) -> DataFrame:
    """Return the preferred score per CVSS family and overall, for CVEs with at least one score."""
    family_cols = [
        f"{family}_{field}" for family in FAMILY_VERSIONS for field in _FAMILY_FIELDS
    ]
    summary_cols = [
        "cvss3_sources_disagree",
        "cvss_score",
        "cvss_severity",
        "cvss_family",
    ]
    return _filter_without_reparsing(
        facts, "size(scores) > 0", *family_cols, *summary_cols
    ).drop("cvss2_provider")


def latest_ssvc(facts: DataFrame) -> DataFrame:
    """Return the latest CISA Coordinator assessment for each CVE that has one."""
    return _filter_without_reparsing(
        facts, f"array_contains(assessments.role, '{COORDINATOR_ROLE}')", *SSVC_COLUMNS
    )


def cve_weaknesses(facts: DataFrame) -> DataFrame:
    """Return the non-placeholder CWE IDs for each CVE that has any."""
    return _filter_without_reparsing(facts, "size(cwe_ids) > 0", "cwe_ids")


def cve_reference_flags(facts: DataFrame) -> DataFrame:
    """Return the reference count and the exploit, patch and vendor advisory flags for CVEs with references."""
    return facts.where("size(refs) > 0").selectExpr(
        "cve_id", "bigint(size(refs)) AS reference_count", *REFERENCE_FLAGS
    )


def cve_products(facts: DataFrame) -> DataFrame:
    """Return the affected products and the most frequent vendor/product pair for CVEs that list products."""
    products_df = _filter_without_reparsing(
        facts, "size(products) > 0", "products", "main_vendor", "main_product"
    )
    return products_df.selectExpr(
        "cve_id",
        "products",
        "bigint(size(products)) AS product_count",
        "main_vendor",
        "main_product",
    )


def vector_traits(cves: DataFrame) -> DataFrame:
    """Derive automatability and total impact from each CVE's preferred CVSS vector, or null if it has none."""
    return cves.selectExpr(
        "cve_id",
        f"{cvss.vector_source()} AS vector_source",
        f"{cvss.is_automatable()} AS derived_automatable",
        f"{cvss.has_total_impact()} AS derived_total_impact",
    )


def _filter_without_reparsing(
    facts: DataFrame, condition: str, *columns: str
) -> DataFrame:
    """Filter on a derived value without parsing the record twice, then select ``cve_id`` and ``columns``."""
    flagged_df = compute_once(facts, kept=condition)
    return flagged_df.where("kept").select("cve_id", *columns)


def _scores() -> str:
    entries = flatten_non_null(
        "map_values(map_filter(lists, (name, entries) -> startswith(name, 'cvssMetricV')))"
    )
    provider = case_when(
        {"nvd": "entry.type = 'Primary'", "cna": "entry.source = source_identifier"},
        "other",
    )
    return f"""transform({entries}, entry -> struct(
        entry.cvssData.version AS cvss_version,
        entry.source AS source,
        entry.type AS source_type,
        entry.cvssData.baseScore AS base_score,
        upper(coalesce(entry.cvssData.baseSeverity, entry.baseSeverity)) AS base_severity,
        entry.cvssData.vectorString AS vector,
        {provider} AS provider))"""


def _assessments_expr() -> str:
    return f"""transform(lists['ssvcV203'], entry -> struct(
        entry.source AS source,
        entry.ssvcData.role AS role,
        entry.ssvcData.version AS ssvc_version,
        {parse_iso_timestamp("entry.ssvcData.timestamp")} AS assessed_at,
        {first_non_null("entry.ssvcData.options.exploitation")} AS exploitation,
        {first_non_null("entry.ssvcData.options.automatable")} AS automatable,
        {first_non_null("entry.ssvcData.options.technicalImpact")} AS technical_impact))"""


def _weaknesses_expr() -> str:
    return flatten_non_null(
        """transform(weaknesses, entry -> transform(filter(entry.description, text -> text.lang = 'en'), text -> struct(
            entry.source AS source, entry.type AS source_type,
            text.value AS cwe_id, startswith(text.value, 'CWE-') AS is_specific)))"""
    )


def _product_pairs_expr() -> str:
    """Build SQL to extract vendor and product (fields 4 and 5) from each CPE. Also splits on escaped colons."""
    fields = f"transform({drop_nulls('cpes')}, cpe -> split(cpe, ':', 6))"
    pair = "struct(ifnull(get(field, 3), '') AS vendor, ifnull(get(field, 4), '') AS product)"
    return f"transform({fields}, field -> {pair})"


def _best_score_expr(versions: tuple[str, ...]) -> str:
    """Build SQL to select the preferred score by provider priority, then newest version, then highest base score.

    Structs compare field by field, so ``array_min`` returns the top-ranked entry. The IS NULL fields sort nulls last.
    """
    return f"""array_min(transform(filter(scores, s -> s.cvss_version IN ({sql_literal_list(versions)})), s -> struct(
        {ordinal_position("s.provider", PROVIDERS)} AS provider_place,
        {ordinal_position("s.cvss_version", versions)} AS version_place,
        s.base_score IS NULL AS no_score, -s.base_score AS mildness,
        s.vector IS NULL AS no_vector, s.vector AS vector,
        s.base_severity IS NULL AS no_severity, s.base_severity AS severity,
        s.base_score AS score, s.provider AS provider)))"""


def _highest_v31_score_expr(provider: str) -> str:
    return f"array_max(filter(scores, s -> s.cvss_version = '3.1' AND s.provider = '{provider}').base_score)"


def _latest_assessment_expr() -> str:
    return f"""array_min(transform(filter(assessments, a -> a.role = '{COORDINATOR_ROLE}'), a -> struct(
        a.assessed_at IS NULL AS no_time, TIMESTAMP_NTZ '2000-01-01' - a.assessed_at AS earliness,
        a.exploitation IS NULL AS no_exploitation, a.exploitation AS exploitation,
        a.automatable IS NULL AS no_automatable, a.automatable AS automatable,
        a.technical_impact IS NULL AS no_impact, a.technical_impact AS technical_impact,
        a.assessed_at AS assessed_at)))"""
