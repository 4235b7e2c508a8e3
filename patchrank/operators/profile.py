"""Build one row per published CVE by joining its record with the KEV catalog and the latest EPSS scores."""

from pyspark.sql import DataFrame

from patchrank.functions.text import trim_spaces
from patchrank.operators.records import exclude_rejected
from patchrank.schemas import CVE_PROFILE


def clean_kev(kev_entries: DataFrame) -> DataFrame:
    """Normalize KEV catalog entries for joining and display."""
    return kev_entries.selectExpr(
        "cve_id",
        f"{trim_spaces('vendor_project')} AS vendor",
        f"{trim_spaces('product')} AS product",
        f"{trim_spaces('vulnerability_name')} AS vulnerability_name",
        "date_added",
        "due_date",
        f"{trim_spaces('short_description')} AS short_description",
        f"{trim_spaces('required_action')} AS required_action",
        "known_ransomware_use = 'Known' AS known_ransomware_use",
        "cwes AS cwe_ids",
        "catalog_version",
    )


def cve_evidence(facts: DataFrame, kev_entries: DataFrame) -> DataFrame:
    """Enrich non-rejected CVE records with KEV data, producing the profile without EPSS scores.

    KEV vendor and product names are more readable, so they take precedence. KEV CWE IDs are only a fallback.
    """
    kev = clean_kev(kev_entries).selectExpr(
        "cve_id",
        "true AS listed",
        "vendor AS kev_vendor",
        "product AS kev_product",
        "cwe_ids AS kev_cwe_ids",
        "date_added AS kev_date_added",
        "due_date AS kev_due_date",
        "known_ransomware_use",
    )
    return (
        exclude_rejected(facts)
        .join(kev, "cve_id", "left")
        .selectExpr(
            "* EXCEPT (cwe_ids, listed, kev_vendor, kev_product, kev_cwe_ids, known_ransomware_use)",
            "IF(size(cwe_ids) > 0, cwe_ids, coalesce(kev_cwe_ids, array())) AS cwe_ids",
            "coalesce(kev_vendor, main_vendor) AS vendor",
            "coalesce(kev_product, main_product) AS product",
            "listed IS TRUE AS in_kev",
            "known_ransomware_use IS TRUE AS kev_ransomware",
        )
    )


def cve_profile(evidence: DataFrame, latest_scores: DataFrame) -> DataFrame:
    """Left-join the latest day's EPSS scores onto the CVE evidence."""
    scores = latest_scores.selectExpr(
        "cve_id", "epss", "percentile AS epss_percentile", "score_date AS epss_date"
    )
    return CVE_PROFILE.conform(evidence.join(scores, "cve_id", "left"))
