"""Parse saved dependency resolver reports, which list every package an asset would install."""

from pyspark.sql import DataFrame

from patchrank.functions.documents import parse_json_array
from patchrank.functions.expressions import let
from patchrank.functions.text import canonicalize_package_name
from patchrank.operators.relational import compute_once

_INSTALL_SCHEMA = (
    "STRUCT<metadata: STRUCT<name: STRING, version: STRING>, requested: BOOLEAN>"
)


def readable_reports(reports: DataFrame) -> DataFrame:
    """Return ``(asset, scanned_at, packages)`` for reports that are complete JSON with an install list."""
    return parse_reports(reports).where("is_readable").drop("is_readable")


def parse_reports(reports: DataFrame) -> DataFrame:
    """Return ``(asset, scanned_at, packages, is_readable)`` for every report.

    Packages are deduplicated by canonical name, keeping the first entry.
    """
    parsed = compute_once(
        reports, install=parse_json_array("report", "install", _INSTALL_SCHEMA)
    )
    valid_entries = "filter(install, entry -> entry.metadata.name IS NOT NULL AND entry.metadata.version IS NOT NULL)"
    sorted_entries = f"""sort_array(transform({valid_entries}, (entry, place) -> named_struct(
        'package', {canonicalize_package_name("entry.metadata.name")}, 'place', place,
        'version', entry.metadata.version, 'requested', coalesce(entry.requested, false))))"""
    deduplicated_entries = "filter(entries, (entry, i) -> i = 0 OR entry.package <> entries[i - 1].package)"
    packages = let("entries", sorted_entries, deduplicated_entries)
    return parsed.selectExpr(
        "asset",
        "scanned_at",
        f"{packages} AS packages",
        "install IS NOT NULL AS is_readable",
    )


def explode_report_packages(reports: DataFrame) -> DataFrame:
    """Return one row per readable report and package."""
    packages = reports.selectExpr(
        "asset", "scanned_at", "inline(coalesce(packages, array()))"
    )
    return packages.select("asset", "package", "version", "requested", "scanned_at")
