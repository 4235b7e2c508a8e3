"""Parse the Known Exploited Vulnerabilities (KEV) catalog from landed JSON files.

Files in a folder are split into chunks that are parsed, validated and loaded in parallel, so no row holds a whole file.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from patchrank.functions.text import parse_iso_date
from patchrank.sources.landing import CONTENT_HASH_EXPR, Landed, LandedFolders
from patchrank.sources.scratch import materialize

_HEADER_TYPES = {"catalogVersion": "VARIANT", "count": "DOUBLE"}
_ENTRY_SCHEMA = """STRUCT<cveID: STRING, vendorProject: STRING, product: STRING, vulnerabilityName: STRING,
    dateAdded: STRING, shortDescription: STRING, requiredAction: STRING, dueDate: STRING,
    knownRansomwareCampaignUse: STRING, notes: STRING, cwes: ARRAY<STRING>>"""


class Catalogs(NamedTuple):
    """Parsed ``rows``: metadata once per file in ``file``, and each readable file's entries in ``elements`` chunks."""

    rows: DataFrame

    @property
    def files(self) -> DataFrame:
        """One row per file. ``row_count`` is null unless the file is complete JSON with a version and an entry array."""
        return self.rows.where("file IS NOT NULL").select(
            "path", "fetched_at", "catalog_version", "file.*"
        )

    @property
    def entries(self) -> DataFrame:
        """One row per raw ``entry``, with its ``position`` in the file."""
        exploded = self.rows.selectExpr("*", "posexplode(elements) AS (place, entry)")
        return exploded.selectExpr(
            "path",
            "fetched_at",
            "catalog_version",
            "first + place AS position",
            "entry",
        )

    def where(self, condition: str) -> Catalogs:
        """Filter the catalogs by a condition on ``path`` or ``fetched_at``."""
        return Catalogs(self.rows.where(condition))


def parse_catalogs(landed: Landed) -> Catalogs:
    """Parse the landed KEV files. Use ``stage_catalogs`` if the result is read more than once."""
    chunks = landed.where("source = 'kev'").json_lists(
        "vulnerabilities", _ENTRY_SCHEMA, _HEADER_TYPES
    )
    has_version = "schema_of_variant(header.catalogVersion) = 'STRING'"
    file_struct = f"struct(url, sha256, {CONTENT_HASH_EXPR}, header.count AS stated_count, IF({has_version}, length, NULL) AS row_count)"
    df = chunks.selectExpr(
        "path",
        "fetched_at",
        "string(header.catalogVersion) AS catalog_version",
        f"IF(is_file, {file_struct}, NULL) AS file",
        "first",
        f"IF({has_version}, elements, NULL) AS elements",
    )
    return Catalogs(df)


def stage_catalogs(landed: Landed) -> Catalogs:
    """Parse and materialize the catalogs for reuse. Folder inputs are already materialized during chunking."""
    catalogs = parse_catalogs(landed)
    return (
        catalogs
        if isinstance(landed, LandedFolders)
        else Catalogs(materialize(catalogs.rows))
    )


def catalog_entries(catalogs: Catalogs) -> DataFrame:
    """Return one typed row per catalog entry, including invalid entries, with text fields unchanged."""
    return catalogs.entries.selectExpr(
        "path",
        "position",
        "entry.cveID AS cve_id",
        "entry.vendorProject AS vendor_project",
        "entry.product",
        "entry.vulnerabilityName AS vulnerability_name",
        f"{parse_iso_date('entry.dateAdded')} AS date_added",
        "entry.shortDescription AS short_description",
        "entry.requiredAction AS required_action",
        f"{parse_iso_date('entry.dueDate')} AS due_date",
        "entry.knownRansomwareCampaignUse AS known_ransomware_use",
        "entry.notes",
        "coalesce(entry.cwes, array()) AS cwes",
        "catalog_version",
        "fetched_at AS loaded_at",
    )
