"""Input table schemas and readers."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from patchrank.functions.expressions import Scalar, sql_literal_list
from patchrank.sources.folders import Folder

CVE_TAGS = "ARRAY<STRUCT<source_identifier: STRING, tags: ARRAY<STRING>>>"
TRANSLATIONS = "ARRAY<STRUCT<lang: STRING, value: STRING>>"
WEAKNESSES = f"ARRAY<STRUCT<source: STRING, type: STRING, description: {TRANSLATIONS}>>"
REFERENCES = "ARRAY<STRUCT<url: STRING, source: STRING, tags: ARRAY<STRING>>>"

SCHEMAS = {
    "epss_scores": """score_date DATE, cve_id STRING, epss DOUBLE, percentile DOUBLE, model_version STRING,
        loaded_at TIMESTAMP_NTZ""",
    "nvd_records": f"""cve_id STRING, source_identifier STRING, published TIMESTAMP_NTZ, last_modified TIMESTAMP_NTZ,
        vuln_status STRING, cve_tags {CVE_TAGS}, description_en STRING, metrics STRING, weaknesses {WEAKNESSES},
        refs {REFERENCES}, cpes ARRAY<STRING>, loaded_at TIMESTAMP_NTZ""",
    "kev_entries": """cve_id STRING, vendor_project STRING, product STRING, vulnerability_name STRING,
        date_added DATE, short_description STRING, required_action STRING, due_date DATE,
        known_ransomware_use STRING, notes STRING, cwes ARRAY<STRING>, catalog_version STRING,
        loaded_at TIMESTAMP_NTZ""",
    "landed_files": """path STRING, source STRING, fetched_at TIMESTAMP_NTZ, url STRING, requested_day DATE,
        manifest STRING, text STRING""",
    "load_log": "source STRING, version STRING, row_count BIGINT, url STRING, sha256 STRING, loaded_at TIMESTAMP_NTZ",
    "nvd_syncs": "mode STRING, covered_until TIMESTAMP_NTZ, cve_count BIGINT, finished_at TIMESTAMP_NTZ",
    "advisory_docs": "osv_id STRING, modified STRING, fetched_at TIMESTAMP_NTZ, doc STRING",
    "asset_registry": """entry_no BIGINT, name STRING, repo STRING, ref STRING, path STRING,
        requirements ARRAY<STRING>, direct_requirements ARRAY<STRING>, python STRING, publicly_exposed STRING,
        mission_impact STRING, trust_build_scripts BOOLEAN, alerts BOOLEAN""",
    "requirement_files": "asset STRING, file STRING, text STRING",
    "resolver_reports": "asset STRING, scanned_at TIMESTAMP_NTZ, report STRING",
    "open_tickets": "number BIGINT, title STRING, body STRING, is_pull_request BOOLEAN",
}


class MissingTable(LookupError):
    """Raised when a table is found in neither storage nor the inputs."""


def has_input(spark: SparkSession, data_dir: str | None, name: str) -> bool:
    return data_dir is not None and Folder(spark, data_dir).has(f"{name}.parquet")


def read_input(spark: SparkSession, data_dir: str | None, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a folder."""
    if not has_input(spark, data_dir, name):
        raise MissingTable(f"there is no table {name}")
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{data_dir}/{name}.parquet")


def stream_input(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a stream that processes each file once."""
    # The file stream source accepts a single file only if the path is a glob pattern.
    return file_stream(spark, SCHEMAS[name], files_per_batch).parquet(
        f"{data_dir}/{{{name}.parquet}}"
    )


def file_stream(
    spark: SparkSession, schema: str, files_per_batch: int | None = None
) -> DataStreamReader:
    """Build a file stream reader, overriding Spark's default of skipping files a week older than the newest."""
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def literal_table(
    spark: SparkSession, schema: str, rows: Iterable[Sequence[Scalar]]
) -> DataFrame:
    """Build a small DataFrame from SQL literals. Unlike ``createDataFrame``, this starts no Python workers."""
    structs = ", ".join(f"struct({sql_literal_list(row)})" for row in rows)
    return spark.sql(
        f"SELECT inline(CAST(array({structs}) AS ARRAY<STRUCT<{schema}>>))"
    )


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from joins and unions."""
    return literal_table(spark, schema, []).limit(0)
