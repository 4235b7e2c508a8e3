"""Streaming queries over the currently available data. Rerunning with the same ``out_dir`` resumes the stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from patchrank.sources.warehouse import Warehouse
from patchrank.streaming import dependencies, records, scores, warnings
from patchrank.streaming.increments import StreamOptions


def stream_nvd_pages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Stream NVD record files and return the latest record for each CVE."""
    warehouse = Warehouse(spark, out_dir)
    records.stream_records(warehouse, data_dir, options).awaitTermination()
    records_df = warehouse.read(records.RECORDS_TABLE)
    return records_df.select(
        "cve_id",
        "published",
        "last_modified",
        "vuln_status",
        "description_en",
        "cpes",
        "path",
    )


def stream_epss_days(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Stream loaded EPSS rows into the score history and return a summary of each day."""
    warehouse = Warehouse(spark, out_dir)
    scores.stream_scores(warehouse, data_dir, options).awaitTermination()
    return scores.summarise_streamed_days(warehouse)


def stream_exploited_dependencies(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Stream scan reports and return the exploited vulnerabilities still present in the fleet."""
    warehouse = Warehouse(spark, out_dir)
    dependencies.stream_exploited_dependencies(
        warehouse, data_dir, options
    ).awaitTermination()
    return dependencies.get_exploited_dependencies(warehouse)


def stream_exploit_warnings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Stream downloaded files and return CVEs newly added to KEV, likely to be exploited or assessed as exploited."""
    warehouse = Warehouse(spark, out_dir)
    warnings.stream_warnings(warehouse, data_dir, options).awaitTermination()
    return warnings.get_ranked_warnings(warehouse, data_dir)
