"""Write streaming micro-batches to the warehouse with exactly-once semantics."""

from __future__ import annotations

import math
from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from patchrank.sources.inputs import empty_table, read_input, stream_input
from patchrank.sources.landing import (
    Landed,
    LandedFolders,
    LandedRows,
    landing_folder,
    stream_landing,
)
from patchrank.sources.scratch import temporary_tables
from patchrank.sources.warehouse import Change, Warehouse

BatchHandler = Callable[[Change, DataFrame], None]


@dataclass(frozen=True)
class StreamOptions:
    """Trigger, batch size and cleanup options for a stream.

    With an ``interval`` such as '5 minutes', the stream runs until stopped; otherwise it processes the available data
    and terminates. With ``reclaim``, it deletes the folders it wrote once they have been compacted.
    """

    interval: str | None = None
    files_per_batch: int | None = None
    reclaim: bool = False


def start_stream(
    warehouse: Warehouse,
    data_dir: str,
    table: str,
    name: str,
    handler: BatchHandler,
    options: StreamOptions,
) -> StreamingQuery:
    """Stream an input table's files to ``handler``, with one commit per micro-batch."""
    existing_input = read_input(warehouse.spark, data_dir, table)
    stream_df = stream_input(warehouse.spark, data_dir, table, options.files_per_batch)
    return _start_query(warehouse, stream_df, existing_input, name, handler, options)


def start_file_stream(
    warehouse: Warehouse,
    data_dir: str,
    sources: Collection[str],
    name: str,
    rejected_table: str,
    handler: Callable[[Change, Landed], None],
    options: StreamOptions,
) -> StreamingQuery:
    """Stream the sources' downloads to ``handler`` from the landing folder, falling back to ``landed_files``.

    ``handler`` must append the ``path`` of each file it rejects to ``rejected_table``.
    """
    spark = warehouse.spark
    landing = landing_folder(warehouse.spark, data_dir)

    def process_files(txn: Change, batch_df: DataFrame) -> None:
        warehouse.compact(rejected_table)
        if landing:
            rejected = warehouse.read_or_empty(rejected_table, "path STRING")
            handler(
                txn,
                LandedFolders.under(spark, landing, sources).arrived(
                    batch_df, rejected
                ),
            )
        else:
            handler(txn, LandedRows(batch_df))

    if not landing:
        return start_stream(
            warehouse, data_dir, "landed_files", name, process_files, options
        )
    stream_df = stream_landing(spark, landing, sources, options.files_per_batch)
    return _start_query(
        warehouse,
        stream_df,
        LandedFolders.under(spark, landing, sources).names(),
        name,
        process_files,
        options,
    )


def _start_query(
    warehouse: Warehouse,
    stream_df: DataFrame,
    existing_input: DataFrame,
    name: str,
    handler: BatchHandler,
    options: StreamOptions,
) -> StreamingQuery:
    """Start an idempotent ``foreachBatch`` query.

    Spark replays an interrupted micro-batch on restart, so the batch ID is committed with the data to detect replays.
    """
    progress_key = f"stream:{name}"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > warehouse.mark(progress_key, -math.inf):
            with temporary_tables(warehouse.spark), warehouse.change() as txn:
                handler(txn, batch_df)
                txn.mark(progress_key, batch_id)
            if options.reclaim:
                warehouse.reclaim()

    # Spark runs no micro-batch without input files, so commit an empty one to create the tables for readers.
    if warehouse.mark(progress_key) is None and existing_input.isEmpty():
        commit_batch(
            empty_table(warehouse.spark, stream_df.schema.toNullable().toDDL()), -1
        )

    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.foreachBatch(commit_batch)
        .option("checkpointLocation", warehouse.folder / f"_streams/{name}")
        .trigger(**trigger)
        .start()
    )
