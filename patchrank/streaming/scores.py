"""Streaming ingestion of loaded EPSS scores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from patchrank.functions.expressions import columns
from patchrank.operators import history
from patchrank.sources.warehouse import Change, Warehouse
from patchrank.streaming.increments import StreamOptions, start_stream

HISTORY_TABLE = "streamed_scores"
LOADS_TABLE = "streamed_score_loads"


def stream_scores(
    warehouse: Warehouse, data_dir: str, options: StreamOptions = StreamOptions()
) -> StreamingQuery:
    """Keep the latest load for each score date, even if loads span micro-batches or arrive out of order.

    Further rows from a date's current load are appended to its partition, a newer load overwrites the partition, and
    an older load is only counted. Stored scores are never read.
    """

    def process_batch(txn: Change, scores: DataFrame) -> None:
        known_loads = warehouse.read_or_empty(
            LOADS_TABLE, "score_date DATE, loaded_at TIMESTAMP_NTZ"
        )
        latest_loads = history.score_days(
            txn.replace(
                LOADS_TABLE,
                known_loads.union(scores.select(known_loads.columns)).distinct(),
            )
        )
        dates_to_overwrite = {
            row.score_date.isoformat()
            for row in latest_loads.join(
                known_loads, known_loads.columns, "left_anti"
            ).collect()
        }
        txn.write_parts(
            HISTORY_TABLE,
            history.get_current_scores(scores, latest_loads),
            by="score_date",
            clear=dates_to_overwrite,
        )

    return start_stream(
        warehouse, data_dir, "epss_scores", "scores", process_batch, options
    )


def summarise_streamed_days(warehouse: Warehouse) -> DataFrame:
    """Return the latest load time, load count, row count, expected exploitations and maximum score for each date."""
    loads = warehouse.read(LOADS_TABLE).groupBy("score_date")
    loads = loads.agg(*columns("max(loaded_at) AS loaded_at", "count(*) AS loads"))
    agg_exprs = columns(
        "count(*) AS row_count",
        "sum(epss) AS expected_exploited",
        "max(epss) AS max_epss",
    )
    return loads.join(
        warehouse.read(HISTORY_TABLE).groupBy("score_date").agg(*agg_exprs),
        "score_date",
    )
