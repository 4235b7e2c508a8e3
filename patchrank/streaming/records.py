"""Streaming ingestion of CVE record files."""

from __future__ import annotations

from pyspark.sql.streaming import StreamingQuery

from patchrank.operators import gates
from patchrank.operators.relational import latest_per_key, look_up
from patchrank.sources import nvd
from patchrank.sources.landing import Landed
from patchrank.sources.warehouse import Change, Warehouse
from patchrank.streaming.increments import StreamOptions, start_file_stream

RECORDS_TABLE = "streamed_records"
REJECTED_FILES_TABLE = "refused_record_files"

# These columns totally order a record's versions, which makes the upsert independent of arrival order.
_VERSION_COLUMNS = ("last_modified", "loaded_at", "path")


def stream_records(
    warehouse: Warehouse, data_dir: str, options: StreamOptions = StreamOptions()
) -> StreamingQuery:
    """Upsert each CVE's latest version, tolerating late and duplicate files. Files are validated independently."""

    def process_batch(txn: Change, landed: Landed) -> None:
        warehouse.compact(RECORDS_TABLE)
        staged = nvd.stage_records(landed, nvd.FILE_KEY)
        validation_results = gates.validate_nvd(staged).selectExpr(
            "*", f"{gates.rejection_reason_expr(nvd.FEED_SOURCE)} AS reason"
        )
        rejected = txn.append(
            REJECTED_FILES_TABLE, validation_results.where("NOT accepted")
        )
        valid_records = look_up(
            staged.records, rejected.select("path"), ["path"], "left_anti"
        )
        latest_records = latest_per_key(
            valid_records, ["cve_id"], _VERSION_COLUMNS
        ).select(*nvd.RECORD_COLUMNS, "path")
        txn.merge(RECORDS_TABLE, latest_records, "cve_id", _VERSION_COLUMNS)

    return start_file_stream(
        warehouse,
        data_dir,
        (nvd.FEED_SOURCE, nvd.API_SOURCE),
        "records",
        REJECTED_FILES_TABLE,
        process_batch,
        options,
    )
