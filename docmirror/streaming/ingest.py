"""Listing responses flattened continuously into an account-entry history.

Each readable response is flattened exactly once: batches commit their
entries under the batch id, so a replayed batch adds nothing. Unreadable
responses go to a quarantine side table with their status and reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docmirror.plans.warehouse import Warehouse
from docmirror.schemas import ACCOUNT_ENTRIES
from docmirror.sources import read_accounts, unreadable_listings
from docmirror.streaming.common import once_per_batch, read_stream, run_available


def ingest_batch(wh: Warehouse, batch: DataFrame, batch_id: int, every: int = 64) -> None:
    """Flatten one batch; compact the histories once they span ``every`` folders."""
    slot = once_per_batch(wh, "ingest", batch_id)
    if slot is None:
        return
    key, version = slot
    rows = batch.dropDuplicates(["listing_id"])
    tables = {
        "entries": wh.stage(version, "entries", read_accounts(rows)),
        "quarantine": wh.stage(version, "quarantine", unreadable_listings(rows)),
    }
    wh.commit(version, key, tables, {"batch_id": batch_id})
    for name in tables:
        wh.compact_history(name, every)


def ingest_listings(
    spark: SparkSession, landing: str, wh: Warehouse, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Ingest what has arrived in ``landing``; returns the whole entry history."""
    stream = read_stream(spark, landing, "listings", max_files_per_trigger)
    run_available(stream, wh, "ingest-listings", lambda df, i: ingest_batch(wh, df, i))
    return entry_history(spark, wh)


def entry_history(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Every entry ingested so far (empty before the first batch)."""
    history = wh.history("entries")
    return spark.createDataFrame([], ACCOUNT_ENTRIES) if history is None else history
