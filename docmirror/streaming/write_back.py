"""Acknowledgements applied to account notes as receipts arrive.

Each batch of receipts is matched with the sent commands; per account the
latest acknowledged command of the batch is merged into the applied-notes
table by ``(cycle_id, sent_at, command_id)``, so a late receipt of an older
command never replaces a newer note and a repeated receipt changes nothing.
The accounts version written after each batch is the base accounts with the
applied notes, hence independent of batching and arrival order; only the
accounts whose applied note a batch changes are written again (an overlay
version).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docmirror.config import DEFAULT_LINK_BASE
from docmirror.operators.acks import latest_acknowledged, match_receipts, write_back_notes
from docmirror.operators.merge import greatest_changes, touched_rows
from docmirror.plans.warehouse import Warehouse
from docmirror.sources import distinct_rows
from docmirror.streaming.common import once_per_batch, read_stream, run_available


def write_back_batch(
    wh: Warehouse, accounts: DataFrame, sent: DataFrame, batch: DataFrame, batch_id: int,
    link_base: str = DEFAULT_LINK_BASE,
) -> None:
    slot = once_per_batch(wh, "write-back", batch_id)
    if slot is None:
        return
    key, version = slot
    keys = ["origin", "username"]
    arrived = latest_acknowledged(match_receipts(sent, batch), link_base)
    current = wh.read("applied_notes") if wh.has("applied_notes") else None
    changes_path = wh.stage(
        version,
        "applied_note_changes",
        greatest_changes(current, arrived, keys, ["cycle_id", "sent_at", "command_id"]),
    )
    changes = wh.read_path(changes_path)
    rows = changes.count()
    every = distinct_rows(accounts, "accounts")
    if wh.has("write_backs"):
        written = write_back_notes(touched_rows(every, changes.select(*keys), keys, patch_rows=rows), changes)
    else:
        written = write_back_notes(every, changes)
    tables = {
        "applied_notes": wh.stage_changes(version, "applied_notes", changes, keys, rows),
        "write_backs": wh.stage_changes(version, "write_backs", written, ["user_id"]),
    }
    wh.commit(version, key, tables, {"batch_id": batch_id})


def write_back_receipts(
    spark: SparkSession,
    landing: str,
    wh: Warehouse,
    accounts: DataFrame,
    sent: DataFrame,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Apply the receipts that have arrived in ``landing``; returns the written accounts."""
    stream = read_stream(spark, landing, "receipts", max_files_per_trigger)
    run_available(
        stream, wh, "write-back", lambda df, i: write_back_batch(wh, accounts, sent, df, i)
    )
    if wh.has("write_backs"):
        return wh.read("write_backs")
    nothing_acked = spark.createDataFrame([], "origin string, username string, note string")
    return write_back_notes(distinct_rows(accounts, "accounts"), nothing_acked)
