"""The receiver run continuously over the arriving command log.

Repeated command ids are dropped by the stream itself (``dropDuplicates`` on
``command_id`` keeps the ids seen so far in Spark's checkpointed state
store, looked up incrementally per batch), so a redelivery in a later batch
is neither applied nor answered again. Each batch is then decoded, applied
to the store and answered, all committed together under the batch id. Updates carry their ``(seq, command_id)`` into the store, so a late
update never rolls a newer body back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docmirror.config import DEFAULT_LINK_BASE, DEFAULT_SECRET
from docmirror.plans.receiving import run_receiver
from docmirror.plans.warehouse import Warehouse
from docmirror.sources import read_commands
from docmirror.streaming.common import read_stream, run_available


def receive_batch(
    wh: Warehouse, batch: DataFrame, batch_id: int,
    secret: str = DEFAULT_SECRET, link_base: str = DEFAULT_LINK_BASE,
) -> None:
    run_receiver(
        wh, read_commands(batch, secret), f"batch:{batch_id}", link_base, skip_answered=False
    )
    wh.compact_history("receipts")


def receive_commands(
    spark: SparkSession, landing: str, wh: Warehouse, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Apply what has arrived in ``landing``; returns every receipt so far."""
    stream = read_stream(spark, landing, "raw_commands", max_files_per_trigger).dropDuplicates(
        ["command_id"]
    )
    run_available(stream, wh, "receive-commands", lambda df, i: receive_batch(wh, df, i))
    return wh.history("receipts")
