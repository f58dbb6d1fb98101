"""Per-URL latest content kept up to date as fetch results stream in.

Each batch's latest row per URL is merged into the table by the greatest
``(fetched_at, fetch_id)``: a late row with a smaller key never replaces a
newer one, and a repeated row is a tie between identical rows. Only the rows
a batch changes are written (an overlay version of the table).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docmirror.operators.content import latest_fetches
from docmirror.operators.merge import greatest_changes
from docmirror.plans.warehouse import Warehouse
from docmirror.streaming.common import once_per_batch, read_stream, run_available

COLUMNS = ["url", "fetch_id", "fetched_at", "status", "usable", "content_hash", "origin", "empty_body"]


def latest_changes(current: DataFrame | None, arrived: DataFrame) -> DataFrame:
    """The rows of a batch's latest fetches that replace or extend the table."""
    return greatest_changes(current, arrived.select(*COLUMNS), ["url"], ["fetched_at", "fetch_id"])


def latest_batch(wh: Warehouse, batch: DataFrame, batch_id: int) -> None:
    slot = once_per_batch(wh, "latest", batch_id)
    if slot is None:
        return
    key, version = slot
    current = wh.read("latest") if wh.has("latest") else None
    arrived = latest_fetches(batch, details=True).select(*COLUMNS)
    staged = wh.stage_changes(version, "latest", latest_changes(current, arrived), ["url"])
    wh.commit(version, key, {"latest": staged})


def track_latest_content(
    spark: SparkSession, landing: str, wh: Warehouse, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Merge what has arrived in ``landing``; returns the per-URL table."""
    stream = read_stream(spark, landing, "fetches", max_files_per_trigger)
    run_available(stream, wh, "latest-content", lambda df, i: latest_batch(wh, df, i))
    return wh.read("latest").select(
        "url", "fetch_id", "fetched_at", "status", "usable", "content_hash"
    )
