"""Change history backfilled from fetch history alone.

For each URL, its usable fetches in ``(fetched_at, fetch_id)`` order: the
first would create the document, one whose fingerprint differs from the
previous usable fetch's would update it, and the rest leave it unchanged.
Returning to earlier content is an update (A, A, B, A gives create,
unchanged, update, update). This equals the continuous sync only when every
write succeeds and no note is reset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docmirror.functions import fingerprint
from docmirror.operators.content import usable
from docmirror.operators.sequences import previous_value
from docmirror.sources import distinct_rows


def replay_changes(fetches: DataFrame, partitions: int | None = None) -> DataFrame:
    rows = distinct_rows(
        fetches.filter(usable()).select(
            "fetch_id", "url", "fetched_at", fingerprint("body").alias("content_hash")
        ),
        "fetches",
    )
    with_prev = previous_value(
        rows, "url", ["fetched_at", "fetch_id"], "content_hash", "previous_hash", partitions
    )
    action = (
        F.when(F.col("previous_hash").isNull(), F.lit("create"))
        .when(F.col("previous_hash") != F.col("content_hash"), F.lit("update"))
        .otherwise(F.lit("unchanged"))
    )
    return with_prev.select("fetch_id", "url", "fetched_at", "content_hash", action.alias("action"))


def change_counts(replayed: DataFrame) -> DataFrame:
    """Per URL: usable fetches, updates, distinct fingerprints, first and last change."""
    changed = F.col("action").isin("create", "update")
    return replayed.groupBy("url").agg(
        F.count("*").alias("usable_fetches"),
        F.count_if(F.col("action") == "update").alias("updates"),
        F.count_distinct("content_hash").alias("distinct_hashes"),
        F.max(F.when(F.col("action") == "create", F.col("fetched_at"))).alias("first_seen"),
        F.max(F.when(changed, F.col("fetched_at"))).alias("last_change"),
    )
