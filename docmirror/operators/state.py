"""Sync state recovered from account notes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docmirror.functions import note_doc_id, note_hash


def with_sync_state(accounts: DataFrame, note_col: str = "note") -> DataFrame:
    """Add ``doc_id`` and ``old_hash`` parsed from the note (``''`` when absent)."""
    return accounts.withColumn("doc_id", note_doc_id(note_col)).withColumn(
        "old_hash", note_hash(note_col)
    )


def extract_sync_state(accounts: DataFrame) -> DataFrame:
    return with_sync_state(accounts).select("user_id", "origin", "username", "doc_id", "old_hash")


def note_audit(accounts: DataFrame) -> DataFrame:
    """Classify each note: empty, mirror, id_only, hash_only or free_text."""
    state = with_sync_state(accounts)
    has_id, has_hash = F.col("doc_id") != "", F.col("old_hash") != ""
    note_class = (
        F.when(F.col("note").isNull() | (F.col("note") == ""), F.lit("empty"))
        .when(has_id & has_hash, F.lit("mirror"))
        .when(has_id, F.lit("id_only"))
        .when(has_hash, F.lit("hash_only"))
        .otherwise(F.lit("free_text"))
    )
    return state.select("user_id", "origin", "username", note_class.alias("note_class"))
