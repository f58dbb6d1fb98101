"""Jobs on the sending side's commands and their acknowledgements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docmirror.config import DEFAULT_LINK_BASE
from docmirror.operators import acks
from docmirror.sources import read_table


def _matched(spark: SparkSession, folder: str) -> DataFrame:
    return acks.match_receipts(
        read_table(spark, folder, "sent_commands"), read_table(spark, folder, "receipts")
    )


def match_receipts(spark: SparkSession, folder: str) -> DataFrame:
    """Sent commands gated on their acknowledgements."""
    return _matched(spark, folder).select(
        "command_id", "origin", "username", "action", "has_receipt", "acked", "doc_id", "doc_link"
    )


def render_notes(spark: SparkSession, folder: str, link_base: str = DEFAULT_LINK_BASE) -> DataFrame:
    """New note of each account with an acknowledged command."""
    return acks.render_notes(_matched(spark, folder), link_base)


def unacknowledged_commands(spark: SparkSession, folder: str) -> DataFrame:
    """Sent commands the next pass must retry, with the reason."""
    return acks.unacknowledged_commands(_matched(spark, folder))


def broken_receipt_links(spark: SparkSession, folder: str) -> DataFrame:
    """Acknowledged creates whose link would lose the document id."""
    return acks.broken_receipt_links(_matched(spark, folder))
