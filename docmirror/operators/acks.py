"""Acknowledgement gating and the notes that record acknowledged writes.

A create counts only when its receipt says ok and carries a non-empty
document id; an update counts when its receipt says ok. No receipt means the
write failed and the next pass retries it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docmirror.config import DEFAULT_LINK_BASE
from docmirror.functions import DOC_ID_PATTERN, document_link, mirror_note
from docmirror.sources import distinct_rows


def match_receipts(sent: DataFrame, receipts: DataFrame) -> DataFrame:
    """Each sent command with its receipt, if any, and whether it was acknowledged.

    Receipts repeat exactly, so they are made distinct first; receipts of
    unknown commands fall away in the left join.
    """
    answered = distinct_rows(
        receipts, "receipts", ["command_id", "ok", "doc_id", "doc_link", "error"]
    ).select(
        "command_id",
        F.col("ok").alias("receipt_ok"),
        F.col("doc_id").alias("receipt_doc_id"),
        "doc_link",
        F.col("error").alias("receipt_error"),
        F.lit(True).alias("has_receipt"),
    )
    joined = sent.join(answered, "command_id", "left")
    is_create = F.col("action") == "create"
    receipt_id_ok = F.col("receipt_doc_id").isNotNull() & (F.col("receipt_doc_id") != "")
    acked = F.coalesce(
        F.when(is_create, F.col("receipt_ok") & receipt_id_ok).otherwise(F.col("receipt_ok")),
        F.lit(False),
    )
    return joined.select(
        "command_id",
        "cycle_id",
        "origin",
        "username",
        "action",
        "sent_at",
        "content_hash",
        F.coalesce(F.col("has_receipt"), F.lit(False)).alias("has_receipt"),
        acked.alias("acked"),
        F.when(is_create, F.col("receipt_doc_id")).otherwise(F.col("doc_id")).alias("doc_id"),
        "doc_link",
        "receipt_ok",
        "receipt_error",
    )


def latest_acknowledged(matched: DataFrame, link_base: str = DEFAULT_LINK_BASE) -> DataFrame:
    """Per (origin, username), its latest acknowledged command with the new note.

    Carries the ordering key ``(cycle_id, sent_at, command_id)`` so notes
    rendered from separate batches can be merged by it.
    """
    acked = matched.filter(F.col("acked"))
    built = document_link("doc_id", link_base)
    link = F.when(
        (F.col("action") == "create") & F.col("doc_link").isNotNull() & (F.col("doc_link") != ""),
        F.col("doc_link"),
    ).otherwise(built)
    latest = acked.groupBy("origin", "username").agg(
        F.max_by(
            F.struct("cycle_id", "sent_at", "command_id", "doc_id", link.alias("link"), "content_hash"),
            F.struct("cycle_id", "sent_at", "command_id"),
        ).alias("w")
    )
    return latest.select(
        "origin",
        "username",
        "w.cycle_id",
        "w.sent_at",
        "w.command_id",
        "w.doc_id",
        "w.link",
        mirror_note(F.col("w.link"), F.col("w.content_hash"), F.col("username")).alias("note"),
    )


def render_notes(matched: DataFrame, link_base: str = DEFAULT_LINK_BASE) -> DataFrame:
    """New note per (origin, username) from its latest acknowledged command.

    The latest is the greatest ``(cycle_id, sent_at, command_id)``, chosen by a
    partial aggregate so an account with many commands is combined map-side.
    A create keeps the receipt's link when it has one, else the link is built
    from the id; an update always builds it from the sent id.
    """
    return latest_acknowledged(matched, link_base).select(
        "origin", "username", "command_id", "doc_id", "link", "note"
    )


def unacknowledged_commands(matched: DataFrame) -> DataFrame:
    """Sent commands whose write was not acknowledged, with the reason."""
    reason = (
        F.when(~F.col("has_receipt"), F.lit("no_receipt"))
        .when(~F.col("receipt_ok"), F.lit("rejected"))
        .otherwise(F.lit("no_doc_id"))
    )
    return matched.filter(~F.col("acked")).select(
        "command_id",
        "cycle_id",
        "origin",
        "username",
        "action",
        reason.alias("reason"),
        F.col("receipt_error").alias("error"),
    )


def broken_receipt_links(matched: DataFrame) -> DataFrame:
    """Acknowledged creates whose returned link would not carry the document id."""
    link = F.col("doc_link")
    problem = F.when(link.isNull() | (link == ""), F.lit("missing_link")).when(
        F.regexp_extract(link, DOC_ID_PATTERN, 1) != F.col("doc_id"), F.lit("id_not_in_link")
    )
    return (
        matched.filter((F.col("action") == "create") & F.col("acked"))
        .select("command_id", "origin", "username", "doc_id", "doc_link", problem.alias("problem"))
        .filter(F.col("problem").isNotNull())
    )


def write_back_notes(accounts: DataFrame, notes: DataFrame) -> DataFrame:
    """Accounts with the note of each acknowledged (origin, username) replaced.

    Keeps every account column, adds ``old_note`` and ``changed``. Keys are
    compared exactly; render keys without an account add no rows.
    """
    new = notes.select("origin", "username", F.col("note").alias("_new_note"), F.lit(True).alias("_matched"))
    joined = accounts.join(new, ["origin", "username"], "left")
    # an acknowledged update without a document id renders a null note, which still replaces the old one
    changed = F.coalesce(F.col("_matched"), F.lit(False))
    return joined.select(
        *[
            F.when(changed, F.col("_new_note")).otherwise(F.col("note")).alias("note")
            if c == "note"
            else F.col(c)
            for c in accounts.columns
        ],
        F.col("note").alias("old_note"),
        changed.alias("changed"),
    )


def reset_notes(accounts: DataFrame, origin: str) -> DataFrame:
    """Accounts with every note of ``origin`` emptied (exact, case-sensitive match)."""
    hit = F.coalesce(F.col("origin") == F.lit(origin), F.lit(False))
    return accounts.select(
        *[
            F.when(hit, F.lit("")).otherwise(F.col("note")).alias("note") if c == "note" else F.col(c)
            for c in accounts.columns
        ],
        F.col("note").alias("old_note"),
    )
