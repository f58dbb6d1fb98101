"""The document receiver as bulk table operations.

Accepted commands are applied in ``(seq, command_id)`` order:

- a create inserts a link-readable document under a fresh id derived from
  its command id, so a retry or a redelivery reproduces the same id;
- an update replaces the whole body of an existing document (trashed ones
  included, which stay trashed); among several updates of one document the
  greatest ``(seq, command_id)`` wins;
- a delete sets the trashed flag and keeps the row.

An update or delete succeeds only when its id names a document of the store,
or one created by an earlier accepted create. The store keeps the command that
created a document, so the answer is the same whether the create came in this
log or in one applied before. A bad row never stops the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from docmirror.config import DEFAULT_BROADCAST_ROWS, DEFAULT_LINK_BASE
from docmirror.functions import document_link, document_title, fresh_doc_id
from docmirror.operators.merge import overlay, touched_rows

STORE_COLUMNS = ["doc_id", "title", "body", "link_readable", "trashed", "created_seq", "modified_at"]
# Bookkeeping kept with each document version: the update that wrote the body, and the command that created it.
APPLIED_COLUMNS = ["applied_seq", "applied_command_id", "created_command_id"]


def accepted(commands: DataFrame, *actions: str) -> DataFrame:
    return commands.filter(F.col("error").isNull() & F.col("action").isin(*actions))


def derive_titles(commands: DataFrame) -> DataFrame:
    """Title of each accepted create, from its origin-qualified name."""
    return accepted(commands, "create").select(
        "command_id", F.col("username").alias("name"), document_title("username").alias("title")
    )


def created_documents(commands: DataFrame) -> DataFrame:
    """New store rows of accepted creates, with their command id."""
    return accepted(commands, "create").select(
        "command_id",
        fresh_doc_id(F.col("command_id")).alias("doc_id"),
        document_title("username").alias("title"),
        F.col("content").alias("body"),
        F.lit(True).alias("link_readable"),
        F.lit(False).alias("trashed"),
        F.col("seq").alias("created_seq"),
    )


def with_bookkeeping(store: DataFrame) -> DataFrame:
    """A store version carrying the bookkeeping columns (null when absent)."""
    out = store
    for name, dtype in zip(APPLIED_COLUMNS, (LongType(), StringType(), StringType()), strict=True):
        if name not in out.columns:
            out = out.withColumn(name, F.lit(None).cast(dtype))
    return out.select(*STORE_COLUMNS, *APPLIED_COLUMNS)


def check_targets(commands: DataFrame, store: DataFrame, created: DataFrame) -> DataFrame:
    """Accepted updates and deletes with ``ok``: does their id name a document?

    Only ids that commands actually name are looked up, each once: their
    distinct set meets the store and the log's own creates first, so the
    lookup side stays as small as the set of named documents; adaptive
    execution broadcasts it once its real size is known, or splits a hot
    document's partition. Commands without an id never enter the join.
    """
    targeted = accepted(commands, "update", "delete")
    has_id = F.col("doc_id").isNotNull() & (F.col("doc_id") != "")
    with_id = targeted.filter(has_id)
    named = with_id.select("doc_id").distinct()
    # Documents that no command of a log created were there before any of them.
    by_command = F.col("created_command_id").isNotNull()
    stored = with_bookkeeping(store).select(
        "doc_id",
        F.lit(True).alias("stored"),
        F.when(by_command, F.struct("created_seq", "created_command_id")).alias("stored_by"),
    )
    made = created.select("doc_id", F.struct("created_seq", "command_id").alias("made_by"))
    # Joined one after the other: a join over the union of both fails in Spark 4.1 once it is too large to broadcast.
    known = named.join(stored, "doc_id", "left").join(made, "doc_id", "left")
    command = F.struct("seq", "command_id")
    ok = F.coalesce(F.col("stored") & (F.col("stored_by").isNull() | (F.col("stored_by") < command)), F.lit(False)) | (
        F.coalesce(F.col("made_by") < command, F.lit(False))
    )
    checked = with_id.join(known, "doc_id").select(*targeted.columns, ok.alias("ok"))
    without_id = targeted.filter(~has_id).withColumn("ok", F.lit(False))
    return checked.unionByName(without_id)


def receipts(
    commands: DataFrame, checked: DataFrame, created: DataFrame, link_base: str = DEFAULT_LINK_BASE
) -> DataFrame:
    """One receipt per command: rejected rows, creates, then updates and deletes."""
    rejected = commands.filter(F.col("error").isNotNull()).select(
        "command_id",
        "seq",
        F.lit(None).cast("string").alias("action"),
        F.lit(False).alias("ok"),
        F.lit(None).cast("string").alias("doc_id"),
        F.lit(None).cast("string").alias("doc_link"),
        "error",
    )
    creates = created.join(commands.select("command_id", "seq"), "command_id").select(
        "command_id",
        "seq",
        F.lit("create").alias("action"),
        F.lit(True).alias("ok"),
        "doc_id",
        document_link("doc_id", link_base).alias("doc_link"),
        F.lit(None).cast("string").alias("error"),
    )
    others = checked.select(
        "command_id",
        "seq",
        "action",
        "ok",
        F.lit(None).cast("string").alias("doc_id"),
        F.lit(None).cast("string").alias("doc_link"),
        F.lit(None).cast("string").alias("error"),
    )
    return rejected.unionByName(creates).unionByName(others)


def store_patch(checked: DataFrame) -> DataFrame:
    """Per document: the winning accepted update and whether a delete names it.

    The winner is chosen by a partial ``max_by`` aggregate, so a hot document
    with many updates is combined map-side.
    """
    ok = checked.filter(F.col("ok"))
    updates = ok.filter(F.col("action") == "update").groupBy("doc_id").agg(
        F.max_by(
            F.struct(
                F.col("content").alias("new_body"),
                F.col("seq").alias("update_seq"),
                F.col("command_id").alias("update_command_id"),
            ),
            F.struct("seq", "command_id"),
        ).alias("u")
    )
    deletes = ok.filter(F.col("action") == "delete").groupBy("doc_id").agg(
        F.lit(True).alias("deleted")
    )
    return updates.join(deletes, "doc_id", "full").select(
        "doc_id", "u.new_body", "u.update_seq", "u.update_command_id",
        F.coalesce(F.col("deleted"), F.lit(False)).alias("deleted"),
    )


def _patched(joined: DataFrame) -> DataFrame:
    """Store rows joined with their patch, with the patch applied.

    An update only replaces a body written by an older ``(seq, command_id)``,
    so late or repeated batches never roll a document back. Adds ``updated``
    and ``deleted`` flags.
    """
    newer = F.col("update_seq").isNotNull() & (
        F.col("applied_seq").isNull()
        | (F.struct("update_seq", "update_command_id") > F.struct("applied_seq", "applied_command_id"))
    )
    deleted = F.coalesce(F.col("deleted"), F.lit(False))
    return joined.select(
        "doc_id",
        "title",
        F.when(newer, F.col("new_body")).otherwise(F.col("body")).alias("body"),
        "link_readable",
        (F.col("trashed") | deleted).alias("trashed"),
        "created_seq",
        F.when(newer | deleted, F.current_timestamp()).otherwise(F.col("modified_at")).alias("modified_at"),
        F.when(newer, F.col("update_seq")).otherwise(F.col("applied_seq")).alias("applied_seq"),
        F.when(newer, F.col("update_command_id"))
        .otherwise(F.col("applied_command_id"))
        .alias("applied_command_id"),
        "created_command_id",
        F.col("update_seq").isNotNull().alias("updated"),
        deleted.alias("deleted"),
    )


def new_documents(store: DataFrame, created: DataFrame) -> DataFrame:
    """Store rows of created documents whose id the store does not hold yet (safe to retry)."""
    rows = with_bookkeeping(
        created.withColumn("modified_at", F.current_timestamp()).select(
            *STORE_COLUMNS, F.col("command_id").alias("created_command_id")
        )
    )
    return rows.join(store.select("doc_id"), "doc_id", "left_anti")


def log_changes(
    commands: DataFrame,
    store: DataFrame,
    link_base: str = DEFAULT_LINK_BASE,
    max_broadcast: int = DEFAULT_BROADCAST_ROWS,
    targeted_rows: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Apply decoded commands: ``(receipts, changed store rows)``.

    Changed rows are the created documents and the documents an accepted
    update or delete names, with the change applied; other rows are not read
    back. ``commands`` must hold each command id once (see ``read_commands``);
    ``targeted_rows`` bounds the number of updates and deletes when known.
    """
    created = created_documents(commands)
    checked = check_targets(commands, store, created)
    answered = receipts(commands, checked, created, link_base)
    patch = store_patch(checked)
    fresh = new_documents(store, created)
    touched = touched_rows(with_bookkeeping(store), patch, "doc_id", max_broadcast, targeted_rows)
    return answered, _patched(touched).unionByName(_patched(fresh.join(patch, "doc_id", "left")))


def apply_log(
    commands: DataFrame,
    store: DataFrame,
    link_base: str = DEFAULT_LINK_BASE,
    max_broadcast: int = DEFAULT_BROADCAST_ROWS,
) -> tuple[DataFrame, DataFrame]:
    """Apply decoded commands to a store: ``(receipts, next store version)``."""
    answered, changed = log_changes(commands, store, link_base, max_broadcast)
    whole = with_bookkeeping(store).select(
        "*", F.lit(False).alias("updated"), F.lit(False).alias("deleted")
    )
    return answered, overlay(whole, changed, "doc_id", max_broadcast)


def encode_receipts(answered: DataFrame) -> DataFrame:
    """Receipts in the receiver's JSON reply form; null members are omitted."""
    reply = F.to_json(F.struct("ok", "doc_id", "doc_link", "error"))
    return answered.select("command_id", reply.alias("reply"))
