"""Sync passes: plan, apply to the document store, write notes back, report.

A pass runs against the latest committed versions of its warehouse and
commits, under one marker, the next document store, the next notes (the
accounts table, or the notes state of listing-driven passes), the outcome
of every account and a per-origin report. The change set is written first
and everything else is derived from that written table, so the plan is
computed once and the lineage of the outputs stays short.

Outcomes: a planned create becomes ``created`` with a fresh id derived from
``(cycle, origin, username[, user_id])``, so re-running a cycle reproduces
its ids while a later cycle gets new ones; a planned update becomes
``updated`` when its id names a document of the store (trashed included) and
``update_failed`` otherwise (a dangling id is never re-created); the other
actions keep their names. Created and updated accounts get the note
``{link}&h={hash}#{username}`` so the next pass reads back the same id and
fingerprint.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docmirror.config import DEFAULT_BROADCAST_ROWS, DEFAULT_LINK_BASE
from docmirror.functions import (
    command_key,
    document_link,
    document_title,
    fresh_doc_id,
    mirror_note,
    note_hash,
)
from docmirror.operators import planning, reports
from docmirror.operators.content import fetch_bodies, latest_fetches
from docmirror.operators.merge import touched_rows
from docmirror.operators.receiver import APPLIED_COLUMNS, STORE_COLUMNS, with_bookkeeping
from docmirror.plans.warehouse import Warehouse
from docmirror.sources import distinct_rows

WRITES = ("created", "updated")


def decide_outcomes(
    planned: DataFrame,
    store: DataFrame,
    cycle_id: int,
    key_cols: list[str],
    link_base: str = DEFAULT_LINK_BASE,
) -> DataFrame:
    """Outcome, final doc id, new note, title and content of every planned row.

    Only planned updates look their id up in the store, and only against the
    ids they name, so rows without an id never reach that join. Adaptive
    execution broadcasts the looked-up ids once their real size is known and
    splits a hot id's partition otherwise.
    """
    is_update = F.col("action") == "update"
    updates = planned.filter(is_update)
    named = updates.select("doc_id").distinct()
    present = store.select("doc_id").join(named, "doc_id", "left_semi")
    checked = updates.join(present.withColumn("_present", F.lit(True)), "doc_id", "left")
    rows = checked.unionByName(planned.filter(~is_update), allowMissingColumns=True)
    key = command_key(F.lit(cycle_id), F.col("origin"), F.col("username"), *[F.col(c) for c in key_cols])
    outcome = (
        F.when(F.col("action") == "create", F.lit("created"))
        .when(is_update & F.coalesce(F.col("_present"), F.lit(False)), F.lit("updated"))
        .when(is_update, F.lit("update_failed"))
        .otherwise(F.col("action"))
    )
    staged = rows.withColumn("outcome", outcome)
    writes = F.col("outcome").isin(*WRITES)
    doc_id = F.when(F.col("outcome") == "created", fresh_doc_id(key)).otherwise(F.col("doc_id"))
    staged = staged.withColumn("doc_id", doc_id)
    return staged.select(
        *key_cols,
        "origin",
        "username",
        "outcome",
        "doc_id",
        "new_hash",
        "fetch_id",
        F.col("note").alias("old_note"),
        F.when(writes, mirror_note(document_link("doc_id", link_base), "new_hash", "username")).alias(
            "new_note"
        ),
        F.when(
            F.col("outcome") == "created",
            document_title(F.concat(F.col("origin"), F.lit("_"), F.col("username"))),
        ).alias("title"),
    )


def store_changes(
    store: DataFrame, changes: DataFrame, cycle_id: int, tie_break: list[Column],
    max_broadcast: int = DEFAULT_BROADCAST_ROWS, updated_rows: int | None = None,
) -> DataFrame:
    """Changed store rows of a pass: updated bodies and created documents.

    ``changes`` holds the pass's created and updated rows with ``content``.

    When several accounts update one id, the greatest ``tie_break`` wins. Only
    the updated documents are read back from the store (see ``touched_rows``).
    """
    bodies = (
        changes.filter(F.col("outcome") == "updated")
        .groupBy("doc_id")
        .agg(F.max_by("content", F.struct(*tie_break)).alias("new_body"))
    )
    touched = touched_rows(with_bookkeeping(store), bodies, "doc_id", max_broadcast, updated_rows)
    updated = touched.select(
        "doc_id",
        "title",
        F.col("new_body").alias("body"),
        "link_readable",
        "trashed",
        "created_seq",
        F.current_timestamp().alias("modified_at"),
        *APPLIED_COLUMNS,
    )
    created = changes.filter(F.col("outcome") == "created").select(
        "doc_id",
        "title",
        F.col("content").alias("body"),
        F.lit(True).alias("link_readable"),
        F.lit(False).alias("trashed"),
        F.lit(cycle_id).cast("long").alias("created_seq"),
        F.current_timestamp().alias("modified_at"),
        F.lit(None).cast("long").alias("applied_seq"),
        F.lit(None).cast("string").alias("applied_command_id"),
        F.lit(None).cast("string").alias("created_command_id"),
    )
    return updated.unionByName(created).select(*STORE_COLUMNS, *APPLIED_COLUMNS)


def note_changes(
    table: DataFrame, changes: DataFrame, keys: list[str],
    max_broadcast: int = DEFAULT_BROADCAST_ROWS, written_rows: int | None = None,
) -> DataFrame:
    """Rows of ``table`` whose note a created or updated outcome replaces."""
    patch = changes.filter(F.col("new_note").isNotNull()).select(*keys, "new_note")
    touched = touched_rows(table, patch, keys, max_broadcast, written_rows)
    return touched.select(
        *[
            F.col("new_note").alias("note") if c == "note" else F.col(c)
            for c in table.columns
        ]
    )


def written_contents(changes: DataFrame, fetches: DataFrame, written_rows: int) -> DataFrame:
    """Created and updated rows of a staged change set with their ``content``.

    Bodies are read back from the fetches by ``fetch_id`` for these rows only.
    """
    writes = changes.filter(F.col("outcome").isin(*WRITES))
    bodies = fetch_bodies(fetches, writes, wanted_rows=written_rows)
    return writes.join(bodies, "fetch_id", "left")


def outcome_sizes(changes: DataFrame) -> dict[str, int]:
    """Rows per outcome of a staged change set (one small aggregate)."""
    return {r["outcome"]: r["n"] for r in changes.groupBy("outcome").agg(F.count("*").alias("n")).collect()}


def _outcome_columns(with_user: bool) -> list[str]:
    lead = ["cycle_id", "user_id"] if with_user else ["cycle_id"]
    return lead + ["origin", "username", "outcome", "doc_id", "new_hash", "old_note"]


def run_account_pass(
    wh: Warehouse,
    origins: DataFrame,
    fetches: DataFrame,
    cycle_id: int,
    link_base: str = DEFAULT_LINK_BASE,
    origin: str | None = None,
) -> DataFrame:
    """One sync pass over the warehouse's accounts table; returns its outcomes.

    With ``origin`` only that panel's accounts are planned, as its own process
    would; other rows are written back unchanged. A pass whose key is already
    committed is not applied again.
    """
    key = f"accounts-pass:{cycle_id}" + (f":{origin}" if origin is not None else "")
    version = wh.next_version()
    done = wh.find(key)
    if done is not None:
        return wh.read_path(done["tables"]["outcomes"])
    accounts = distinct_rows(wh.read("accounts"), "accounts")
    store = wh.read("doc_store")
    scope = accounts if origin is None else accounts.filter(F.col("origin") == F.lit(origin))
    planned = planning.plan_accounts(scope, origins, fetches)
    changes_path = wh.stage(
        version, "changes", decide_outcomes(planned, store, cycle_id, ["user_id"], link_base)
        .withColumn("cycle_id", F.lit(cycle_id).cast("long")),
    )
    changes = wh.read_path(changes_path)
    sizes = outcome_sizes(changes)
    updated, written = sizes.get("updated", 0), sizes.get("updated", 0) + sizes.get("created", 0)
    outcomes = changes.select(*_outcome_columns(True))
    contents = written_contents(changes, fetches, written)
    tables = {
        "changes": changes_path,
        "doc_store": wh.stage_changes(
            version, "doc_store",
            store_changes(store, contents, cycle_id, [F.col("user_id")], updated_rows=updated),
            ["doc_id"], rows=written,
        ),
        "accounts": wh.stage_changes(
            version, "accounts", note_changes(accounts, changes, ["user_id"], written_rows=written),
            ["user_id"], rows=written,
        ),
        "outcomes": wh.stage(version, "outcomes", outcomes),
        "run_reports": wh.stage(
            version, "run_reports", reports.outcome_counts(outcomes, ["cycle_id", "origin"])
        ),
    }
    done = wh.commit(version, key, tables, {"cycle_id": cycle_id, "origin": origin})
    return wh.read_path(done["tables"]["outcomes"])


def run_reset(wh: Warehouse, origin: str, key: str | None = None) -> DataFrame:
    """Commit accounts with every note of ``origin`` emptied; the store is untouched.

    Returns the reset rows with their old notes. A reset whose key is already
    committed is not applied again.
    """
    from docmirror.operators.acks import reset_notes

    key = key or f"reset:{origin}"
    version = wh.next_version()
    done = wh.find(key)
    if done is not None:
        return wh.read_path(done["tables"]["resets"])
    accounts = distinct_rows(wh.read("accounts"), "accounts")
    resets_path = wh.stage(version, "resets", reset_notes(accounts, origin))
    resets = wh.read_path(resets_path)
    tables = {
        "resets": resets_path,
        "accounts": wh.stage(version, "accounts", resets.drop("old_note")),
    }
    done = wh.commit(version, key, tables, {"origin": origin})
    return wh.read_path(done["tables"]["resets"])


def listing_accounts(entries: DataFrame) -> DataFrame:
    """One account per (origin, username) of a cycle's listing entries."""
    return planning.latest_entries(entries, ["origin", "username"])


def run_listing_pass(
    wh: Warehouse,
    entries: DataFrame,
    origins: DataFrame,
    fetches: DataFrame,
    cycle_id: int,
    link_base: str = DEFAULT_LINK_BASE,
    part: str = "",
) -> DataFrame:
    """One sync pass driven by a cycle's raw listing entries; returns its outcomes.

    ``entries`` and ``fetches`` must be that cycle's. The sync state of an
    account is the committed note of an earlier pass, else its note in this
    listing; accounts absent from the cycle keep their state, so a failed
    listing deletes nothing. A committed cycle is never applied twice; ``part``
    names a further pass over accounts that the cycle's first one did not list.
    """
    key = f"listing-pass:{cycle_id}{part}"
    version = wh.next_version()
    done = wh.find(key)
    if done is not None:
        return wh.read_path(done["tables"]["outcomes"])
    listed = listing_accounts(entries)
    keys = ["origin", "username"]
    if wh.has("notes"):
        state = wh.read("notes")
        known = listed.join(
            state.select(*keys, F.col("note").alias("_state_note"), F.lit(True).alias("_known")),
            keys,
            "left",
        )
        listed = known.select(
            *keys,
            "subscription_url",
            F.when(F.col("_known"), F.col("_state_note")).otherwise(F.col("note")).alias("note"),
        )
        newcomers = listed.join(state.select(*keys), keys, "left_anti").select(*keys, "note")
    else:
        state = None
        newcomers = listed.select(*keys, "note")
    store = wh.read("doc_store")
    latest = latest_fetches(fetches).select("url", "fetch_id", "usable", "content_hash")
    planned = planning.decide_actions(
        planning.attach_latest(planning.resolve_urls(listed, origins), latest)
    )
    decided = decide_outcomes(planned, store, cycle_id, [], link_base).withColumn(
        "cycle_id", F.lit(cycle_id).cast("long")
    )
    changes_path = wh.stage(version, "changes", decided)
    changes = wh.read_path(changes_path)
    sizes = outcome_sizes(changes)
    updated, written = sizes.get("updated", 0), sizes.get("updated", 0) + sizes.get("created", 0)
    hash_after = F.when(F.col("outcome").isin(*WRITES), F.col("new_hash")).otherwise(
        note_hash("old_note")
    )
    outcomes = changes.select(*_outcome_columns(False), hash_after.alias("hash_after"))
    contents = written_contents(changes, fetches, written)
    tables = {
        "changes": changes_path,
        "doc_store": wh.stage_changes(
            version,
            "doc_store",
            store_changes(
                store, contents, cycle_id, [F.col("origin"), F.col("username")], updated_rows=updated
            ),
            ["doc_id"],
            rows=written,
        ),
        "notes": wh.stage_changes(
            version, "notes", _listing_notes(state, newcomers, changes, keys, written), keys
        ),
        "outcomes": wh.stage(version, "outcomes", outcomes),
        "run_reports": wh.stage(
            version,
            "run_reports",
            reports.outcome_counts(outcomes, ["cycle_id", "origin"], reports.STREAM_OUTCOMES),
        ),
    }
    done = wh.commit(version, key, tables, {"cycle_id": cycle_id})
    return wh.read_path(done["tables"]["outcomes"])


def _listing_notes(
    state: DataFrame | None, newcomers: DataFrame, changes: DataFrame, keys: list[str],
    written_rows: int | None = None,
) -> DataFrame:
    """Changed notes state of a listing pass: newcomers with their first note,
    and known accounts whose note a write replaced."""
    patch = changes.filter(F.col("new_note").isNotNull()).select(*keys, "new_note")
    first = newcomers.join(patch, keys, "left").select(
        *keys, F.coalesce(F.col("new_note"), F.col("note")).alias("note")
    )
    if state is None:
        return first
    known = note_changes(
        state.select(*keys, "note"),
        changes.join(newcomers.select(*keys), keys, "left_anti"),
        keys,
        written_rows=written_rows,
    )
    return known.unionByName(first)


def run_write_back(
    wh: Warehouse,
    sent: DataFrame,
    receipts: DataFrame,
    link_base: str = DEFAULT_LINK_BASE,
    key: str = "write-back",
) -> DataFrame:
    """Commit the next accounts version with acknowledged notes written back.

    Returns every account row with ``old_note`` and ``changed``; that record
    of replaced notes is committed beside the accounts.
    """
    from docmirror.operators.acks import match_receipts, render_notes, write_back_notes

    version = wh.next_version()
    done = wh.find(key)
    if done is not None:
        return wh.read_path(done["tables"]["write_backs"])
    accounts = distinct_rows(wh.read("accounts"), "accounts")
    notes = render_notes(match_receipts(sent, receipts), link_base)
    written_path = wh.stage(version, "write_backs", write_back_notes(accounts, notes))
    written = wh.read_path(written_path)
    tables = {
        "write_backs": written_path,
        "accounts": wh.stage(version, "accounts", written.drop("old_note", "changed")),
    }
    done = wh.commit(version, key, tables)
    return wh.read_path(done["tables"]["write_backs"])
