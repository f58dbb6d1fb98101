"""Consistency audits between account notes and the document store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docmirror.functions import fingerprint, note_doc_id
from docmirror.functions.titles import document_title
from docmirror.operators.content import usable
from docmirror.operators.state import with_sync_state
from docmirror.sources import distinct_rows


def dangling_doc_ids(accounts: DataFrame, store: DataFrame) -> DataFrame:
    """Accounts whose note names a document the store does not hold (trashed counts as held).

    Accounts without an id are filtered out first, so the shared empty id
    never reaches the shuffle.
    """
    named = with_sync_state(accounts).filter(F.col("doc_id") != "")
    return named.join(store.select("doc_id"), "doc_id", "left_anti").select(
        "user_id", "origin", "username", "doc_id"
    )


def orphan_documents(accounts: DataFrame, store: DataFrame) -> DataFrame:
    """Documents no current account's note points to."""
    pointed = with_sync_state(accounts).filter(F.col("doc_id") != "").select("doc_id").distinct()
    return store.select("doc_id", "title", "trashed").join(pointed, "doc_id", "left_anti")


def title_collisions(store: DataFrame) -> DataFrame:
    """Titles held by two or more live documents."""
    return (
        store.filter(~F.col("trashed"))
        .groupBy("title")
        .agg(F.count("*").alias("documents"))
        .filter(F.col("documents") >= 2)
    )


def document_drift(accounts: DataFrame, store: DataFrame) -> DataFrame:
    """Mirrored documents whose body no longer matches the note's fingerprint.

    The body is fingerprinted on the store side before the join, so only 12
    characters per document are shuffled.
    """
    named = with_sync_state(accounts).filter((F.col("doc_id") != "") & (F.col("old_hash") != ""))
    bodies = store.select("doc_id", fingerprint("body").alias("body_hash"), "trashed")
    return (
        named.join(bodies, "doc_id")
        .filter(F.col("body_hash") != F.col("old_hash"))
        .select("user_id", "doc_id", "old_hash", "body_hash", "trashed")
    )


def removed_accounts(entries: DataFrame, accounts: DataFrame) -> DataFrame:
    """Accounts listed in past cycles that no longer exist on their panel."""
    current = accounts.select("origin", "username").distinct()
    gone = entries.filter(F.col("username").isNotNull()).join(
        current, ["origin", "username"], "left_anti"
    )
    return gone.groupBy("origin", "username").agg(
        F.max("cycle_id").alias("last_cycle"), F.count("*").alias("entries")
    )


def repair_drifted_documents(planned: DataFrame, store: DataFrame, fetches: DataFrame) -> DataFrame:
    """Update commands that re-mirror current content into hand-edited documents.

    Change detection compares new content only with the note's fingerprint,
    so an account planned ``unchanged`` keeps a document whose body was edited
    by hand. A document that several accounts name has drifted only if it
    matches none of them, and gets one command, from the least ``user_id``, so
    they don't overwrite each other on every run. The store side is
    fingerprinted before the join, and bodies are read back only for the
    drifted rows.
    """
    from docmirror.operators.content import fetch_bodies

    unchanged = planned.filter(F.col("action") == "unchanged")
    hashes = store.select("doc_id", fingerprint("body").alias("body_hash"))
    owner = ["user_id", "origin", "username"]
    named = unchanged.join(hashes, "doc_id").groupBy("doc_id", "body_hash").agg(
        F.bool_or(F.col("body_hash") == F.col("new_hash")).alias("current"),
        F.min_by(F.struct(*owner, "new_hash", "fetch_id"), F.struct(*owner)).alias("owner"),
    )
    drifted = named.filter(~F.col("current")).select("doc_id", "body_hash", "owner.*")
    return drifted.join(fetch_bodies(fetches, drifted), "fetch_id", "left").select(
        "user_id", "origin", "username", "doc_id", "body_hash",
        F.col("new_hash").alias("content_hash"), "content",
    )


def overwritten_notes(planned: DataFrame, store: DataFrame, link_base: str) -> DataFrame:
    """Accounts whose next write replaces a note that is not exactly a mirror note.

    Write-back replaces the whole note, so any hand-written text in it is lost.
    An update of a document that the store doesn't hold fails and leaves the
    note alone.
    """
    from docmirror.functions import document_link, mirror_note

    ours = mirror_note(document_link("doc_id", link_base), "old_hash", "username")
    writes = F.col("action").isin("create", "update")
    has_text = F.col("note").isNotNull() & (F.col("note") != "")
    replaced = planned.filter(writes & has_text & ~F.coalesce(F.col("note") == ours, F.lit(False)))
    updates = replaced.filter(F.col("action") == "update").join(store.select("doc_id"), "doc_id", "left_semi")
    columns = ["user_id", "origin", "username", "action", "note"]
    return replaced.filter(F.col("action") == "create").select(columns).unionByName(updates.select(columns))


def verify_mirrors(planned: DataFrame, store: DataFrame) -> DataFrame:
    """What the document behind each account's note serves, compared with the account's current content.

    The first that holds: ``missing``, ``trashed``, ``private``, ``unknown``
    (no current content), ``current`` or ``outdated``. Bodies are
    fingerprinted before the join, so only 12 characters of each move.
    """
    served = store.select("doc_id", "trashed", "link_readable", fingerprint("body").alias("body_hash"))
    state = (
        F.when(F.col("trashed").isNull(), F.lit("missing"))
        .when(F.col("trashed"), F.lit("trashed"))
        .when(~F.col("link_readable"), F.lit("private"))
        .when(F.col("new_hash").isNull(), F.lit("unknown"))
        .when(F.col("body_hash") == F.col("new_hash"), F.lit("current"))
        .otherwise(F.lit("outdated"))
    )
    named = planned.filter(F.col("doc_id") != "").join(served, "doc_id", "left")
    return named.select("user_id", "origin", "username", "doc_id", state.alias("state"))


def broken_subscriptions(fetches: DataFrame) -> DataFrame:
    """Subscription URLs that no fetch ever got usable content from, with the kinds of failure."""
    status, empty = F.col("status"), F.col("body").isNull() | (F.col("body") == "")
    kinds = fetches.select(
        "fetch_id", "url", "origin", "cycle_id", "fetched_at", usable().alias("usable"),
        (status >= 400).alias("http_error"), status.isNull().alias("no_response"), ((status < 400) & empty).alias("empty_body"),
    )
    urls = distinct_rows(kinds, "fetches").groupBy("url").agg(
        F.max_by("origin", F.struct("fetched_at", "fetch_id")).alias("origin"),
        F.count_distinct("cycle_id").alias("cycles"),
        *(F.count_if(kind).alias(kind) for kind in ("http_error", "no_response", "empty_body", "usable")),
    )
    return urls.filter(F.col("usable") == 0).drop("usable")


def _noted_documents(entries: DataFrame, store: DataFrame) -> DataFrame:
    """Listed entries whose note names a live document, with the order in which they were listed."""
    listed = entries.filter(F.col("username").isNotNull()).select(
        "origin", "username", "note", note_doc_id("note").alias("doc_id"), F.struct("cycle_id", "listing_id", "pos").alias("listed")
    )
    return listed.filter(F.col("doc_id") != "").join(store.filter(~F.col("trashed")).select("doc_id"), "doc_id")


def restored_notes(accounts: DataFrame, entries: DataFrame, store: DataFrame, origin: str) -> DataFrame:
    """Accounts whose empty notes of ``origin`` are replaced by the last listed ones that name a live document.

    Keeps all columns and adds ``restored``; accounts of other origins are untouched.
    """
    last = _noted_documents(entries.filter(F.col("origin") == origin), store).groupBy("origin", "username").agg(
        F.max_by("note", "listed").alias("listed_note")
    )
    joined = accounts.join(last, ["origin", "username"], "left")
    note = F.coalesce("listed_note", "note").alias("note")
    kept = [note if name == "note" else F.col(name) for name in accounts.columns]
    return joined.select(*kept, F.col("listed_note").isNotNull().alias("restored"))


def abandoned_documents(entries: DataFrame, accounts: DataFrame, store: DataFrame) -> DataFrame:
    """Live documents that only notes of removed accounts name, each with the account listed last.

    An origin without any account looks like a failed export, so its accounts don't count as removed.
    """
    gone = entries.join(accounts.select("origin").distinct(), "origin", "left_semi").join(
        accounts.select("origin", "username").distinct(), ["origin", "username"], "left_anti"
    )
    named = accounts.select(note_doc_id("note").alias("doc_id")).filter(F.col("doc_id") != "").distinct()
    owners = _noted_documents(gone, store).join(named, "doc_id", "left_anti").groupBy("doc_id")
    return owners.agg(F.max_by(F.struct("origin", "username"), "listed").alias("owner")).select("doc_id", "owner.*")


def duplicate_documents(accounts: DataFrame, store: DataFrame) -> DataFrame:
    """Accounts that own two or more live documents, one row for each document.

    An account owns the document its note names, and those no note names whose
    title only this account gives. ``named`` tells the first from the others.
    """
    owners = with_sync_state(accounts).select(
        "user_id", "origin", "username", "doc_id", document_title(F.concat("origin", F.lit("_"), "username")).alias("title")
    )
    live = store.filter(~F.col("trashed")).select("doc_id", "title")
    noted = owners.filter(F.col("doc_id") != "")
    named = noted.drop("title").join(live.select("doc_id"), "doc_id").withColumn("named", F.lit(True))
    single = owners.filter(F.col("title").isNotNull()).groupBy("title").agg(
        F.count("*").alias("accounts"), F.first(F.struct("user_id", "origin", "username")).alias("owner")
    )
    unnamed = live.join(noted.select("doc_id").distinct(), "doc_id", "left_anti")
    titled = unnamed.join(single.filter(F.col("accounts") == 1), "title").select("doc_id", "owner.*", F.lit(False).alias("named"))
    owned = named.unionByName(titled)
    several = owned.groupBy("user_id").count().filter(F.col("count") > 1).select("user_id")
    return owned.join(several, "user_id").select("user_id", "origin", "username", "doc_id", "named")
