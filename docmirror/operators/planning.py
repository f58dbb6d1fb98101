"""Change detection: which accounts need their document created or updated.

For every account, first match wins: no username is ``invalid``; a null or
empty subscription URL is ``skip_no_url``; no usable content at the resolved
URL is ``skip_no_content``; no document id in the note is ``create``; a new
fingerprint that differs from the note's is ``update``; otherwise
``unchanged``. Nothing is trimmed or case-folded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docmirror.config import DEFAULT_SECRET
from docmirror.functions import resolve_url
from docmirror.functions.urls import has_no_url
from docmirror.operators.content import fetch_bodies, latest_fetches
from docmirror.operators.sequences import ensure_checkpoint_dir
from docmirror.operators.state import with_sync_state
from docmirror.sources import distinct_rows

ACTIONS = ("invalid", "skip_no_url", "skip_no_content", "create", "update", "unchanged")


def resolve_urls(accounts: DataFrame, origins: DataFrame) -> DataFrame:
    """Add ``resolved_url`` and ``no_url`` from each row's origin base URL.

    The origins dimension is a few dozen rows; Spark's size-based planning
    (``spark.sql.autoBroadcastJoinThreshold``, checked against the table's
    statistics) broadcasts it, so the hot origin never concentrates accounts
    in one shuffle partition, and falls back to a shuffle join were it large.
    """
    bases = origins.select("origin", "base_url")
    return (
        accounts.join(bases, "origin", "left")
        .withColumn("resolved_url", resolve_url("subscription_url", "base_url"))
        .withColumn("no_url", has_no_url("subscription_url"))
        .drop("base_url")
    )


def attach_latest(rows: DataFrame, latest: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Left-join rows on ``resolved_url`` (and ``by``) to the latest fetch of that URL.

    Rows without a URL share a null key; they are split off before the join
    and added back, so they never pile up in one shuffle partition.
    """
    keys = list(by or []) + ["resolved_url"]
    lat = latest.withColumnRenamed("url", "resolved_url")
    with_url = rows.filter(F.col("resolved_url").isNotNull()).join(lat, keys, "left")
    without_url = rows.filter(F.col("resolved_url").isNull())
    return with_url.unionByName(without_url, allowMissingColumns=True)


def decide_actions(rows: DataFrame, note_col: str = "note") -> DataFrame:
    """Add ``doc_id``, ``old_hash``, ``new_hash`` and ``action`` to attached rows."""
    state = with_sync_state(rows, note_col).withColumn(
        "new_hash", F.when(F.col("usable"), F.col("content_hash"))
    )
    action = (
        F.when(F.col("username").isNull(), F.lit("invalid"))
        .when(has_no_url("subscription_url"), F.lit("skip_no_url"))
        .when(F.col("new_hash").isNull(), F.lit("skip_no_content"))
        .when(F.col("doc_id") == "", F.lit("create"))
        .when(F.col("new_hash") != F.col("old_hash"), F.lit("update"))
        .otherwise(F.lit("unchanged"))
    )
    return state.withColumn("action", action)


def plan_accounts(
    accounts: DataFrame,
    origins: DataFrame,
    fetches: DataFrame,
    with_content: bool = False,
) -> DataFrame:
    """Plan every distinct account row; keeps the account columns and ``fetch_id``.

    The plan itself moves fingerprints only. With ``with_content`` the body of
    the latest fetch is attached as ``content`` to the create and update rows
    afterwards, read back by ``fetch_id`` (see ``fetch_bodies``).
    """
    latest = latest_fetches(fetches).select("url", "fetch_id", "usable", "content_hash")
    keep = ["user_id", "origin", "username", "subscription_url", "note"]
    resolved = resolve_urls(distinct_rows(accounts, "accounts", keep), origins)
    planned = decide_actions(attach_latest(resolved, latest))
    return with_bodies(planned, fetches) if with_content else planned


def with_bodies(planned: DataFrame, fetches: DataFrame, writes_rows: int | None = None) -> DataFrame:
    """Attach ``content`` to the create and update rows of a plan (null elsewhere).

    Without a known number of writes the plan (narrow rows, no bodies) is
    checkpointed first, so it is computed once and its writes counted cheaply.
    """
    if writes_rows is None:
        ensure_checkpoint_dir(planned.sparkSession)
        planned = planned.checkpoint(eager=True)
        writes_rows = planned.filter(F.col("action").isin("create", "update")).count()
    writes = planned.filter(F.col("action").isin("create", "update"))
    bodies = fetch_bodies(fetches, writes, wanted_rows=writes_rows)
    return writes.join(bodies, "fetch_id", "left").unionByName(
        planned.filter(~F.col("action").isin("create", "update")), allowMissingColumns=True
    )


def plan_sync(accounts: DataFrame, origins: DataFrame, fetches: DataFrame) -> DataFrame:
    return plan_accounts(accounts, origins, fetches).select(
        "user_id", "origin", "username", "resolved_url", "doc_id", "old_hash", "new_hash", "action"
    )


def build_commands(planned: DataFrame) -> DataFrame:
    """One create or update command per changed account; never a delete.

    A create names the document by the origin-qualified username; an update
    names the id parsed from the note. ``planned`` must carry ``content``.
    """
    changed = planned.filter(F.col("action").isin("create", "update"))
    is_create = F.col("action") == "create"
    return changed.select(
        "user_id",
        "action",
        F.when(is_create, F.concat(F.col("origin"), F.lit("_"), F.col("username"))).alias("name"),
        F.when(~is_create, F.col("doc_id")).alias("doc_id"),
        "content",
        F.col("new_hash").alias("content_hash"),
    )


def encode_commands(commands: DataFrame, secret: str = DEFAULT_SECRET) -> DataFrame:
    """The receiver's JSON request body of each command, with the shared secret."""
    create_body = F.to_json(
        F.struct(
            F.lit("create").alias("action"),
            F.col("name").alias("username"),
            F.col("content").alias("content"),
            F.lit(secret).alias("secret"),
        )
    )
    update_body = F.to_json(
        F.struct(
            F.lit("update").alias("action"),
            F.col("doc_id").alias("doc_id"),
            F.col("content").alias("content"),
            F.lit(secret).alias("secret"),
        )
    )
    body = F.when(F.col("action") == "create", create_body).otherwise(update_body)
    return commands.select("user_id", "action", body.alias("body"))


def latest_entries(entries: DataFrame, keys: list[str]) -> DataFrame:
    """One listing entry per key among entries with a username: the greatest
    ``(listing_id, pos)`` wins (a partial aggregate, safe for hot keys)."""
    named = entries.filter(F.col("username").isNotNull())
    return named.groupBy(*keys).agg(
        F.max_by(
            F.struct("subscription_url", "note"), F.struct("listing_id", "pos")
        ).alias("e")
    ).select(*keys, "e.subscription_url", "e.note")


def plan_cycles(entries: DataFrame, origins: DataFrame, fetches: DataFrame) -> DataFrame:
    """Stateless plan of every listing cycle from that cycle's notes and content.

    Content of a cycle is the latest fetch of the resolved URL among that
    cycle's fetches.
    """
    accounts = latest_entries(entries, ["cycle_id", "origin", "username"])
    latest = latest_fetches(fetches, by=["cycle_id"]).select(
        "cycle_id", "url", "fetch_id", "usable", "content_hash"
    )
    resolved = resolve_urls(accounts, origins)
    return decide_actions(attach_latest(resolved, latest, by=["cycle_id"]))
