"""Continuous sync against a remote receiver that acknowledges asynchronously.

Listing responses and the receiver's replies arrive on streams of their own.
For every account Spark's state store keeps what the receiver has confirmed
(document id and fingerprint) and the writes that still wait for a reply.
Each time a panel lists the account, its content is compared with the
confirmed state: a write without a reply is therefore sent again in the next
cycle, and no more once its reply has arrived.

Replies count from the time they were received, wherever the stream's batches
were cut: one that a batch brings early waits in the account's state. A reply
answers the write of its own cycle, so a late one never undoes a later write.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from docmirror.functions import note_doc_id, note_hash
from docmirror.functions.urls import has_no_url
from docmirror.operators.content import latest_fetches
from docmirror.operators.planning import attach_latest, resolve_urls
from docmirror.sources import read_accounts
from docmirror.streaming.common import DEFAULT_INTERVAL, read_stream

KEYS = ["origin", "username"]


class Event(NamedTuple):
    """A listed account with its content, or a reply (``listing_id`` -1); no field is ever null."""

    at: int
    cycle_id: int
    listing_id: int
    pos: int
    ok: bool
    doc_id: str
    old_hash: str
    no_url: bool
    new_hash: str
    fetch_id: int


class Plan(NamedTuple):
    """What a cycle does with an account; numbers that don't apply are -1."""

    cycle_id: int
    origin: str
    username: str
    action: str
    doc_id: str
    new_hash: str
    fetch_id: int
    attempt: int
    first_cycle: int


PLANS = (
    "cycle_id long, origin string, username string, action string, doc_id string, new_hash string, fetch_id long, "
    "attempt long, first_cycle long"
)


class MirrorState:
    """What one account's mirror is known to hold, and the writes still unanswered."""

    def __init__(self, text: str | None = None) -> None:
        kept = json.loads(text) if text else {}
        self.known: bool = kept.get("known", False)
        self.doc_id: str = kept.get("doc_id", "")
        self.hash: str = kept.get("hash", "")
        self.cycle: int = kept.get("cycle", -1)
        self.sent: dict[str, dict] = kept.get("sent", {})
        self.early: list[list] = kept.get("early", [])

    def text(self) -> str:
        return json.dumps(self.__dict__)

    def reply(self, cycle: int, ok: bool, doc_id: str) -> None:
        """Take in the answer to a cycle's write; rejections and answers to nothing change nothing."""
        write = self.sent.get(str(cycle))
        if write and ok and (write["doc_id"] or doc_id):
            self.doc_id, self.hash = write["doc_id"] or doc_id, write["hash"]
            # writes before this one are settled too: their answers come too late to count
            self.sent = {sent: kept for sent, kept in self.sent.items() if int(sent) > cycle}

    def listed(self, event: Event) -> tuple[str, int, int]:
        """Action, attempt and first cycle of the write that the listed content needs."""
        if not self.known:
            self.known, self.doc_id, self.hash = True, event.doc_id, event.old_hash
        if event.no_url or not event.new_hash:
            return "skip_no_url" if event.no_url else "skip_no_content", 0, -1
        if self.doc_id and self.hash == event.new_hash:
            return "unchanged", 0, -1
        same = [write for write in self.sent.values() if (write["doc_id"], write["hash"]) == (self.doc_id, event.new_hash)]
        attempt, first = (same[-1]["attempt"] + 1, same[-1]["first"]) if same else (1, event.cycle_id)
        self.sent[str(event.cycle_id)] = {"doc_id": self.doc_id, "hash": event.new_hash, "attempt": attempt, "first": first}
        return "update" if self.doc_id else "create", attempt, first


def advance(key: tuple[str, str], parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Take an account's new events in, in order of time, and plan each cycle that lists it.

    Of several entries in a cycle the last one counts. A cycle at or before
    one already planned has passed.
    """
    mirror = MirrorState(state.get[0] if state.exists else None)
    events = [Event(*row) for part in parts for row in part[list(Event._fields)].itertuples(index=False, name=None)]
    replies = sorted(mirror.early + [[e.at, e.cycle_id, bool(e.ok), e.doc_id] for e in events if e.listing_id < 0])
    cycles = {e.cycle_id: e for e in sorted(events, key=lambda e: (e.listing_id, e.pos)) if e.listing_id >= 0}
    plans = []
    for cycle, event in sorted(cycles.items()):
        if cycle <= mirror.cycle:
            continue
        while replies and replies[0][0] < event.at:
            mirror.reply(*replies.pop(0)[1:])
        before = mirror.doc_id if mirror.known else event.doc_id
        plans.append(Plan(int(cycle), *key, *_ordered(event, before, mirror.listed(event))))
        mirror.cycle = int(cycle)
    mirror.early = replies
    state.update((mirror.text(),))
    yield pd.DataFrame(plans, columns=list(Plan._fields))


def _ordered(event: Event, doc_id: str, decided: tuple[str, int, int]) -> tuple[str, str, str, int, int, int]:
    action, attempt, first = decided
    return action, doc_id, event.new_hash, event.fetch_id, attempt, first


def listed_accounts(listings: DataFrame, origins: DataFrame, fetches: DataFrame) -> DataFrame:
    """Listed accounts with the fingerprint of their cycle's content, as events at the time of the poll."""
    content = latest_fetches(fetches, by=["cycle_id"]).select("cycle_id", "url", "fetch_id", F.when(F.col("usable"), F.col("content_hash")).alias("new_hash"))
    entries = read_accounts(listings, keep=["polled_at"]).where("username is not null")
    rows = attach_latest(resolve_urls(entries, origins), content, by=["cycle_id"])
    return rows.select(
        *KEYS, F.unix_micros("polled_at").alias("at"), "cycle_id", "listing_id", F.col("pos").cast("long").alias("pos"), F.lit(True).alias("ok"),
        note_doc_id("note").alias("doc_id"), note_hash("note").alias("old_hash"), has_no_url("subscription_url").alias("no_url"),
        F.coalesce("new_hash", F.lit("")).alias("new_hash"), F.coalesce("fetch_id", F.lit(-1)).alias("fetch_id"),
    )


def received_replies(replies: DataFrame) -> DataFrame:
    """The receiver's replies as events at the time they were received."""
    none, text = F.lit(-1).cast("long"), F.lit("")
    return replies.select(
        *KEYS, F.unix_micros("received_at").alias("at"), "cycle_id", none.alias("listing_id"), none.alias("pos"),
        F.coalesce("ok", F.lit(False)).alias("ok"), F.coalesce("doc_id", text).alias("doc_id"), text.alias("old_hash"),
        F.lit(False).alias("no_url"), text.alias("new_hash"), none.alias("fetch_id"),
    )


def sync_with_remote_acks(
    spark: SparkSession, folder: str, output: str, origins: DataFrame, fetches: DataFrame,
    available_now: bool = True, interval: str = DEFAULT_INTERVAL, max_files_per_trigger: int | None = None,
):
    """Plan every cycle of the listings in ``folder`` under the replies received before its polls.

    The tables ``listings`` and ``sync_receipts`` are streamed where they lie.
    Plans are appended to ``output``, which also keeps the stream's progress: a
    later call with the same ``output`` takes in what has arrived since. Each
    row is an account's action in a cycle; creates and updates are the writes
    to send, with ``fetch_id`` naming their content, ``attempt`` counting how
    often the write has been sent and ``first_cycle`` where that began, so that
    a receiver can tell repeats. Returns the plans, or the running query
    unless ``available_now``.
    """
    listings = read_stream(spark, folder, "listings", max_files_per_trigger)
    replies = read_stream(spark, folder, "sync_receipts", max_files_per_trigger)
    events = listed_accounts(listings, origins, fetches).unionByName(received_replies(replies))
    plans = events.groupBy(*KEYS).applyInPandasWithState(advance, PLANS, "state string", "append", GroupStateTimeout.NoTimeout)
    numbers = {name: F.nullif(F.col(name), F.lit(-1).cast("long")) for name in ("fetch_id", "first_cycle")}
    writer = plans.withColumns(numbers | {"new_hash": F.nullif("new_hash", F.lit(""))}).writeStream.format("parquet")
    writer = writer.option("path", f"{output}/plans").option("checkpointLocation", f"{output}/progress")
    query = (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)).start()
    if not available_now:
        return query
    query.awaitTermination()
    return spark.read.schema(PLANS).parquet(f"{output}/plans")
