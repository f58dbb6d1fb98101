"""Continuous sync: one pass per poll cycle, carrying state between cycles.

Listing responses arrive as a stream. Each micro-batch flattens its
responses into an inbox of account entries (committed under the batch id)
and then runs, in increasing order, every cycle that is complete: a cycle is
complete once a response of a later cycle has arrived, since panels are
polled cycle after cycle. ``drain`` closes the remaining open cycles, for
example after an ``availableNow`` run over a finished history.

Each cycle is one listing pass (``run_listing_pass``): the committed notes
carry every account's document id and last acknowledged fingerprint, the
store carries the documents created so far, and the pass commits store,
notes, outcomes and its report together. A committed cycle is never applied
twice. A response that arrives after its cycle closed is still applied to the
accounts that have had no outcome since; the others have moved on, and their
late entries are recorded instead (``missed_entries``).
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docmirror.config import DEFAULT_LINK_BASE
from docmirror.plans.passes import run_listing_pass
from docmirror.plans.warehouse import Warehouse
from docmirror.schemas import ACCOUNT_ENTRIES
from docmirror.sources import read_accounts
from docmirror.streaming.common import DEFAULT_INTERVAL, once_per_batch, read_stream, start

_PASS = "listing-pass:"


def inbox_batch(wh: Warehouse, batch: DataFrame, batch_id: int) -> None:
    """Commit a batch's account entries, partitioned by cycle, and the cycles they list.

    A cycle whose responses all failed lists no account and adds no folder;
    skipping it changes no outcome, since its pass would have no rows.
    """
    slot = once_per_batch(wh, "inbox", batch_id)
    if slot is None:
        return
    key, version = slot
    rows = batch.dropDuplicates(["listing_id"])
    path = wh.stage(version, "inbox", read_accounts(rows), partition_by=["cycle_id"])
    cycles = sorted(int(v) for v in wh.partition_values(path, "cycle_id"))
    wh.commit(version, key, {"inbox": path}, {"cycles": cycles})


def cycle_entries(wh: Warehouse, cycle: int) -> DataFrame | None:
    """Entries of one cycle, read only from the inbox batches that carried it."""
    paths = [
        f"{c['tables']['inbox']}/cycle_id={cycle}"
        for c in wh.commits()
        if c["key"].startswith("inbox:") and cycle in c["info"]["cycles"]
    ]
    paths = [p for p in paths if wh.exists(p)]
    if not paths:
        return None
    return wh.spark.read.parquet(*paths).withColumn("cycle_id", F.lit(cycle).cast("long"))


def committed_cycles(wh: Warehouse) -> list[int]:
    return sorted({c["info"]["cycle_id"] for c in wh.commits() if c["key"].startswith(_PASS)})


def seen_cycles(wh: Warehouse) -> list[int]:
    seen = set()
    for c in wh.commits():
        if c["key"].startswith("inbox:"):
            seen.update(c["info"]["cycles"])
    return sorted(seen)


def late_arrivals(wh: Warehouse) -> list[tuple[int, dict]]:
    """Cycles that were closed when an inbox batch brought entries for them, with that batch's commit."""
    last, late = None, []
    for c in wh.commits():
        if c["key"].startswith(_PASS):
            last = c["info"]["cycle_id"] if last is None else max(last, c["info"]["cycle_id"])
        elif c["key"].startswith("inbox:") and last is not None:
            late += [(cycle, c) for cycle in c["info"]["cycles"] if cycle <= last]
    return late


def split_late_entries(wh: Warehouse, cycle: int, inbox: dict, key: str) -> dict:
    """Commit which late entries can still be applied and which are missed.

    An account with an outcome in this cycle or a later one has moved on.
    Responses that an earlier batch already brought are redeliveries and
    count as neither.
    """
    commits = wh.commits()
    entries = wh.read_path(f"{inbox['tables']['inbox']}/cycle_id={cycle}").withColumn("cycle_id", F.lit(cycle).cast("long"))
    before = [
        f"{c['tables']['inbox']}/cycle_id={cycle}"
        for c in commits
        if c["key"].startswith("inbox:") and c["version"] < inbox["version"] and cycle in c["info"]["cycles"]
    ]
    if before:
        entries = entries.join(wh.spark.read.parquet(*before).select("listing_id").distinct(), "listing_id", "left_anti")
    since = [
        c["tables"]["outcomes"] for c in commits if c["key"].startswith(_PASS) and c["info"]["cycle_id"] >= cycle
    ]
    moved_on = wh.spark.read.parquet(*since).select("origin", "username").distinct()
    version = wh.next_version()
    open_path = wh.stage(version, "late_entries", entries.join(moved_on, ["origin", "username"], "left_anti"))
    missed_path = wh.stage(version, "missed_entries", entries.join(moved_on, ["origin", "username"], "left_semi"))
    info = {"applies": not wh.read_path(open_path).isEmpty()}
    return wh.commit(version, key, {"late_entries": open_path, "missed_entries": missed_path}, info)


def apply_late_responses(
    wh: Warehouse, origins: DataFrame, fetches: DataFrame, link_base: str = DEFAULT_LINK_BASE
) -> None:
    """Give accounts listed only by late responses their outcome in the closed cycle."""
    done = {c["key"]: c for c in wh.commits()}
    for cycle, inbox in late_arrivals(wh):
        part = f":late:{inbox['version']}"
        key = f"late:{cycle}:{inbox['version']}"
        split = done.get(key) or split_late_entries(wh, cycle, inbox, key)
        if split["info"]["applies"] and f"{_PASS}{cycle}{part}" not in done:
            entries = wh.read_path(split["tables"]["late_entries"])
            run_listing_pass(wh, entries, origins, fetches.filter(F.col("cycle_id") == cycle), cycle, link_base, part)


def missed_entries(wh: Warehouse) -> DataFrame | None:
    """Late entries of accounts that had moved on, so that they were not applied."""
    return wh.history("missed_entries")


def run_ready_cycles(
    wh: Warehouse,
    origins: DataFrame,
    fetches: DataFrame,
    drain: bool = False,
    link_base: str = DEFAULT_LINK_BASE,
) -> list[int]:
    """Apply late responses, then run every complete cycle not yet committed, in order; returns those run."""
    apply_late_responses(wh, origins, fetches, link_base)
    done = committed_cycles(wh)
    last = max(done) if done else None
    seen = seen_cycles(wh)
    pending = [c for c in seen if last is None or c > last]
    if not drain and seen:
        pending = [c for c in pending if c < seen[-1]]
    for cycle in pending:
        entries = cycle_entries(wh, cycle)
        if entries is None:  # only failed responses: no account is listed, nothing changes
            entries = wh.spark.createDataFrame([], ACCOUNT_ENTRIES)
        run_listing_pass(
            wh, entries, origins, fetches.filter(F.col("cycle_id") == cycle), cycle, link_base
        )
    return pending


def sync_stream(
    spark: SparkSession,
    landing: str,
    wh: Warehouse,
    origins: DataFrame,
    read_fetches: Callable[[], DataFrame],
    available_now: bool = True,
    interval: str = DEFAULT_INTERVAL,
    max_files_per_trigger: int | None = None,
    link_base: str = DEFAULT_LINK_BASE,
):
    """Start the continuous sync over listings arriving in ``landing``.

    With ``available_now`` it processes what has arrived, drains the last
    open cycle and returns the outcome history; otherwise it returns the
    running query, triggering every ``interval``. ``read_fetches`` is called
    for every batch: a DataFrame read once would never see content that
    arrives later.
    """
    stream = read_stream(spark, landing, "listings", max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        inbox_batch(wh, batch, batch_id)
        run_ready_cycles(wh, origins, read_fetches(), drain=False, link_base=link_base)

    query = start(stream, wh, "sync", handle, available_now=available_now, interval=interval)
    if not available_now:
        return query
    query.awaitTermination()
    run_ready_cycles(wh, origins, read_fetches(), drain=True, link_base=link_base)
    return outcome_history(wh)


def outcome_history(wh: Warehouse) -> DataFrame | None:
    """Outcomes of every committed cycle."""
    paths = [c["tables"]["outcomes"] for c in wh.commits() if c["key"].startswith(_PASS)]
    return wh.spark.read.parquet(*paths) if paths else None


def report_history(wh: Warehouse) -> DataFrame | None:
    """The per-origin report of every committed cycle, late responses included."""
    paths = [c["tables"]["run_reports"] for c in wh.commits() if c["key"].startswith(_PASS)]
    if not paths:
        return None
    parts = wh.spark.read.parquet(*paths)
    keys = ["cycle_id", "origin"]
    return parts.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in parts.columns if c not in keys])


def retry_backlog(outcomes: DataFrame) -> DataFrame:
    """Accounts whose last listed cycle failed an update or had no content."""
    summary = outcomes.groupBy("origin", "username").agg(
        F.max("cycle_id").alias("last_cycle"),
        F.max_by("outcome", "cycle_id").alias("last_outcome"),
        F.count_if(F.col("outcome") == "update_failed").alias("failed_cycles"),
        F.count_if(F.col("outcome") == "skip_no_content").alias("skipped_cycles"),
        F.max(F.when(F.col("outcome").isin("created", "updated"), F.col("cycle_id"))).alias(
            "last_success"
        ),
    )
    return summary.filter(F.col("last_outcome").isin("update_failed", "skip_no_content"))
