"""Jobs that run sync passes and commit new table versions.

Each job works in its own warehouse below the session's shared folder
(``spark.checkpoint.dir``), keyed by the job and the input files: version 0
of ``accounts`` and ``doc_store`` are the input tables themselves (never
copied), and every pass commits new versions next to them. Running a job
again on unchanged tables finds its pass committed and returns that result,
so a re-run creates no second document; changed tables are read anew.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docmirror import __version__
from docmirror.config import shared_dir
from docmirror.operators import planning
from docmirror.operators.audits import abandoned_documents, restored_notes
from docmirror.operators.receiver import STORE_COLUMNS
from docmirror.plans.passes import run_account_pass, run_listing_pass, run_reset
from docmirror.plans.receiving import run_receiver
from docmirror.plans.warehouse import Warehouse
from docmirror.schemas import TABLES
from docmirror.sources import distinct_rows, read_accounts, read_commands, read_table, table_path, table_state
from docmirror.sources.listings import unreadable_listings as quarantine

# The single pass of a batch job is cycle 1 of its warehouse.
FIRST_CYCLE = 1
# Origin used by the jobs that act on one panel.
DEFAULT_ORIGIN = "vps1"


def job_warehouse(spark: SparkSession, job: str, folder: str, inputs: str = "") -> Warehouse:
    """The warehouse of a job over a folder, or over one state of its ``inputs``."""
    digest = hashlib.sha1(f"{__version__}|{folder}|{inputs}".encode()).hexdigest()[:16]
    base = {name: table_path(folder, name) for name in ("accounts", "doc_store")}
    return Warehouse(
        spark,
        f"{shared_dir(spark)}/docmirror/{job}-{digest}",
        base=base,
        schemas={name: TABLES[name] for name in base},
    )


def _current_warehouse(spark: SparkSession, job: str, folder: str) -> Warehouse:
    """A job's warehouse over the tables as they are now; changed tables start a new one."""
    return job_warehouse(spark, job, folder, table_state(spark, folder))


def _sync_pass(spark: SparkSession, folder: str) -> tuple[Warehouse, DataFrame]:
    wh = _current_warehouse(spark, "sync-cycle", folder)
    outcomes = run_account_pass(
        wh, read_table(spark, folder, "origins"), read_table(spark, folder, "fetches"), FIRST_CYCLE
    )
    return wh, outcomes


def sync_cycle(spark: SparkSession, folder: str) -> DataFrame:
    """One full multi-origin pass: outcome of every account."""
    _, outcomes = _sync_pass(spark, folder)
    return outcomes.select("user_id", "origin", "username", "outcome", "doc_id", "new_hash", "old_note")


def sync_cycle_notes(spark: SparkSession, folder: str) -> DataFrame:
    """The accounts table as the pass committed it."""
    wh, _ = _sync_pass(spark, folder)
    return distinct_rows(wh.read("accounts").select(*TABLES["accounts"].fieldNames()), "accounts")


def sync_cycle_store(spark: SparkSession, folder: str) -> DataFrame:
    """The document store as the pass committed it; ``created`` marks new rows."""
    wh, outcomes = _sync_pass(spark, folder)
    created = (
        outcomes.filter(F.col("outcome") == "created").select("doc_id").withColumn("created", F.lit(True))
    )
    store = wh.read("doc_store").join(created, "doc_id", "left")
    return store.select(
        "doc_id", "title", "body", "link_readable", "trashed",
        F.coalesce(F.col("created"), F.lit(False)).alias("created"),
    )


def run_report(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome counts per origin of the pass, from its committed run history."""
    wh, _ = _sync_pass(spark, folder)
    return wh.history("run_reports").filter(F.col("cycle_id") == FIRST_CYCLE).drop("cycle_id")


def second_pass_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Plan again on the committed accounts: only failed updates should remain."""
    wh, outcomes = _sync_pass(spark, folder)
    again = planning.plan_sync(
        wh.read("accounts"), read_table(spark, folder, "origins"), read_table(spark, folder, "fetches")
    )
    first = outcomes.select("user_id", F.col("outcome").alias("first_outcome"))
    return again.join(first, "user_id").select("user_id", "first_outcome", "action")


def sync_one_origin(spark: SparkSession, folder: str, origin: str = DEFAULT_ORIGIN) -> DataFrame:
    """The pass of one panel only, against the shared document store."""
    wh = _current_warehouse(spark, f"sync-origin-{origin}", folder)
    outcomes = run_account_pass(
        wh,
        read_table(spark, folder, "origins"),
        read_table(spark, folder, "fetches"),
        FIRST_CYCLE,
        origin=origin,
    )
    return outcomes.select("user_id", "username", "outcome", "doc_id", "new_hash")


def reset_notes(spark: SparkSession, folder: str, origin: str = DEFAULT_ORIGIN) -> DataFrame:
    """Every note of one origin emptied, committed as the next accounts version."""
    wh = _current_warehouse(spark, f"reset-{origin}", folder)
    return run_reset(wh, origin).select("user_id", "origin", "username", "note", "old_note")


def reset_and_resync(spark: SparkSession, folder: str, origin: str = DEFAULT_ORIGIN) -> DataFrame:
    """Reset one origin's notes, then run a pass: its accounts get new documents."""
    wh = _current_warehouse(spark, f"reset-resync-{origin}", folder)
    run_reset(wh, origin)
    outcomes = run_account_pass(
        wh, read_table(spark, folder, "origins"), read_table(spark, folder, "fetches"), FIRST_CYCLE
    )
    return outcomes.select("user_id", "origin", "username", "outcome", "doc_id")


def last_cycle(listings: DataFrame) -> int:
    """Greatest cycle id of the listings (one aggregate value)."""
    return listings.agg(F.max("cycle_id")).first()[0]


def sync_listing_cycle(spark: SparkSession, folder: str, cycle_id: int | None = None) -> DataFrame:
    """One pass straight from a cycle's raw listings (default: the last cycle)."""
    listings = read_table(spark, folder, "listings")
    k = last_cycle(listings) if cycle_id is None else cycle_id
    wh = _current_warehouse(spark, f"listing-cycle-{k}", folder)
    entries = read_accounts(listings.filter(F.col("cycle_id") == k))
    fetches = read_table(spark, folder, "fetches").filter(F.col("cycle_id") == k)
    outcomes = run_listing_pass(wh, entries, read_table(spark, folder, "origins"), fetches, k)
    return outcomes.select("origin", "username", "outcome", "doc_id", "new_hash", "old_note")


def _receiver(spark: SparkSession, folder: str, job: str, *actions: str) -> tuple[Warehouse, DataFrame]:
    wh = _current_warehouse(spark, job, folder)
    commands = read_commands(read_table(spark, folder, "raw_commands"))
    if actions:
        commands = commands.filter(F.col("action").isin(*actions))
    return wh, run_receiver(wh, commands, "command-log")


def apply_command_log(spark: SparkSession, folder: str) -> DataFrame:
    """Receipts of the whole log, with the next store committed beside them."""
    _, receipts = _receiver(spark, folder, "receiver")
    return receipts


def command_store_after(spark: SparkSession, folder: str) -> DataFrame:
    """The committed document store after the whole log."""
    wh, _ = _receiver(spark, folder, "receiver")
    return wh.read("doc_store").select(*STORE_COLUMNS[:-1])


def _ok_targets(wh: Warehouse, receipts: DataFrame, action: str) -> DataFrame:
    commands = wh.read("commands").filter(F.col("action") == action).select("command_id", "doc_id")
    ok = receipts.filter(F.col("ok")).select("command_id")
    return commands.join(ok, "command_id").select("doc_id").distinct().withColumn("hit", F.lit(True))


def update_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted updates applied and committed; ``updated`` marks rewritten rows."""
    wh, receipts = _receiver(spark, folder, "receiver-updates", "update")
    store = wh.read("doc_store").join(_ok_targets(wh, receipts, "update"), "doc_id", "left")
    return store.select(
        "doc_id", "title", "body", "trashed", F.coalesce(F.col("hit"), F.lit(False)).alias("updated")
    )


def trash_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted deletes applied and committed; ``deleted`` marks named rows."""
    wh, receipts = _receiver(spark, folder, "receiver-deletes", "delete")
    store = wh.read("doc_store").join(_ok_targets(wh, receipts, "delete"), "doc_id", "left")
    return store.select("doc_id", "trashed", F.coalesce(F.col("hit"), F.lit(False)).alias("deleted"))


def create_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted creates appended to the next store version; one row per command."""
    wh, receipts = _receiver(spark, folder, "receiver-creates", "create")
    created = receipts.filter(F.col("ok")).select("command_id", "doc_id")
    rows = wh.read("doc_store").join(created, "doc_id")
    return rows.select(
        "command_id", "doc_id", "title", "body", "link_readable", "trashed", "created_seq"
    )


def write_back_notes(spark: SparkSession, folder: str) -> DataFrame:
    """Acknowledged notes written into the next accounts version."""
    from docmirror.plans.passes import run_write_back

    wh = _current_warehouse(spark, "write-back", folder)
    written = run_write_back(
        wh, read_table(spark, folder, "sent_commands"), read_table(spark, folder, "receipts")
    )
    return written.select("user_id", "origin", "username", "note", "old_note", "changed")


def unreadable_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Unreadable listing responses, written to a quarantine side table."""
    wh = _current_warehouse(spark, "quarantine", folder)
    version = wh.next_version()
    done = wh.find("quarantine")
    if done is None:
        path = wh.stage(version, "quarantine", quarantine(read_table(spark, folder, "listings")))
        done = wh.commit(version, "quarantine", {"quarantine": path})
    return wh.read_path(done["tables"]["quarantine"])


def restore_notes(spark: SparkSession, folder: str, origin: str = DEFAULT_ORIGIN) -> DataFrame:
    """Undo a reset of an origin: its accounts get back their last listed note of a live document.

    Commits the reset and then the next accounts version with the notes restored.
    """
    wh = _current_warehouse(spark, f"restore-{origin}", folder)
    run_reset(wh, origin)
    version = wh.next_version()
    done = wh.find("restore")
    if done is None:
        entries = read_accounts(read_table(spark, folder, "listings"))
        restored = restored_notes(wh.read("accounts"), entries, wh.read("doc_store"), origin)
        path = wh.stage(version, "restored", restored)
        tables = {"restored": path, "accounts": wh.stage(version, "accounts", wh.read_path(path).drop("restored"))}
        done = wh.commit(version, "restore", tables)
    rows = wh.read_path(done["tables"]["restored"])
    return rows.filter(F.col("origin") == origin).select("user_id", "username", "note", "restored")


def revoke_removed_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Trash the documents of removed accounts, which anyone with the link could still read.

    Sends one delete command for each to the receiver, which commits the next store.
    """
    wh = _current_warehouse(spark, "revoke-removed", folder)
    version = wh.next_version()
    done = wh.find("abandoned")
    if done is None:
        entries = read_accounts(read_table(spark, folder, "listings"))
        path = wh.stage(version, "abandoned", abandoned_documents(entries, wh.read("accounts"), wh.read("doc_store")))
        done = wh.commit(version, "abandoned", {"abandoned": path})
    abandoned = wh.read_path(done["tables"]["abandoned"])
    text = F.lit(None).cast("string")
    deletes = abandoned.select(
        F.concat(F.lit("revoke-"), "doc_id").alias("command_id"), F.lit(FIRST_CYCLE).cast("long").alias("seq"), F.lit("delete").alias("action"),
        "username", "doc_id", F.lit("").alias("content"), text.alias("error"),
    )
    run_receiver(wh, deletes, "revoke")
    return abandoned
