"""The receiver applied to a warehouse's document store, once per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docmirror.config import DEFAULT_LINK_BASE
from docmirror.operators.receiver import log_changes
from docmirror.plans.warehouse import Warehouse


def run_receiver(
    wh: Warehouse,
    commands: DataFrame,
    key: str,
    link_base: str = DEFAULT_LINK_BASE,
    skip_answered: bool = True,
) -> DataFrame:
    """Apply decoded commands and commit the next store with their receipts.

    With ``skip_answered``, commands answered by an earlier commit are
    skipped, so re-applying a log is neither applied nor answered again; a
    stream that already drops repeated ids in its state store turns this off.
    A key that is already committed returns its receipts without re-applying.
    """
    version = wh.next_version()
    done = wh.find(key)
    if done is not None:
        return wh.read_path(done["tables"]["receipts"])
    answered = wh.history("receipts") if skip_answered else None
    fresh = commands.dropDuplicates(["command_id"])
    if answered is not None:
        fresh = fresh.join(answered.select("command_id"), "command_id", "left_anti")
    commands_path = wh.stage(version, "commands", fresh)
    staged = wh.read_path(commands_path)
    per_action = {
        r["action"]: r["n"]
        for r in staged.groupBy("action").agg(F.count("*").alias("n")).collect()
    }
    targeted = per_action.get("update", 0) + per_action.get("delete", 0)
    receipts, changed = log_changes(staged, wh.read("doc_store"), link_base, targeted_rows=targeted)
    tables = {
        "commands": commands_path,
        "receipts": wh.stage(version, "receipts", receipts),
        "doc_store": wh.stage_changes(
            version, "doc_store", changed.drop("updated", "deleted"), ["doc_id"],
            rows=targeted + per_action.get("create", 0),
        ),
    }
    done = wh.commit(version, key, tables)
    return wh.read_path(done["tables"]["receipts"])
