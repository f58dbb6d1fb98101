"""Stateless plans of every historical listing cycle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docmirror.operators import planning
from docmirror.sources import read_accounts, read_table


def cycle_plans(spark: SparkSession, folder: str) -> DataFrame:
    """Each cycle planned on its own notes and content, carrying no state."""
    entries = read_accounts(read_table(spark, folder, "listings"))
    planned = planning.plan_cycles(
        entries, read_table(spark, folder, "origins"), read_table(spark, folder, "fetches")
    )
    return planned.select(
        "cycle_id", "origin", "username", "resolved_url", "doc_id", "old_hash", "new_hash", "action"
    )


def cycle_report(spark: SparkSession, folder: str) -> DataFrame:
    """Planned accounts per cycle, origin and action."""
    return (
        cycle_plans(spark, folder)
        .groupBy("cycle_id", "origin", "action")
        .agg(F.count("*").alias("accounts"))
    )
