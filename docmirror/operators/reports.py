"""Counts that report a pass, a plan or the health of the inputs.

All are grouped aggregations with partial (map-side) combination, so a hot
origin adds one row per task to the shuffle, not its whole volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docmirror.sources.listings import listing_reason

OUTCOMES = (
    "created",
    "updated",
    "create_failed",
    "update_failed",
    "unchanged",
    "skip_no_url",
    "skip_no_content",
    "invalid",
)
STREAM_OUTCOMES = ("created", "updated", "update_failed", "unchanged", "skip_no_url", "skip_no_content")


def outcome_counts(outcomes: DataFrame, keys: list[str], names=OUTCOMES) -> DataFrame:
    """Rows per key and per outcome name (0 when none)."""
    return outcomes.groupBy(*keys).agg(
        F.count("*").alias("accounts"),
        *[F.count_if(F.col("outcome") == n).alias(n) for n in names],
    )


def run_report(outcomes: DataFrame) -> DataFrame:
    return outcome_counts(outcomes, ["origin"])


def listing_health(listings: DataFrame, entries: DataFrame) -> DataFrame:
    """Responses, failed responses, entries and distinct usernames per origin and cycle."""
    responses = listings.groupBy("origin", "cycle_id").agg(
        F.count("*").alias("responses"),
        F.count_if(listing_reason().isNotNull()).alias("failed"),
    )
    listed = entries.groupBy("origin", "cycle_id").agg(
        F.count("*").alias("entries"), F.count_distinct("username").alias("accounts")
    )
    return responses.join(listed, ["origin", "cycle_id"], "left").select(
        "origin",
        "cycle_id",
        "responses",
        "failed",
        F.coalesce(F.col("entries"), F.lit(0)).alias("entries"),
        F.coalesce(F.col("accounts"), F.lit(0)).alias("accounts"),
    )


def fetch_health(latest: DataFrame) -> DataFrame:
    """Why content is or is not usable, per origin of each URL's latest fetch."""
    return latest.groupBy("origin").agg(
        F.count("*").alias("urls"),
        F.count_if(F.col("usable")).alias("usable"),
        F.count_if(F.col("status") >= 400).alias("http_error"),
        F.count_if(F.col("status").isNull()).alias("no_response"),
        F.count_if(F.col("empty_body")).alias("empty_body"),
    )


def command_rejections(commands: DataFrame) -> DataFrame:
    """Distinct rejected commands per exact error text."""
    return (
        commands.filter(F.col("error").isNotNull())
        .groupBy("error")
        .agg(F.count("*").alias("commands"))
    )
