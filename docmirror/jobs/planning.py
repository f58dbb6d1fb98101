"""Jobs that plan a sync pass without writing anything."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docmirror.operators import content, planning, state
from docmirror.sources import distinct_rows, read_table


def _tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, n) for n in names]


def resolve_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Each account's subscription URL resolved against its panel's base URL."""
    accounts, origins = _tables(spark, folder, "accounts", "origins")
    keep = ["user_id", "origin", "username", "subscription_url"]
    return planning.resolve_urls(distinct_rows(accounts, "accounts", keep), origins).select(
        "user_id", "origin", "username", "subscription_url", "resolved_url", "no_url"
    )


def extract_sync_state(spark: SparkSession, folder: str) -> DataFrame:
    """Document id and last mirrored fingerprint recovered from each note."""
    (accounts,) = _tables(spark, folder, "accounts")
    keep = ["user_id", "origin", "username", "note"]
    return state.extract_sync_state(distinct_rows(accounts, "accounts", keep))


def note_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Class of sync state each note carries."""
    (accounts,) = _tables(spark, folder, "accounts")
    keep = ["user_id", "origin", "username", "note"]
    return state.note_audit(distinct_rows(accounts, "accounts", keep))


def fingerprint_fetches(spark: SparkSession, folder: str) -> DataFrame:
    """12-hex MD5 prefix of every fetched body."""
    (fetches,) = _tables(spark, folder, "fetches")
    return content.fingerprint_fetches(fetches)


def latest_content(spark: SparkSession, folder: str) -> DataFrame:
    """Each URL's latest fetch and whether it yields usable content."""
    (fetches,) = _tables(spark, folder, "fetches")
    return content.latest_content(fetches)


def attach_content(spark: SparkSession, folder: str) -> DataFrame:
    """Latest usable content fingerprint of each account's resolved URL."""
    accounts, origins, fetches = _tables(spark, folder, "accounts", "origins", "fetches")
    planned = planning.plan_accounts(accounts, origins, fetches)
    return planned.select(
        "user_id",
        "resolved_url",
        "fetch_id",
        F.col("new_hash").alias("content_hash"),
        F.col("new_hash").isNotNull().alias("has_content"),
    )


def plan_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Action of every account in the next pass (the flagship change detection)."""
    accounts, origins, fetches = _tables(spark, folder, "accounts", "origins", "fetches")
    return planning.plan_sync(accounts, origins, fetches)


def plan_report(spark: SparkSession, folder: str) -> DataFrame:
    """Dry run: accounts per origin and planned action."""
    return plan_sync(spark, folder).groupBy("origin", "action").agg(F.count("*").alias("accounts"))


def build_commands(spark: SparkSession, folder: str) -> DataFrame:
    """The change set: one create or update command per changed account."""
    accounts, origins, fetches = _tables(spark, folder, "accounts", "origins", "fetches")
    planned = planning.plan_accounts(accounts, origins, fetches, with_content=True)
    return planning.build_commands(planned)


def encode_commands(spark: SparkSession, folder: str) -> DataFrame:
    """The change set in the receiver's JSON request form."""
    return planning.encode_commands(build_commands(spark, folder))
