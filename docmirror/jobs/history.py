"""Change history and health reports over the raw inputs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from docmirror.config import shared_dir
from docmirror.operators import content, history, reports
from docmirror.sources import read_accounts as scan_listings
from docmirror.sources import read_table
from docmirror.streaming.remote_acks import sync_with_remote_acks


def replay_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Create, update or unchanged for every usable fetch, from fetch history alone."""
    return history.replay_changes(read_table(spark, folder, "fetches"))


def change_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per URL: how often it was fetched usably and how often its content changed."""
    return history.change_counts(replay_changes(spark, folder))


def fetch_health(spark: SparkSession, folder: str) -> DataFrame:
    """Why content is or is not usable per origin, judged on each URL's latest fetch."""
    return reports.fetch_health(
        content.latest_fetches(read_table(spark, folder, "fetches"), details=True)
    )


def read_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """One row per account entry of every readable listing response."""
    return scan_listings(read_table(spark, folder, "listings"))


def listing_health(spark: SparkSession, folder: str) -> DataFrame:
    """Failed responses and listed accounts per origin and cycle."""
    listings = read_table(spark, folder, "listings")
    return reports.listing_health(listings, scan_listings(listings))


def sync_with_remote_receiver(spark: SparkSession, folder: str) -> DataFrame:
    """Every cycle's plan, retries included, against a receiver whose replies arrive on their own."""
    output = f"{shared_dir(spark)}/remote-sync-{uuid.uuid4().hex}"
    return sync_with_remote_acks(spark, folder, output, read_table(spark, folder, "origins"), read_table(spark, folder, "fetches"))
