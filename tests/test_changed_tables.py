"""Committing jobs follow their input tables."""

from __future__ import annotations

from docmirror.jobs import sync
from tests.builders import write


def test_new_listings_are_seen_and_reruns_commit_nothing(spark, scratch_dir):
    # Listings are made up for the test.
    write(spark, scratch_dir, "listings", [(1, "p1", 1, None, 502, "")])
    assert sync.unreadable_listings(spark, scratch_dir).count() == 1
    first = sync.unreadable_listings(spark, scratch_dir).inputFiles()
    assert sync.unreadable_listings(spark, scratch_dir).inputFiles() == first
    more = spark.createDataFrame([(2, "p1", 2, None, 502, "")], sync.TABLES["listings"])
    more.write.mode("append").parquet(f"{scratch_dir}/listings.parquet")
    assert {r.listing_id for r in sync.unreadable_listings(spark, scratch_dir).collect()} == {1, 2}
