"""Versioned commits: markers, attempts and racing writers."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from docmirror.plans.warehouse import Warehouse


def test_racing_writers_cannot_both_commit_a_version(spark, scratch_dir):
    root = os.path.join(scratch_dir, "wh")
    first, second = Warehouse(spark, root), Warehouse(spark, root)
    rows = spark.createDataFrame([(1, "a")], "k long, v string")
    v1, v2 = first.next_version(), second.next_version()
    assert v1 == v2 == 1
    first.commit(v1, "pass:1", {"t": first.stage(v1, "t", rows)})
    staged = second.stage(v2, "t", rows)  # its own attempt folder; nothing is overwritten
    with pytest.raises(FileExistsError):
        second.commit(v2, "pass:1-again", {"t": staged})
    assert [c["key"] for c in second.commits()] == ["pass:1"]
    assert second.read("t").collect() == rows.collect()


def test_racing_attempts_at_the_same_work_share_one_commit(spark, scratch_dir):
    root = os.path.join(scratch_dir, "wh")
    first, second = Warehouse(spark, root), Warehouse(spark, root)
    won = first.commit(1, "pass:1", {"t": f"{root}/t/first"})
    assert second.commit(1, "pass:1", {"t": f"{root}/t/second"}) == won
    assert second.commits() == [won]


def test_uncommitted_versions_are_invisible(spark, scratch_dir):
    wh = Warehouse(spark, os.path.join(scratch_dir, "wh"))
    wh.stage(1, "t", spark.createDataFrame([(1,)], "k long"))
    assert not wh.has("t") and wh.commits() == []


def test_history_compaction_keeps_every_row(spark, scratch_dir):
    wh = Warehouse(spark, os.path.join(scratch_dir, "wh"))
    for i in range(3):
        v = wh.next_version()
        wh.commit(v, f"batch:{i}", {"log": wh.stage(v, "log", spark.createDataFrame([(i,)], "k long"))})
    assert not wh.compact_history("log", every=4)
    assert wh.compact_history("log", every=3)
    assert len(wh.history_paths("log")) == 1
    v = wh.next_version()
    wh.commit(v, "batch:3", {"log": wh.stage(v, "log", spark.createDataFrame([(3,)], "k long"))})
    assert len(wh.history_paths("log")) == 2
    assert sorted(r.k for r in wh.history("log").collect()) == [0, 1, 2, 3]


def test_many_changed_rows_are_not_broadcast(spark, scratch_dir, no_broadcasts):
    wh = Warehouse(spark, os.path.join(scratch_dir, "wh"))
    for first, value in ((0, "old"), (50_000, "new")):
        v = wh.next_version()
        rows = spark.range(first, first + 150_000).selectExpr("id AS k", f"'{value}' AS v")
        wh.commit(v, f"pass:{v}", {"t": wh.stage_changes(v, "t", rows, ["k"], rows=150_000)})
    now = wh.read("t")
    assert "Broadcast" not in now._jdf.queryExecution().executedPlan().toString()
    assert {r.v: r.n for r in now.groupBy("v").agg(F.count("*").alias("n")).collect()} == {"old": 50_000, "new": 150_000}
    assert now.join(spark.range(49_990, 50_010).toDF("k"), "k", "left_semi").filter("v = 'new'").count() == 10
