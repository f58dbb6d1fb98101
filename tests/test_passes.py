"""Sync passes over hand-built tables; values are made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from docmirror.functions import note_doc_id, note_hash
from docmirror.plans.passes import run_account_pass, run_reset
from tests import builders

URL = "https://p1/sub/1"


def outcome(wh, spark, cycle, body, status=200):
    fetches = builders.fetches(spark, [builders.fetch(cycle, URL, body, status=status, cycle=cycle)])
    rows = run_account_pass(wh, builders.origins(spark), fetches, cycle).collect()
    assert len(rows) == 1
    note = wh.read("accounts").first().note
    state = spark.createDataFrame([(note,)], "n string").select(
        note_doc_id("n").alias("d"), note_hash("n").alias("h")
    ).first()
    return rows[0].outcome, rows[0].doc_id, state.d, state.h


def test_one_account_across_cycles(spark, scratch_dir):
    wh = builders.warehouse(
        spark, scratch_dir, [builders.account(1, "vps1", "ann", "/sub/1", None)], []
    )
    created, first_id, d, h = outcome(wh, spark, 1, "alpha")
    assert (created, d, h) == ("created", first_id, "2c1743a39130")
    assert outcome(wh, spark, 2, "alpha")[0] == "unchanged"
    assert outcome(wh, spark, 3, "denied", status=403)[::3] == ("skip_no_content", "2c1743a39130")
    assert outcome(wh, spark, 4, "beta")[::3] == ("updated", "987bcab01b92")
    assert outcome(wh, spark, 5, "alpha")[::3] == ("updated", "2c1743a39130")
    run_reset(wh, "vps1")
    again, new_id, _, h = outcome(wh, spark, 6, "alpha")
    assert (again, h) == ("created", "2c1743a39130") and new_id != first_id
    ids = {r.doc_id for r in wh.read("doc_store").collect()}
    assert {first_id, new_id} <= ids  # the old document stays


def test_rerunning_a_committed_cycle_creates_nothing(spark, scratch_dir):
    wh = builders.warehouse(
        spark, scratch_dir, [builders.account(1, "vps1", "ann", "/sub/1", "")], []
    )
    fetches = builders.fetches(spark, [builders.fetch(1, URL, "alpha")])
    first = run_account_pass(wh, builders.origins(spark), fetches, 1).first()
    again = run_account_pass(wh, builders.origins(spark), fetches, 1).first()
    assert first.doc_id == again.doc_id
    assert wh.read("doc_store").count() == 1


def test_dangling_id_is_never_recreated(spark, scratch_dir):
    note = "https://docs.example.com/document/d/GONE/export?format=txt&h=000000000000#ann"
    wh = builders.warehouse(
        spark, scratch_dir, [builders.account(1, "vps1", "ann", "/sub/1", note)], [builders.doc("OTHER")]
    )
    fetches = builders.fetches(spark, [builders.fetch(1, URL, "alpha")])
    row = run_account_pass(wh, builders.origins(spark), fetches, 1).first()
    assert (row.outcome, row.doc_id) == ("update_failed", "GONE")
    assert wh.read("accounts").first().note == note
    assert wh.read("doc_store").count() == 1


def test_same_username_under_two_origins_is_two_accounts(spark, scratch_dir):
    wh = builders.warehouse(
        spark,
        scratch_dir,
        [builders.account(1, "vps1", "ann", "/sub/1", None), builders.account(2, "eu_1", "ann", "/sub/1", None)],
        [],
    )
    fetches = builders.fetches(
        spark, [builders.fetch(1, URL, "alpha"), builders.fetch(2, "https://p2//sub/1", "beta")]
    )
    rows = run_account_pass(wh, builders.origins(spark), fetches, 1).collect()
    assert sorted(r.outcome for r in rows) == ["created", "created"]
    assert len({r.doc_id for r in rows}) == 2
    titles = sorted(r.title for r in wh.read("doc_store").collect())
    assert titles == ["1_ann", "ann"]  # eu_1 leaks "1_" into the title


def test_one_origin_leaves_others_untouched(spark, scratch_dir):
    wh = builders.warehouse(
        spark,
        scratch_dir,
        [builders.account(1, "vps1", "ann", "/sub/1", None), builders.account(2, "eu_1", "bob", "/x", "keep")],
        [],
    )
    fetches = builders.fetches(spark, [builders.fetch(1, URL, "alpha"), builders.fetch(2, "https://p2//x", "b")])
    rows = run_account_pass(wh, builders.origins(spark), fetches, 1, origin="vps1").collect()
    assert [r.user_id for r in rows] == [1]
    notes = {r.user_id: r.note for r in wh.read("accounts").collect()}
    assert notes[2] == "keep" and notes[1].endswith("#ann")
    assert wh.read("accounts").filter(F.col("user_id") == 2).first().status == "active"


def test_versions_are_overlays_until_compacted(spark, scratch_dir):
    wh = builders.warehouse(
        spark, scratch_dir, [builders.account(1, "vps1", "ann", "/sub/1", None)],
        [builders.doc("K1"), builders.doc("K2")],
    )
    wh.max_deltas = 2
    bodies = ["a", "b", "c", "d"]
    for cycle, body in enumerate(bodies, start=1):
        fetches = builders.fetches(spark, [builders.fetch(cycle, URL, body, cycle=cycle)])
        run_account_pass(wh, builders.origins(spark), fetches, cycle)
        entry = wh.entry("doc_store")
        if cycle <= 2:
            assert isinstance(entry, dict) and len(entry["deltas"]) == cycle
        if cycle == 3:
            assert isinstance(entry, str)  # compacted into a new snapshot
    store = {r.doc_id: r.body for r in wh.read("doc_store").collect()}
    assert len(store) == 3 and store["K1"] == "b" and store["K2"] == "b"
    assert sorted(store.values()).count("d") == 1


def test_a_pass_that_dies_before_its_commit_leaves_nothing(spark, scratch_dir):
    import pytest

    from docmirror.plans.warehouse import Warehouse

    wh = builders.warehouse(
        spark, scratch_dir, [builders.account(1, "vps1", "ann", "/sub/1", None)], [builders.doc("K1")]
    )
    fetches = builders.fetches(spark, [builders.fetch(1, URL, "alpha")])
    real_commit = Warehouse.commit

    def crash(self, *args, **kwargs):
        raise RuntimeError("driver lost before the marker was written")

    Warehouse.commit = crash
    try:
        with pytest.raises(RuntimeError):
            run_account_pass(wh, builders.origins(spark), fetches, 1)
    finally:
        Warehouse.commit = real_commit
    assert wh.commits() == []
    assert [r.doc_id for r in wh.read("doc_store").collect()] == ["K1"]
    assert wh.read("accounts").first().note is None
    retry = Warehouse(spark, wh.root, base=wh.base, schemas=wh.schemas)  # a new attempt
    row = run_account_pass(retry, builders.origins(spark), fetches, 1).first()
    assert row.outcome == "created"
    assert sorted(r.doc_id for r in retry.read("doc_store").collect()) == sorted(["K1", row.doc_id])
