"""The receiver applied to a small store; values are made up for the tests."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from docmirror.config import DEFAULT_SECRET
from docmirror.jobs import receiver, sync
from docmirror.operators.receiver import apply_log, created_documents, encode_receipts
from docmirror.plans.receiving import run_receiver
from docmirror.plans.warehouse import Warehouse
from docmirror.schemas import RAW_COMMANDS
from docmirror.sources import read_commands
from tests import builders

SECRET = "test-secret"  # made up for the test


def body(**members):
    return json.dumps({"secret": SECRET, **members})


def log(spark, rows):
    return read_commands(spark.createDataFrame(rows, RAW_COMMANDS), SECRET)


def test_mixed_log(spark, scratch_dir):
    store = spark.createDataFrame(
        [builders.doc("K1", body="old"), builders.doc("K2"), builders.doc("K3", trashed=True)],
        builders.DOC_STORE,
    )
    # A made-up mixed log, with a truncated body among the commands.
    rows = [
        ("a", 1, body(action="create")),
        ("b", 2, body(action="update", doc_id="K1")),
        ("c", 3, body(action="update", doc_id="K1", content="newest")),
        ("d", 2, body(action="update", doc_id="K1", content="older")),
        ("e", 4, body(action="update", doc_id="nope", content="x")),
        ("f", 4, body(action="delete", doc_id="")),
        ("g", 5, body(action="delete", doc_id="K2")),
        ("h", 5, body(action="update", doc_id="K3", content="still trashed")),
        ("i", 6, "{bad"),
        ("j", 6, body(action="move")),
        ("k", 7, body(action="create", username="vps1_ann", content="hello")),
    ]
    receipts, after = apply_log(log(spark, rows), store)
    got = {r.command_id: (r.action, r.ok, r.error) for r in receipts.collect()}
    assert got == {
        "a": ("create", True, None), "b": ("update", True, None), "c": ("update", True, None),
        "d": ("update", True, None), "e": ("update", False, None), "f": ("delete", False, None),
        "g": ("delete", True, None), "h": ("update", True, None),
        "i": (None, False, "Invalid JSON"), "j": (None, False, "Unknown action: move"),
        "k": ("create", True, None),
    }
    links = {r.command_id: (r.doc_id, r.doc_link) for r in receipts.filter("action = 'create'").collect()}
    assert links["a"][1] == f"https://docs.example.com/document/d/{links['a'][0]}/export?format=txt"
    docs = {r.doc_id: r for r in after.collect()}
    assert docs["K1"].body == "newest"
    assert docs["K2"].trashed and docs["K2"].body == "b"
    assert docs["K3"].trashed and docs["K3"].body == "still trashed"
    assert docs[links["a"][0]].title == "user" and docs[links["a"][0]].body == ""
    assert docs[links["k"][0]].title == "ann" and docs[links["k"][0]].body == "hello"
    assert len(docs) == 5
    replies = {r.command_id: json.loads(r.reply) for r in encode_receipts(receipts).collect()}
    assert replies["e"] == {"ok": False}
    assert replies["i"] == {"ok": False, "error": "Invalid JSON"}


def test_reapplying_a_log_changes_nothing(spark, scratch_dir):
    wh = builders.warehouse(spark, scratch_dir, [], [builders.doc("K1", body="old")])
    rows = [("a", 1, body(action="create", username="x_y")), ("b", 2, body(action="update", doc_id="K1", content="n"))]
    first = run_receiver(wh, log(spark, rows), "batch:0")
    store_once = sorted((r.doc_id, r.body) for r in wh.read("doc_store").collect())
    again = run_receiver(wh, log(spark, rows), "batch:1")
    assert again.count() == 0  # already answered, so neither applied nor answered again
    assert sorted((r.doc_id, r.body) for r in wh.read("doc_store").collect()) == store_once
    assert first.count() == 2 and len(store_once) == 2


def test_late_update_never_rolls_back(spark, scratch_dir):
    wh = builders.warehouse(spark, scratch_dir, [], [builders.doc("K1", body="old")])
    run_receiver(wh, log(spark, [("b", 9, body(action="update", doc_id="K1", content="new"))]), "batch:0")
    run_receiver(wh, log(spark, [("a", 3, body(action="update", doc_id="K1", content="late"))]), "batch:1")
    assert wh.read("doc_store").filter(F.col("doc_id") == "K1").first().body == "new"


def test_receipts_do_not_depend_on_batches(spark, scratch_dir):
    create = ("c", 10, body(action="create", username="x_y", content="first"))
    made = log(spark, [create]).transform(created_documents).first().doc_id
    rows = [create, ("early", 5, body(action="update", doc_id=made, content="e")), ("late", 11, body(action="delete", doc_id=made))]
    answers, stores = [], []
    for name, batches in (("whole", [rows]), ("split", [rows[:1], rows[1:]])):
        wh = builders.warehouse(spark, f"{scratch_dir}/{name}", [], [builders.doc("K1")])
        for at, batch in enumerate(batches):
            run_receiver(wh, log(spark, batch), f"batch:{at}")
        answers.append({r.command_id: r.ok for r in wh.history("receipts").collect()})
        stores.append(sorted((r.doc_id, r.body, r.trashed) for r in wh.read("doc_store").collect()))
    assert answers == [{"c": True, "early": False, "late": True}] * 2
    assert stores[0] == stores[1] and (made, "first", True) in stores[0]


def test_hot_document_with_many_updates(spark):
    store = spark.createDataFrame([builders.doc("HOT")], builders.DOC_STORE)
    rows = [(f"u{i:05d}", i % 50, body(action="update", doc_id="HOT", content=f"v{i}")) for i in range(3000)]
    receipts, after = apply_log(log(spark, rows), store)
    assert receipts.filter("ok").count() == 3000
    # greatest (seq, command_id): seq 49, then the greatest id with that seq
    assert after.first().body == "v2999"


def test_log_and_store_too_large_to_broadcast(spark, scratch_dir, no_broadcasts):
    # Made-up commands: half create a document, the others change stored ones or name none.
    rows = [(f"c{i:04d}", i, body(action="create", username=f"x_{i}")) for i in range(300)]
    rows += [(f"u{i:04d}", i, body(action="update", doc_id=f"K{i}", content=f"v{i}")) for i in range(200)]
    rows += [(f"d{i:04d}", i, body(action="delete", doc_id=f"K{i}")) for i in range(50, 100)]
    wh = builders.warehouse(spark, scratch_dir, [], [builders.doc(f"K{i}") for i in range(150)])
    receipts = run_receiver(wh, log(spark, rows), "batch:0")
    assert {(r.action, r.ok): r.n for r in receipts.groupBy("action", "ok").agg(F.count("*").alias("n")).collect()} == {
        ("create", True): 300, ("update", True): 150, ("update", False): 50, ("delete", True): 50,
    }
    after = {r.doc_id: r for r in wh.read("doc_store").collect()}
    assert len(after) == 450 and sum(r.trashed for r in after.values()) == 50
    assert all(after[f"K{i}"].body == f"v{i}" for i in range(150))


def test_next_store_written_whole_when_too_large_to_broadcast(spark, scratch_dir, no_broadcasts):
    wh = builders.warehouse(spark, scratch_dir, [], [builders.doc(f"K{i}") for i in range(60)])
    wh.max_delta_rows = 10
    # Made-up commands over a made-up store.
    rows = [(f"c{i}", 1, body(action="create", username=f"x_{i}")) for i in range(40)]
    rows += [(f"u{i}", 2, body(action="update", doc_id=f"K{i}", content="new")) for i in range(30)]
    run_receiver(wh, log(spark, rows), "batch:0")
    assert isinstance(wh.entry("doc_store"), str)  # a snapshot, not an overlay
    after = {r.doc_id: r.body for r in wh.read("doc_store").collect()}
    assert len(after) == 100 and [after[f"K{i}"] for i in range(60)] == ["new"] * 30 + ["b"] * 30


def test_replies_to_a_log_too_large_to_broadcast(spark, scratch_dir, no_broadcasts):
    builders.write(spark, scratch_dir, "doc_store", [builders.doc(f"K{i}") for i in range(20)])
    # Made-up commands: creates, and updates half of which name no document.
    rows = [(f"c{i}", 1, json.dumps({"secret": DEFAULT_SECRET, "action": "create"})) for i in range(40)]
    rows += [(f"u{i}", 2, json.dumps({"secret": DEFAULT_SECRET, "action": "update", "doc_id": f"K{i}"})) for i in range(40)]
    builders.write(spark, scratch_dir, "raw_commands", rows)
    replies = {r.command_id: json.loads(r.reply) for r in receiver.encode_receipts(spark, scratch_dir).collect()}
    assert [replies[f"u{i}"] for i in range(40)] == [{"ok": i < 20} for i in range(40)]
    assert all(replies[f"c{i}"]["ok"] and replies[f"c{i}"]["doc_id"] in replies[f"c{i}"]["doc_link"] for i in range(40))


def test_replies_while_another_job_applies_the_same_log(spark, scratch_dir, monkeypatch):
    builders.write(spark, scratch_dir, "doc_store", [builders.doc("K1")])
    # Made-up commands: a create, and an update of a stored document.
    rows = [("c", 1, {"action": "create"}), ("u", 2, {"action": "update", "doc_id": "K1"})]
    builders.write(spark, scratch_dir, "raw_commands", [(i, seq, json.dumps({"secret": DEFAULT_SECRET, **m})) for i, seq, m in rows])
    commit, other = Warehouse.commit, []

    def after_the_other_job(wh, *args):
        monkeypatch.setattr(Warehouse, "commit", commit)
        other.extend(sync.apply_command_log(spark, scratch_dir).collect())
        return wh.commit(*args)

    monkeypatch.setattr(Warehouse, "commit", after_the_other_job)
    replies = {r.command_id: json.loads(r.reply) for r in receiver.encode_receipts(spark, scratch_dir).collect()}
    assert {r.command_id: r.doc_id for r in other} == {i: reply.get("doc_id") for i, reply in replies.items()}
    assert replies["c"]["ok"] and replies["u"] == {"ok": True}
