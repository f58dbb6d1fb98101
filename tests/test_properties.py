"""Properties of the operators over generated and real inputs."""

from __future__ import annotations

import string

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from docmirror.functions import document_link, mirror_note, note_doc_id, note_hash
from docmirror.jobs import planning as plan_jobs
from docmirror.jobs import sync as sync_jobs

ID_CHARS = string.ascii_letters + string.digits + "_-"


@settings(max_examples=25, deadline=None)
@given(
    doc_id=st.text(ID_CHARS, min_size=1, max_size=44),
    digest=st.text("0123456789abcdef", min_size=12, max_size=12),
    username=st.text(min_size=0, max_size=20),
)
def test_rendered_note_reads_back(spark, doc_id, digest, username):
    df = spark.createDataFrame([(doc_id, digest, username)], "d string, h string, u string")
    note = mirror_note(document_link("d", "https://docs.example.com"), "h", "u")
    row = df.select(note_doc_id(note).alias("d"), note_hash(note).alias("h")).first()
    assert (row.d, row.h) == (doc_id, digest)


def test_action_counts_sum_to_accounts(spark, sf001):
    planned = plan_jobs.plan_sync(spark, sf001)
    accounts = spark.read.parquet(f"{sf001}/accounts.parquet").select("user_id").distinct().count()
    assert planned.count() == accounts
    assert planned.select("user_id").distinct().count() == accounts


def test_plan_does_not_depend_on_partitioning(spark, sf001):
    def rows():
        return sorted(tuple(r) for r in plan_jobs.plan_sync(spark, sf001).collect())

    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = rows()
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = rows()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many


def test_second_pass_only_retries_failed_updates(spark, odd):
    again = sync_jobs.second_pass_plan(spark, odd)
    expected = F.when(F.col("first_outcome").isin("created", "updated"), F.lit("unchanged")).when(
        F.col("first_outcome") == "update_failed", F.lit("update")
    ).otherwise(F.col("first_outcome"))
    assert again.filter(F.col("action") != expected).count() == 0
    assert again.filter(F.col("first_outcome") == "created").count() > 0


def test_reset_then_sync_creates_new_documents(spark, odd):
    outcomes = sync_jobs.reset_and_resync(spark, odd)
    store_ids = spark.read.parquet(f"{odd}/doc_store.parquet").select("doc_id")
    vps1 = outcomes.filter(F.col("origin") == "vps1")
    assert vps1.filter(~F.col("outcome").isin("created", "invalid", "skip_no_url", "skip_no_content")).count() == 0
    assert vps1.filter(F.col("outcome") == "created").join(store_ids, "doc_id").count() == 0


def test_encoded_commands_parse_back_to_the_change_set(spark, odd):
    import json

    from docmirror.config import DEFAULT_SECRET

    commands = {r.user_id: r for r in plan_jobs.build_commands(spark, odd).collect()}
    encoded = plan_jobs.encode_commands(spark, odd).collect()
    assert len(encoded) == len(commands) > 0
    for row in encoded:
        sent, cmd = json.loads(row.body), commands[row.user_id]
        if cmd.action == "create":
            expected = {"action": "create", "username": cmd.name, "content": cmd.content}
        else:
            expected = {"action": "update", "doc_id": cmd.doc_id, "content": cmd.content}
        assert sent == {**expected, "secret": DEFAULT_SECRET}


def test_encoded_receipts_omit_null_members(spark, odd):
    import json

    from docmirror.jobs import receiver, sync

    receipts = {r.command_id: r for r in sync.apply_command_log(spark, odd).collect()}
    for row in receiver.encode_receipts(spark, odd).collect():
        want = {k: receipts[row.command_id][k] for k in ("ok", "doc_id", "doc_link", "error")}
        assert json.loads(row.reply) == {k: v for k, v in want.items() if v is not None}
