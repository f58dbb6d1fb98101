"""Streams over files that arrive in parts, with restarts in between."""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import os
import re

from pyspark.sql import Window
from pyspark.sql import functions as F

from docmirror.operators.acks import match_receipts, render_notes, write_back_notes
from docmirror.operators.content import latest_content
from docmirror.operators.receiver import apply_log
from docmirror.plans.warehouse import Warehouse
from docmirror.schemas import DOC_STORE, FETCHES, LISTINGS, ORIGINS
from docmirror.sources import distinct_rows, read_accounts, read_commands, read_table
from docmirror.streaming import ingest, latest, receiver, sync, write_back


def arrive(df, landing, parts, order):
    """Append ``df`` to ``landing`` as ``parts`` files, one after another."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order)))
    for part in range(1, parts + 1):
        ranked.filter(F.col("_part") == part).drop("_part").coalesce(1).write.mode("append").parquet(landing)


def rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_receiver_stream_equals_batch_and_survives_restart(spark, odd, scratch_dir):
    raw = read_table(spark, odd, "raw_commands")
    landing = os.path.join(scratch_dir, "landing")
    wh = Warehouse(spark, os.path.join(scratch_dir, "wh"), base={"doc_store": f"{odd}/doc_store.parquet"})
    first, rest = raw.filter(F.col("seq") % 2 == 0), raw.filter(F.col("seq") % 2 == 1)
    arrive(first, landing, 2, "command_id")
    receiver.receive_commands(spark, landing, wh, max_files_per_trigger=1)
    arrive(rest, landing, 2, "command_id")
    arrive(raw.limit(40), landing, 1, "command_id")  # a redelivery of rows already answered
    got = receiver.receive_commands(spark, landing, wh, max_files_per_trigger=1)
    want, store = apply_log(read_commands(raw), read_table(spark, odd, "doc_store"))
    cols = ["command_id", "seq", "action", "ok", "doc_id", "doc_link", "error"]
    assert rows(got, cols) == rows(want, cols)
    store_cols = ["doc_id", "title", "body", "link_readable", "trashed", "created_seq"]
    assert rows(wh.read("doc_store"), store_cols) == rows(store, store_cols)


def test_latest_content_stream_with_late_rows(spark, odd, scratch_dir):
    fetches = read_table(spark, odd, "fetches")
    landing = os.path.join(scratch_dir, "landing")
    wh = Warehouse(spark, os.path.join(scratch_dir, "wh"))
    arrive(fetches, landing, 3, F.col("fetched_at").desc())  # newest first, so older rows arrive late
    got = latest.track_latest_content(spark, landing, wh, max_files_per_trigger=1)
    cols = ["url", "fetch_id", "fetched_at", "status", "usable", "content_hash"]
    assert rows(got, cols) == rows(latest_content(fetches), cols)


def test_ingest_stream_flattens_each_response_once(spark, odd, scratch_dir):
    listings = read_table(spark, odd, "listings")
    landing = os.path.join(scratch_dir, "landing")
    wh = Warehouse(spark, os.path.join(scratch_dir, "wh"))
    arrive(listings, landing, 2, F.col("listing_id").desc())
    ingest.ingest_listings(spark, landing, wh, max_files_per_trigger=1)
    got = ingest.ingest_listings(spark, landing, wh, max_files_per_trigger=1)  # restart, nothing new
    cols = ["listing_id", "pos", "origin", "cycle_id", "username", "subscription_url", "note", "user_status"]
    assert rows(got, cols) == rows(read_accounts(listings), cols)
    assert wh.history("quarantine").count() > 0


def test_write_back_stream_ignores_order_and_repeats(spark, odd, scratch_dir):
    receipts = read_table(spark, odd, "receipts")
    sent = read_table(spark, odd, "sent_commands")
    accounts = read_table(spark, odd, "accounts")
    landing = os.path.join(scratch_dir, "landing")
    wh = Warehouse(spark, os.path.join(scratch_dir, "wh"))
    arrive(receipts, landing, 3, F.col("received_at").desc())
    arrive(receipts.limit(30), landing, 1, "command_id")
    got = write_back.write_back_receipts(spark, landing, wh, accounts, sent, max_files_per_trigger=1)
    want = write_back_notes(distinct_rows(accounts, "accounts"), render_notes(match_receipts(sent, receipts)))
    cols = ["user_id", "origin", "username", "note", "old_note", "changed"]
    assert rows(got, cols) == rows(want, cols)


# -- continuous sync against a brute-force simulation ---------------------------------

T0 = dt.datetime(2026, 10, 1)


def listing(listing_id, cycle, users):
    return (listing_id, "vps1", cycle, T0 + dt.timedelta(hours=4 * cycle), 200, json.dumps({"users": users}))


def simulate(cycles, fetched, store_ids, base):
    """Per cycle and account, the outcome a one-account-at-a-time loop gives."""
    state, out = {}, {}
    for cycle in sorted(cycles):
        for user in cycles[cycle]:
            name = user["username"]
            if name not in state:
                note = user.get("note") or ""
                d = re.search(r"/document/d/([a-zA-Z0-9_-]+)", note)
                h = re.search(r"[?&]h=([a-f0-9]+)", note)
                state[name] = [d.group(1) if d else "", h.group(1) if h else "", False]
            doc_id, old, made = state[name]
            url = user.get("subscription_url")
            content = fetched.get((cycle, base + url if url and url.startswith("/") else url))
            if not user.get("subscription_url"):
                outcome = "skip_no_url"
            elif not content:
                outcome = "skip_no_content"
            else:
                new = hashlib.md5(content.encode()).hexdigest()[:12]
                if doc_id == "":
                    outcome, state[name] = "created", [f"new-{name}", new, True]
                elif new != old:
                    if made or doc_id in store_ids:
                        outcome, state[name] = "updated", [doc_id, new, made]
                    else:
                        outcome = "update_failed"
                else:
                    outcome = "unchanged"
            out[(cycle, name)] = (outcome, state[name][1])
    return out


def test_sync_stream_equals_simulation_across_restarts(spark, scratch_dir):
    base = "https://p1"
    note_ok = "https://docs.example.com/document/d/K1/export?format=txt&h=2c1743a39130#b"
    note_gone = "https://docs.example.com/document/d/GONE/export?format=txt&h=000000000000#c"
    cycles = {
        1: [{"username": "a", "subscription_url": "/s/a"}, {"username": "b", "subscription_url": "/s/b", "note": note_ok},
            {"username": "c", "subscription_url": "/s/c", "note": note_gone}, {"username": "d"}],
        2: [{"username": "a", "subscription_url": "/s/a"}, {"username": "b", "subscription_url": "/s/b", "note": "typed by hand"},
            {"username": "c", "subscription_url": "/s/c"}],
        3: [{"username": "a", "subscription_url": "/s/a"}, {"username": "b", "subscription_url": "/s/b"},
            {"username": "d", "subscription_url": "/s/d"}],
        4: [{"username": "a", "subscription_url": "/s/a"}],
    }
    contents = {
        (1, "/s/a"): "alpha", (1, "/s/b"): "alpha", (1, "/s/c"): "x",
        (2, "/s/a"): "alpha", (2, "/s/b"): "beta", (2, "/s/c"): "x",
        (3, "/s/a"): "beta", (3, "/s/b"): None, (3, "/s/d"): "delta",
        (4, "/s/a"): "alpha",
    }
    fetch_rows = [
        (i, "vps1", cyc, base + url, T0 + dt.timedelta(hours=4 * cyc, minutes=5), 200 if body else 404, body or "")
        for i, ((cyc, url), body) in enumerate(sorted(contents.items(), key=str))
    ]
    origins = spark.createDataFrame([("vps1", base)], ORIGINS)
    fetches = spark.createDataFrame(fetch_rows, FETCHES)
    store_path = os.path.join(scratch_dir, "doc_store.parquet")
    spark.createDataFrame([("K1", "b", "alpha", True, False, 0, T0)], DOC_STORE).write.parquet(store_path)
    wh = Warehouse(spark, os.path.join(scratch_dir, "wh"), base={"doc_store": store_path})
    landing = os.path.join(scratch_dir, "landing")
    listing_rows = [listing(10 * c, c, users) for c, users in cycles.items()]
    for c in (1, 2):
        spark.createDataFrame([listing_rows[c - 1]], LISTINGS).coalesce(1).write.mode("append").parquet(landing)
    sync.sync_stream(spark, landing, wh, origins, lambda: fetches, max_files_per_trigger=1)
    for c in (3, 4):  # the stream stopped; two more cycles arrive before it restarts
        spark.createDataFrame([listing_rows[c - 1]], LISTINGS).coalesce(1).write.mode("append").parquet(landing)
    got = sync.sync_stream(spark, landing, wh, origins, lambda: fetches, max_files_per_trigger=1)
    result = {(r.cycle_id, r.username): (r.outcome, r.hash_after) for r in got.collect()}
    assert result == simulate(cycles, {(c, base + u): b for (c, u), b in contents.items()}, {"K1"}, base)
    created = [r for r in got.collect() if r.outcome == "created"]
    assert wh.read("doc_store").count() == 1 + len(created)


def test_streams_before_anything_arrived(spark, odd, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    got = ingest.ingest_listings(spark, landing, Warehouse(spark, os.path.join(scratch_dir, "a")))
    assert got.count() == 0 and "user_status" in got.columns
    accounts = read_table(spark, odd, "accounts")
    written = write_back.write_back_receipts(
        spark, landing, Warehouse(spark, os.path.join(scratch_dir, "b")), accounts,
        read_table(spark, odd, "sent_commands"),
    )
    assert written.filter("changed").count() == 0
    assert written.count() == distinct_rows(accounts, "accounts").count()


def test_sync_stream_with_a_processing_time_trigger(spark, odd, scratch_dir):
    import time

    listings = read_table(spark, odd, "listings")
    landing = os.path.join(scratch_dir, "landing")
    for cycle in (1, 2, 3):
        listings.filter(F.col("cycle_id") == cycle).coalesce(1).write.mode("append").parquet(landing)
    wh = Warehouse(spark, os.path.join(scratch_dir, "wh"), base={"doc_store": f"{odd}/doc_store.parquet"})
    query = sync.sync_stream(
        spark, landing, wh, read_table(spark, odd, "origins"), lambda: read_table(spark, odd, "fetches"),
        available_now=False, interval="1 second",
    )
    try:
        deadline = time.time() + 180
        while time.time() < deadline and len(sync.committed_cycles(wh)) < 2:
            time.sleep(1)
    finally:
        query.stop()
    # cycle 3 stays open until a later cycle arrives
    assert sync.committed_cycles(wh) == [1, 2]


def _panel(spark, folder):
    """An empty store, and functions that let made-up listings and fetched content arrive."""
    store = os.path.join(folder, "doc_store.parquet")
    spark.createDataFrame([], DOC_STORE).write.parquet(store)
    wh = Warehouse(spark, os.path.join(folder, "wh"), base={"doc_store": store})

    def lists(listing_id, cycle, *names):
        users = [{"username": name, "subscription_url": f"https://p1/{name}"} for name in names]
        row = spark.createDataFrame([listing(listing_id, cycle, users)], LISTINGS)
        row.coalesce(1).write.mode("append").parquet(os.path.join(folder, "landing"))

    def fetched(fetch_id, cycle, name, body):
        row = (fetch_id, "vps1", cycle, f"https://p1/{name}", T0 + dt.timedelta(hours=4 * cycle), 200, body)
        spark.createDataFrame([row], FETCHES).write.mode("append").parquet(os.path.join(folder, "fetches.parquet"))

    return wh, lists, fetched


def test_late_responses_reach_accounts_without_an_outcome(spark, scratch_dir):
    wh, lists, fetched = _panel(spark, scratch_dir)
    origins = spark.createDataFrame([("vps1", "https://p1")], ORIGINS)

    def run():
        return sync.sync_stream(
            spark, os.path.join(scratch_dir, "landing"), wh, origins, lambda: read_table(spark, scratch_dir, "fetches")
        )

    fetched(1, 1, "a", "alpha")
    fetched(2, 1, "b", "beta")
    lists(10, 1, "a")
    run()
    lists(11, 1, "a", "b")  # cycle 1 is closed: b is new to it, a is not
    lists(10, 1, "a")  # redelivered
    for _ in range(2):  # a run without news changes nothing
        got = run()
        assert rows(got, ["cycle_id", "username", "outcome"]) == [(1, "a", "created"), (1, "b", "created")]
        assert rows(sync.missed_entries(wh), ["listing_id", "username"]) == [(11, "a")]
        assert rows(sync.report_history(wh), ["cycle_id", "origin", "accounts", "created"]) == [(1, "vps1", 2, 2)]
        assert rows(wh.read("doc_store"), ["body"]) == [("alpha",), ("beta",)]


def test_a_running_sync_sees_content_that_arrives_later(spark, scratch_dir):
    import time

    wh, lists, fetched = _panel(spark, scratch_dir)
    fetched(1, 1, "a", "alpha")
    lists(10, 1, "a")
    query = sync.sync_stream(
        spark, os.path.join(scratch_dir, "landing"), wh, spark.createDataFrame([("vps1", "https://p1")], ORIGINS),
        lambda: read_table(spark, scratch_dir, "fetches"), available_now=False, interval="1 second",
    )
    try:
        fetched(2, 2, "a", "changed")
        lists(20, 2, "a")
        lists(30, 3, "a")
        deadline = time.time() + 120
        while time.time() < deadline and len(sync.committed_cycles(wh)) < 2:
            time.sleep(1)
    finally:
        query.stop()
    assert rows(sync.outcome_history(wh), ["cycle_id", "outcome"]) == [(1, "created"), (2, "updated")]
    assert rows(wh.read("doc_store"), ["body"]) == [("changed",)]
