"""Listing and command decoding on small hand-built rows."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from docmirror.schemas import LISTINGS, RAW_COMMANDS
from docmirror.sources import read_accounts, read_commands, unreadable_listings
from docmirror.sources.commands import decode_commands

SECRET = "test-secret"  # made up for the test


def listings(spark, rows):
    full = [(i, "p1", 1, None, status, body) for i, (status, body) in enumerate(rows)]
    return spark.createDataFrame(full, LISTINGS)


def test_listing_entries_and_skips(spark):
    # Bodies below, broken ones included, are made up for the test.
    df = listings(
        spark,
        [
            (200, '{"users":[{"username":"a"},{"note":"n"}]}'),
            (200, "{}"),
            (200, '{"users":null}'),
            (200, "{bad"),
            (502, "<html>bad gateway</html>"),
            (None, None),
            (200, '{"users":["x", null, {"username":"b","note":null,"status":"active"}]}'),
            (200, '{"users":[]}'),
            (200, "[]"),
        ],
    )
    got = sorted(
        (r.listing_id, r.pos, r.username, r.note, r.user_status) for r in read_accounts(df).collect()
    )
    assert got == [(0, 0, "a", None, None), (0, 1, None, "n", None), (6, 2, "b", None, "active")]
    reasons = {r.listing_id: r.reason for r in unreadable_listings(df).collect()}
    assert reasons == {
        1: "no_users", 2: "no_users", 3: "not_json", 4: "http_error", 5: "no_response", 8: "no_users"
    }


def commands(spark, bodies):
    return spark.createDataFrame([(f"c{i}", i, b) for i, b in enumerate(bodies)], RAW_COMMANDS)


def test_command_validation(spark):
    s = SECRET
    # Command bodies, truncated and malformed ones included, are made up for the test.
    bodies = [
        None,
        "",
        "{bad",
        "null",
        "[]",
        "5",
        f'{{"secret":"wrong","action":"create"}}',
        '{"action":"create"}',
        f'{{"secret":"{s}","action":"move"}}',
        f'{{"secret":"{s}"}}',
        f'{{"secret":"{s}","action":null}}',
        f'{{"secret":"{s}","action":"Create"}}',
        f'{{"secret":"{s}","action":"create"}}',
        f'{{"secret":"{s}","action":"create","username":"","content":""}}',
        f'{{"secret":"{s}","action":"update","doc_id":"D1"}}',
        f'{{"secret":"{s}","action":"delete","doc_id":5}}',
        f'{{"secret":"{s}","action":"create","username":"vps1_\\u00e7","content":"x\\ny"}}',
    ]
    out = {r.command_id: r for r in read_commands(commands(spark, bodies), s).collect()}
    errors = [out[f"c{i}"].error for i in range(len(bodies))]
    assert errors == [
        "No body", "No body", "Invalid JSON", "Invalid JSON", "Unauthorized", "Unauthorized",
        "Unauthorized", "Unauthorized", "Unknown action: move", "Unknown action: undefined",
        "Unknown action: null", "Unknown action: Create", None, None, None, None, None,
    ]
    assert (out["c12"].username, out["c12"].content, out["c12"].doc_id) == ("user", "", None)
    assert (out["c13"].username, out["c13"].content) == ("user", "")
    assert (out["c14"].action, out["c14"].doc_id, out["c14"].content) == ("update", "D1", "")
    assert out["c15"].doc_id is None
    assert (out["c16"].username, out["c16"].content) == ("vps1_ç", "x\ny")
    assert all(out[f"c{i}"].action is None for i in range(12))
    assert "secret" not in read_commands(commands(spark, bodies), s).columns


def test_redelivered_commands_count_once(spark):
    body = f'{{"secret":"{SECRET}","action":"delete","doc_id":"D1"}}'
    df = spark.createDataFrame([("c1", 1, body), ("c1", 1, body)], RAW_COMMANDS)
    assert read_commands(df, SECRET).count() == 1


def test_bodies_of_any_size_and_repeated_members(spark, scratch_dir):
    # Bodies are made up for the test.
    entry = '{"username":"a","username":"b"}'
    rows = spark.createDataFrame([(i,) for i in range(3)], "n int")
    long_entry = F.concat(F.lit('{"username":"b","note":"'), F.repeat(F.lit("x"), F.col("n") + 1_000_000), F.lit('"},'))
    long_listing = F.concat(F.lit('{"users":['), F.repeat(long_entry, F.col("n") + 135), F.lit(entry + "]}"))
    body = F.when(F.col("n") == 0, long_listing).when(F.col("n") == 1, '{"users":[]} garbage').otherwise('{"users":[' + entry + "]}")
    df = rows.select(
        F.col("n").cast("string").alias("listing_id"), F.lit("p1").alias("origin"), F.lit(1).alias("cycle_id"),
        F.lit(200).alias("status"), body.alias("body"),
    )
    df.write.parquet(f"{scratch_dir}/listings")
    df = spark.read.parquet(f"{scratch_dir}/listings")
    counts = {tuple(r) for r in read_accounts(df).groupBy("listing_id", "username").count().collect()}
    assert counts == {("0", "b", 136), ("2", "b", 1)}
    assert [tuple(r)[0::4] for r in unreadable_listings(df).collect()] == [("1", "not_json")]


def test_long_contents_and_text_after_a_command(spark):
    # Commands are made up for the test.
    start = f'{{"secret":"{SECRET}","action":"move","action":"create","content":"'
    df = spark.range(2).select(
        F.col("id").cast("string").alias("command_id"), F.col("id").alias("seq"),
        F.concat(F.lit(start), F.repeat(F.lit("x"), (F.col("id") * 0 + 21_000_000).cast("int")), F.when(F.col("id") == 0, '"}').otherwise('"} {}')).alias("body"),
    )
    got = {r.command_id: (r.action, r.n, r.error) for r in read_commands(df, SECRET).select("command_id", "action", F.length("content").alias("n"), "error").collect()}
    assert got == {"0": ("create", 21_000_000, None), "1": (None, None, "Invalid JSON")}


def test_text_after_a_value_and_quoted_objects_are_refused(spark):
    entry = {"username": "anna"}
    good = json.dumps({"users": [entry]})
    bodies = [
        good, good + "] junk", good + "}", good + ", 5", json.dumps({"users": [json.dumps(entry), entry, 5, None]}),
        "  " + good + "\n", good + " {", '"text"', "null", json.dumps({"users": None}),
    ]
    listings = spark.createDataFrame([(i, "vps1", 1, 200, body) for i, body in enumerate(bodies)], "listing_id long, origin string, cycle_id long, status int, body string")
    assert sorted((r.listing_id, r.pos) for r in read_accounts(listings).collect()) == [(0, 0), (4, 1), (5, 0)]
    reasons = {r.listing_id: r.reason for r in unreadable_listings(listings).collect()}
    assert reasons == {1: "not_json", 2: "not_json", 3: "not_json", 6: "not_json", 7: "no_users", 8: "no_users", 9: "no_users"}


def test_commands_keep_large_contents_and_tell_strings_from_other_values(spark):
    """Commands with a made-up secret."""
    start = {"secret": "s", "action": "create"}
    bodies = [
        json.dumps(start | {"content": "5", "username": "true", "doc_id": "[1]"}), json.dumps(start | {"content": 5, "username": True, "doc_id": [1]}),
        json.dumps(start)[:-1] + ', "content": "', json.dumps(start) + "] junk", json.dumps({"secret": "s", "action": None}), json.dumps({"secret": "s"}),
        json.dumps({"secret": 5, "action": "create"}), json.dumps(start | {"action": {"a": 1}}), "null", "[]",
    ]
    raw = spark.createDataFrame([(str(i), i, body) for i, body in enumerate(bodies)], "command_id string, seq long, body string")
    large = F.concat("body", F.repeat(F.lit("x"), F.lit(140_000_000)), F.lit('"}'))
    rows = decode_commands(raw.withColumn("body", F.when(F.col("seq") == 2, large).otherwise(F.col("body"))), "s")
    found = {r.seq: tuple(r)[1:] for r in rows.select("seq", "username", "doc_id", F.length("content"), "error").collect()}
    assert found == {
        0: ("true", "[1]", 1, None), 1: ("user", None, 0, None), 2: ("user", None, 140_000_000, None),
        3: (None, None, None, "Invalid JSON"), 4: (None, None, None, "Unknown action: null"), 5: (None, None, None, "Unknown action: undefined"),
        6: (None, None, None, "Unauthorized"), 7: (None, None, None, 'Unknown action: {"a":1}'),
        8: (None, None, None, "Invalid JSON"), 9: (None, None, None, "Unauthorized"),
    }
