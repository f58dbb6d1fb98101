"""The sync against a remote receiver: writes are repeated until answered, and only until then."""

from __future__ import annotations

import datetime as dt
import json
import os

from docmirror.schemas import FETCHES, LISTINGS, SYNC_RECEIPTS
from docmirror.streaming.remote_acks import sync_with_remote_acks

NOTE = "https://docs.example.com/document/d/old/export?format=txt&h=0123456789ab#anna"


def at(cycle: int, minute: int = 0) -> dt.datetime:
    return dt.datetime(2026, 10, 1, cycle, minute)


def listing(cycle: int, *users: dict) -> tuple:
    return cycle, "vps1", cycle, at(cycle), 200, json.dumps({"users": list(users)})


def reply(number: int, cycle: int, username: str, received: dt.datetime, ok: bool = True, doc_id: str | None = None) -> tuple:
    return number, cycle, "vps1", username, ok, doc_id, None, None, received


def write(spark, rows, schema, folder: str, table: str) -> None:
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(os.path.join(folder, f"{table}.parquet"))


def plans(result) -> dict[str, list[tuple]]:
    found: dict[str, list[tuple]] = {}
    for row in result.orderBy("cycle_id").collect():
        found.setdefault(row.username, []).append((row.cycle_id, row.action, row.doc_id, row.attempt, row.first_cycle))
    return found


def test_writes_are_repeated_until_their_reply_arrives(spark, scratch_dir):
    users = [{"username": name, "subscription_url": f"/sub/{name}", "note": NOTE if name == "anna" else None} for name in ("anna", "ben", "cleo")]
    users.append({"username": "dora", "subscription_url": None})
    fetches = [
        (10 * cycle + turn, "vps1", cycle, f"https://panel/sub/{name}", at(cycle), 200, "new" if (name, cycle) == ("ben", 5) else "content")
        for cycle in range(1, 6) for turn, name in enumerate(("anna", "ben", "cleo"))
    ]
    origins = spark.createDataFrame([("vps1", "https://panel")], "origin string, base_url string")
    content = spark.createDataFrame(fetches, FETCHES)
    output = os.path.join(scratch_dir, "output")

    write(spark, [listing(cycle, *users) for cycle in (1, 2, 3)], LISTINGS, scratch_dir, "listings")
    write(spark, [
        reply(1, 1, "anna", at(2, 30)),  # after the second poll: one repeat
        reply(2, 1, "ben", at(1, 5), doc_id="made"), reply(2, 1, "ben", at(1, 5), doc_id="made"),
        reply(3, 1, "cleo", at(1, 5), doc_id=""), reply(4, 2, "cleo", at(2, 5), ok=False),
        reply(5, 3, "cleo", at(4, 30), doc_id="late"), reply(6, 1, "nobody", at(1, 5), doc_id="none"),
    ], SYNC_RECEIPTS, scratch_dir, "sync_receipts")
    first = plans(sync_with_remote_acks(spark, scratch_dir, output, origins, content))
    assert first == {
        "anna": [(1, "update", "old", 1, 1), (2, "update", "old", 2, 1), (3, "unchanged", "old", 0, None)],
        "ben": [(1, "create", "", 1, 1), (2, "unchanged", "made", 0, None), (3, "unchanged", "made", 0, None)],
        "cleo": [(1, "create", "", 1, 1), (2, "create", "", 2, 1), (3, "create", "", 3, 1)],
        "dora": [(cycle, "skip_no_url", "", 0, None) for cycle in (1, 2, 3)],
    }

    write(spark, [listing(cycle, *users) for cycle in (4, 5)], LISTINGS, scratch_dir, "listings")
    later = plans(sync_with_remote_acks(spark, scratch_dir, output, origins, content))
    assert later["anna"][3:] == [(4, "unchanged", "old", 0, None), (5, "unchanged", "old", 0, None)]
    assert later["ben"][3:] == [(4, "unchanged", "made", 0, None), (5, "update", "made", 1, 5)]
    assert later["cleo"][3:] == [(4, "create", "", 4, 1), (5, "unchanged", "late", 0, None)]


def test_every_listed_account_is_planned_once_a_cycle(spark, odd, scratch_dir):
    from docmirror.sources import read_accounts, read_table

    result = sync_with_remote_acks(spark, odd, scratch_dir, read_table(spark, odd, "origins"), read_table(spark, odd, "fetches"))
    listed = read_accounts(read_table(spark, odd, "listings")).where("username is not null").select("cycle_id", "origin", "username").distinct()
    assert result.count() == listed.count() == result.join(listed, ["cycle_id", "origin", "username"]).count()
    assert result.where("attempt > 1").count() > 0
