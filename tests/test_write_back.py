"""Write-back of acknowledged notes, with expected rows written by hand."""

from __future__ import annotations

from docmirror.operators.acks import write_back_notes


def test_a_matching_key_changes_the_note_even_to_null(spark):
    accounts = spark.createDataFrame(
        [(1, "a", "ann", "old"), (2, "a", "bob", "old"), (3, "a", "Ann", "old"), (4, "b", None, None)],
        "user_id long, origin string, username string, note string",
    )
    notes = spark.createDataFrame([("a", "ann", None), ("a", "bob", "new"), ("c", "eve", "new")], "origin string, username string, note string")
    rows = write_back_notes(accounts, notes).select("user_id", "note", "old_note", "changed").collect()
    assert sorted(map(tuple, rows)) == [(1, None, "old", True), (2, "new", "old", True), (3, "old", "old", False), (4, None, None, False)]
