"""Column functions on small hand-built rows, including odd ones."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from docmirror.functions import document_title, fingerprint, note_doc_id, note_hash, resolve_url


def one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "text,expected",
    [
        ("alpha", "2c1743a39130"),
        ("beta", "987bcab01b92"),
        ("alpha\n", "9f9f90dbe3e5"),
        (" ", "7215ee9c7d9d"),
        ("ğüş", "0c1b668140e2"),
        ("", "d41d8cd98f00"),
        (None, None),
    ],
)
def test_fingerprint(spark, text, expected):
    assert one(spark, fingerprint, text) == expected


@pytest.mark.parametrize(
    "note,doc_id,old_hash",
    [
        (None, "", ""),
        ("", "", ""),
        ("call back", "", ""),
        ("https://h/document/d/A_b-1/export?format=txt&h=0123abcdef45#ann", "A_b-1", "0123abcdef45"),
        ("/document/d/X", "X", ""),
        ("?h=abc", "", "abc"),
        ("/document/d/X?h=ABC", "X", ""),
        ("/document/d/X?h=abCd", "X", "ab"),
        ("/document/d/X?hash=ab", "X", ""),
        ("/document/d/A /document/d/B?h=1&h=2", "A", "1"),
    ],
)
def test_note_state(spark, note, doc_id, old_hash):
    assert one(spark, note_doc_id, note) == doc_id
    assert one(spark, note_hash, note) == old_hash


@pytest.mark.parametrize(
    "name,title",
    [
        ("vps1_ann", "ann"),
        ("vps1_a_b", "a_b"),
        ("solo", "solo"),
        ("eu_1_ann", "1_ann"),
        ("vps1_", ""),
        ("_x", "x"),
        ("vps1_Ç ş", "___"),
        ("vps1_a\U0001F600b", "a__b"),
        ("vps1_line\nbreak", "line_break"),
    ],
)
def test_titles(spark, name, title):
    assert one(spark, document_title, name) == title


@pytest.mark.parametrize(
    "url,resolved",
    [
        (None, None),
        ("", None),
        ("/s/1", "https://p/s/1"),
        ("//h/s", "https://p//h/s"),
        ("s/1", "s/1"),
        ("https://q/s", "https://q/s"),
    ],
)
def test_resolve_url(spark, url, resolved):
    df = spark.createDataFrame([(url, "https://p")], "u string, b string")
    assert df.select(resolve_url("u", "b").alias("r")).first()["r"] == resolved


def test_unknown_origin_leaves_relative_url_unresolved(spark):
    df = spark.createDataFrame([("/s/1", None), ("https://q/s", None)], "u string, b string")
    assert [r["r"] for r in df.select(resolve_url("u", "b").alias("r")).collect()] == [None, "https://q/s"]
