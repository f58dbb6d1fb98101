"""Periodic runs against a plain comparison of words one period apart."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from docmirror.llm.periodic_runs import collapse_periodic_runs
from tests.llm.conftest import frame, words


def plain_runs(tokens, exponent, least):
    found = []
    for period in range(1, len(tokens) // exponent + 1):
        start = 0
        while start + period < len(tokens):
            end = start
            while end + period < len(tokens) and tokens[end] == tokens[end + period]:
                end += 1
            length = end + period - start
            smaller = any(all(tokens[i] == tokens[i + p] for i in range(start, start + length - p)) for p in range(1, period))
            if end > start and length >= max(least, exponent * period) and not smaller:
                found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def expected(text, exponent, least):
    tokens = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = plain_runs(tokens, exponent, least)
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return len(tokens), runs, " ".join(token for i, token in enumerate(tokens) if i not in gone)


@pytest.mark.parametrize(("exponent", "least"), [(4, 6), (2, 2), (3, 9)])
def test_runs_match_a_plain_comparison(spark, odd_texts, exponent, least):
    pick = random.Random(exponent)
    texts = {key: text for key, text in odd_texts.items() if len(text or "") < 10_000}
    for key in range(100, 400):
        parts = []
        for _ in range(pick.randint(1, 4)):
            unit = [pick.choice("abcde"[: pick.randint(1, 5)]) for _ in range(pick.randint(1, 7))]
            parts += (unit * 8)[: pick.randint(1, 40)]
        texts[key] = " ".join(parts)
    rows = collapse_periodic_runs(frame(spark, texts), exponent, least).collect()
    assert {row.doc_id: (row.n_words, [tuple(run) for run in row.runs], row.collapsed_text) for row in rows} == {
        key: expected(text, exponent, least) for key, text in texts.items()
    }


def test_a_text_longer_than_a_slice_with_one_long_run(spark):
    unit = words(31, 900)
    text = f"{words(32, 5_000)} " + f"{unit} " * 200 + words(33, 5_000)
    row = collapse_periodic_runs(frame(spark, {1: text, 2: "short"})).where("doc_id = 1").first()
    assert [tuple(run) for run in row.runs] == [(5_000, 180_000, 900)]
    assert row.collapsed_text == f"{words(32, 5_000)} {unit} {words(33, 5_000)}"


def test_other_columns_stay_and_an_empty_table_stays_empty(spark, odd_documents):
    named = odd_documents.withColumn("runs", F.lit("mine")).withColumn("rest", F.lit(7)).withColumn("n_words", F.lit(None))
    row = collapse_periodic_runs(named.union(named)).where("doc_id = 11").collect()
    assert [(r.rest, r.n_words, tuple(r.runs[0]), r.collapsed_text) for r in row] == [(7, 200, (0, 200, 1), "ab")] * 2
    assert collapse_periodic_runs(odd_documents.limit(0)).count() == 0
