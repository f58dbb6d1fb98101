"""Repeated windows, repeated strings and near-duplicates against plain recomputations."""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from docmirror.llm.arrays import anchors_of, byte_codes, text_slices
from docmirror.llm.components import connected_components
from docmirror.llm.membership import members_of
from docmirror.llm.near_duplicates import near_duplicates
from docmirror.llm.repeated_strings import remove_repeated_strings
from docmirror.llm.repeated_windows import remove_repeated_windows
from docmirror.llm.suffixes import multikey_sort
from tests.llm.conftest import frame

BLANK_WORD = r"[^\x20\x09-\x0D]+"


def kept_words(texts, window):
    """Words left in each text when every window seen twice goes."""
    split = {key: re.findall(BLANK_WORD, text or "") for key, text in texts.items()}
    seen = Counter(tuple(w[i : i + window]) for w in split.values() for i in range(len(w) - window + 1))
    result = {}
    for key, w in split.items():
        gone = set()
        for i in range(len(w) - window + 1):
            if seen[tuple(w[i : i + window])] > 1:
                gone.update(range(i, i + window))
        result[key] = (len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone))
    return result


def kept_bytes(texts, length):
    """Bytes left in each text when every string that started earlier goes."""
    seen, result = set(), {}
    for key in sorted(texts):
        data = (texts[key] or "").encode()
        gone = np.zeros(len(data), dtype=bool)
        for i in range(len(data) - length + 1):
            string = data[i : i + length]
            if string in seen:
                gone[i : i + length] = True
            seen.add(string)
        result[key] = (len(data), int(gone.sum()), bytes(np.frombuffer(data, np.uint8)[~gone]))
    return result


def test_repeated_windows_match_a_plain_count(odd_documents, odd_texts):
    rows = remove_repeated_windows(odd_documents, window=35).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in rows} == kept_words(odd_texts, 35)
    for row in rows:
        assert sum(span.end - span.start for span in row.removed) == row.n_removed


def test_repeated_strings_match_a_plain_scan(odd_documents, odd_texts):
    rows = remove_repeated_strings(odd_documents, length=100).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, bytes(r.kept_bytes)) for r in rows} == kept_bytes(odd_texts, 100)
    for row in rows:
        spans = [(span.start, span.end) for span in row.removed]
        assert sum(end - start for start, end in spans) == row.n_removed
        assert all(a[1] < b[0] for a, b in zip(spans, spans[1:], strict=False))


def test_results_replace_columns_of_the_same_name_and_keep_the_rest(spark, odd_documents):
    named = odd_documents.withColumn("removed", F.lit("mine")).withColumn("key", F.lit(7)).withColumn("places", F.lit(1))
    rows = remove_repeated_windows(named).where("doc_id = 1").collect()
    assert (rows[0].key, rows[0].places, rows[0].lang) == (7, 1, "en")
    assert [tuple(span) for span in rows[0].removed] == [(0, 120)]


@pytest.mark.parametrize("operator", [remove_repeated_windows, remove_repeated_strings, near_duplicates])
def test_empty_tables_and_null_ids(spark, odd_documents, odd_texts, operator):
    assert operator(odd_documents.limit(0)).count() == 0
    nameless = frame(spark, {None: odd_texts[1], 5: odd_texts[1], 6: None})
    assert operator(nameless).count() == 3


def test_a_hot_passage_is_found_in_every_document(spark):
    passage = "the same forty words stand here " * 7
    texts = {i: f"start{i} {passage} end{i}" for i in range(600)}
    windows = remove_repeated_windows(frame(spark, texts)).select("n_words", "n_removed").distinct().collect()
    assert [tuple(r) for r in windows] == [(44, 42)]
    strings = remove_repeated_strings(frame(spark, texts)).orderBy("doc_id").collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, bytes(r.kept_bytes)) for r in strings} == kept_bytes(texts, 100)


def shingles(text):
    w = re.findall(BLANK_WORD, "".join(c.lower() if c.isascii() else c for c in text or ""))
    return {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))} if w else set()


def expected_components(texts, percent=85):
    sets = {key: shingles(text) for key, text in texts.items()}
    parent = {key: key for key in texts}

    def root(key):
        while parent[key] != key:
            key = parent[key]
        return key

    for a, b in combinations(sorted(texts), 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= percent * len(sets[a] | sets[b]):
            one, other = sorted((root(a), root(b)))
            parent[other] = one
    return {key: (len(sets[key]), root(key), root(key) == key) for key in texts}


def test_near_duplicates_match_all_pairs(odd_documents, odd_texts):
    rows = near_duplicates(odd_documents).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == expected_components(odd_texts)


def test_a_large_group_of_near_copies_loses_no_link(spark):
    """Copies with one to nine changed words: some link only through others."""
    base = [f"w{i}" for i in range(150)]
    texts = {}
    for i in range(160):
        copy = list(base)
        for j in range(i % 10):
            copy[(i * 37 + j * 16) % 150] = f"x{i}y{j}"
        texts[1000 + i] = " ".join(copy)
    rows = near_duplicates(frame(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == expected_components(texts)


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(50)] + [(100, 101), (101, 100), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert found == {**{i: 0 for i in range(51)}, 100: 100, 101: 100}


def test_every_window_has_an_anchor_at_the_same_distance_wherever_it_stands():
    text = "abcabcabdabcabcabd" * 9
    part = next(text_slices(pa.array([text, "xy" + text[5:], ""])))
    anchors = anchors_of(byte_codes(part.data), part.offsets, window=20, gram=6)
    assert anchors.count.sum() == sum(max(len(t) - 19, 0) for t in (text, "xy" + text[5:]))
    distance = {}
    for position, first, count in zip(anchors.position, anchors.first, anchors.count, strict=True):
        for start in range(first, first + count):
            assert distance.setdefault(part.data[start : start + 20].tobytes(), position - start) == position - start


def test_multikey_sort_is_a_stable_lexicographic_order():
    values = np.random.default_rng(3).integers(0, 3, (500, 6))
    order, new = multikey_sort(lambda s, level: values[s, level], np.arange(500), 6)
    assert order.tolist() == sorted(range(500), key=lambda i: (*values[i], i))
    assert new.sum() == len({hashlib.md5(v.tobytes()).digest() for v in values})


@pytest.mark.parametrize("operator", [remove_repeated_windows, remove_repeated_strings])
def test_tables_of_short_texts_only(spark, operator):
    texts = {1: "too short", 2: "too short", 3: None, 4: "", 5: "a b c"}
    rows = operator(frame(spark, texts)).collect()
    assert {row.doc_id: row.n_removed for row in rows} == dict.fromkeys(texts, 0)


def test_members_hold_every_number_and_few_others(spark):
    numbers = np.random.default_rng(2).integers(-(1 << 62), 1 << 62, 50_000)
    held = members_of(spark.createDataFrame([(int(n),) for n in numbers[:25_000]] + [(None,)], "n long"))
    assert held.holds(numbers[:25_000]).all()
    assert held.holds(numbers[25_000:]).mean() < 0.05
    assert not members_of(spark.createDataFrame([], "n long")).holds(numbers).any()
