"""Toxicity by nearest examples: exact neighbours, and held-out documents."""

from __future__ import annotations

import random

import numpy as np
import pytest

from docmirror.llm.toxicity import BlockMaxIndex, Vectors, rising_curve, score_toxicity
from tests.llm.conftest import frame, words

#: Invented words that stand for insults.
INSULTS = ("blarg", "vrekken", "snodd", "quimp")


def sparse(make, rows: int, terms: int) -> tuple[Vectors, np.ndarray]:
    dense = make.random((rows, terms)) * (make.random((rows, terms)) < 0.1)
    dense /= np.maximum(np.linalg.norm(dense, axis=1, keepdims=True), 1e-9)
    row, term = np.nonzero(dense)
    return Vectors(term, dense[row, term], np.searchsorted(row, np.arange(rows + 1))), dense


def test_the_index_finds_the_nearest_examples():
    make = np.random.default_rng(8)
    (held, examples), (asked, queries) = sparse(make, 1_000, 60), sparse(make, 300, 70)
    best, found = BlockMaxIndex(held).nearest(asked, 9)
    cosines = queries[:, :60] @ examples.T
    assert np.allclose(best, -np.sort(-cosines, axis=1)[:, :9])
    real = found >= 0
    assert np.allclose(cosines[np.nonzero(real)[0], found[real]], best[real])
    best, _ = BlockMaxIndex(held).nearest(held, 1, apart=np.arange(1_000))
    np.fill_diagonal(own := examples @ examples.T, 0)
    assert np.allclose(best[:, 0], own.max(axis=1))


def test_the_calibration_curve_never_falls():
    curve = rising_curve(np.array([5.0, 0, 8, 2]), np.array([2.0, 0, 1, 2]))
    assert len(curve) == 4 and (np.diff(curve) >= 0).all() and 0 < curve[0] < curve[3] < 1


def test_held_out_documents_are_told_apart(spark):
    pick = random.Random(4)
    texts, toxic = {}, {}
    for key in range(600):
        text = words(key, pick.randint(5, 80)).split()
        toxic[key] = int(key % 5 == 0)
        for _ in range(3 * toxic[key]):
            text.insert(pick.randint(0, len(text)), pick.choice(INSULTS).upper() + ",")
        texts[key] = " ".join(text)
    texts |= {1000: None, 1001: "", 1002: texts[5], 1003: f"{words(1, 300_000)} {' '.join(INSULTS)}"}
    labels = spark.createDataFrame([*toxic.items(), (1000, None), (None, 1)], "doc_id long, toxic int")
    docs = frame(spark, texts)
    rows = {row.doc_id: row for row in score_toxicity(docs.union(docs.where("doc_id = 7")), labels).collect()}
    assert all(rows[key].predicted == label for key, label in toxic.items())
    assert 100 < sum(rows[key].held_out for key in toxic) < 300
    assert [rows[key].predicted for key in (1000, 1001, 1002, 1003)] == [0, 0, 1, 1]
    assert rows[1002].score == rows[5].score
    assert all(near.toxic == 1 and toxic[near.id] == 1 for near in rows[1002].evidence)


@pytest.mark.parametrize("marks", [[], [(1, 1), (2, 1)], [(1, 0), (4, None)]])
def test_odd_rows_and_labels_of_one_kind(spark, odd_documents, odd_texts, marks):
    labels = spark.createDataFrame(marks, "doc_id long, toxic int")
    rows = score_toxicity(odd_documents, labels).collect()
    assert len(rows) == len(odd_texts) and len({row.score for row in rows}) == 1 and 0 <= rows[0].score <= 1
    assert score_toxicity(odd_documents.limit(0), labels).count() == 0
