"""Vector searches against plain scans of all pairs, over trees of several levels and shards."""

from __future__ import annotations

import numpy as np
import pytest

from docmirror.llm import shards
from docmirror.llm.hard_negatives import hard_negatives
from docmirror.llm.nearest_vectors import nearest_vectors

SCHEMA = "vec_id long, embedding array<double>, label string"


@pytest.fixture(scope="module")
def vectors() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Clustered vectors of which a third are one and the same."""
    make = np.random.default_rng(5)
    centres = make.normal(size=(12, 24))
    values = centres[make.integers(0, 12, 6_000)] + 0.5 * make.normal(size=(6_000, 24))
    values[make.random(6_000) < 0.33] = values[0]
    return np.arange(6_000) * 3 % 6_001, values, make.integers(0, 4, 6_000)


def table(spark, vectors):
    odd = [(9_000, None, "1"), (9_001, [float("nan")] * 24, "1"), (9_002, [1.0], "1"), (9_003, [None] * 24, "2"), (None, [1.0] * 24, "2")]
    rows = [(int(i), v.tolist(), str(label)) for i, v, label in zip(*vectors, strict=True)]
    return spark.createDataFrame(rows + odd + [(9_004, vectors[1][5].tolist(), None)], SCHEMA).repartition(5)


@pytest.fixture(params=[1 << 14, 1 << 24])
def shard_numbers(request, monkeypatch):
    monkeypatch.setattr(shards, "LEAST_NUMBERS", request.param)


def test_nearest_vectors_match_a_scan_with_many_ties(spark, vectors, shard_numbers):
    ids, values, _ = vectors
    data = table(spark, vectors).where("vec_id <> 9004")
    found = nearest_vectors(data, data.where("vec_id % 20 = 0 or vec_id = 9002"), k=20).collect()
    asked = np.flatnonzero(ids % 20 == 0)
    expected = set()
    for query in asked:
        scores = np.zeros(len(ids))
        for axis in range(values.shape[1]):
            scores += values[query, axis] * values[:, axis]
        order = np.lexsort((ids, -scores))
        order = order[order != query][:20]
        expected |= {(ids[query], rank + 1, ids[row], scores[row]) for rank, row in enumerate(order)}
    assert {tuple(row) for row in found} == expected


def test_a_smaller_factor_still_finds_nine_in_ten(spark, vectors):
    data = table(spark, vectors).where("vec_id < 6001")
    asked = data.where("vec_id % 50 = 0")
    exact, quick = ({tuple(r) for r in nearest_vectors(data, asked, factor=factor).select("query_id", "rank", "score").collect()} for factor in (1.0, 0.9))
    assert len(exact & quick) >= 0.9 * len(exact)


def test_hard_negatives_match_a_scan(spark, vectors, shard_numbers):
    ids, values, labels = vectors
    data = table(spark, vectors)
    found = hard_negatives(data, data.where("vec_id % 100 = 0 or vec_id > 8999"), positives=3, negatives=4, steps=64).collect()
    whole = np.floor(values * 64)
    expected = set()
    for anchor in np.flatnonzero(ids % 100 == 0):
        scores = whole @ whole[anchor]
        order = np.lexsort((ids, -scores))
        order = order[order != anchor]
        for positive in order[labels[order] == labels[anchor]][:3]:
            fits = (labels != labels[anchor]) & (100 * scores >= 30 * scores[positive]) & (100 * scores <= 90 * scores[positive])
            for rank, row in enumerate(order[fits[order]][:4]):
                expected.add((ids[anchor], ids[positive], rank + 1, ids[row], scores[positive], scores[row]))
    assert len(expected) > 500
    assert {tuple(row) for row in found} == expected


def test_searches_of_empty_tables_find_nothing(spark, vectors):
    data = table(spark, vectors)
    none = data.limit(0)
    for search in (nearest_vectors, hard_negatives):
        assert search(none, data).count() == search(data, none).count() == search(none, none).count() == 0
