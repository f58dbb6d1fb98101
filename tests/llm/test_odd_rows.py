"""Scoring and search operators on odd rows: nulls, empty texts, ties and empty tables."""

from __future__ import annotations

import pytest

from docmirror.llm.contamination import find_contamination
from docmirror.llm.cross_entropy import cross_entropy_difference
from docmirror.llm.language import identify_languages
from docmirror.llm.license_notices import find_license_notices
from docmirror.llm.nearest_vectors import nearest_vectors
from docmirror.llm.quality import score_quality
from docmirror.llm.source_mixing import mix_sources


def test_passages_are_found_with_their_items(spark, odd_documents, odd_texts):
    passage = " ".join(odd_texts[4].split()[40:60])
    items = spark.createDataFrame([(1, passage), (2, "WORD"), (3, None), (4, "")], "item_id long, text string")
    rows = {r.doc_id: (r.n_hit, r["items"]) for r in find_contamination(odd_documents, items).where("contaminated").collect()}
    assert rows == {4: (20, ["1"]), 5: (20, ["1"]), 9: (1, ["2"])}


@pytest.mark.parametrize("empty", [False, True])
def test_every_document_gets_a_score(spark, odd_documents, odd_texts, empty):
    docs = odd_documents.limit(0) if empty else odd_documents
    labels = spark.createDataFrame([(1, 1), (11, 0), (3, None)], "doc_id long, quality int")
    expected = 0 if empty else len(odd_texts)
    assert score_quality(docs, labels).where("score between 0 and 1").count() == expected
    assert identify_languages(docs).where("lang_pred in ('en', 'und')").count() == expected
    assert cross_entropy_difference(docs, docs.select("text")).count() == expected
    assert find_license_notices(docs).count() == 0
    assert mix_sources(docs).count() <= 2 * expected


def test_vectors_with_ties_and_unusable_rows(spark):
    nan = float("nan")
    rows = [(1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [1.0, 0.0]), (4, [0.0, 2.0]), (5, None), (6, [0.0, 0.0]), (7, [nan, 1.0]), (8, [None, 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = nearest_vectors(table, table.where("vec_id in (2, 5)"), k=2).orderBy("rank").collect()
    assert [tuple(r) for r in found] == [(2, 1, 1, 1.0), (2, 2, 3, 1.0)]
