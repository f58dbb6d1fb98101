"""Stages of the corpus pipeline on small made-up documents."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.conftest import frame, words


def test_near_copies_of_82_percent_are_dropped(spark):
    text = words(21, 105)
    near = text.split()
    near[30], near[70] = "changed", "words"
    docs = frame(spark, {1: text, 2: " ".join(near), 3: words(22, 105)})
    kept = corpus_pipeline.without_near_duplicates(spark, docs, "")
    assert sorted(row.doc_id for row in kept.collect()) == [1, 3]


def clashing(docs):
    """The documents with columns named like results of the operators."""
    names = ("items", "removed", "n_removed", "kept_bytes", "kept", "score", "others", "contaminated")
    return docs.withColumns({name: F.concat(F.lit(name), "doc_id") for name in names})


def test_every_stage_keeps_clean_rows_and_columns(spark, scratch_dir):
    texts = {key: words(key, 80) for key in range(40, 80)} | {1: None, 2: "", 3: "short"}
    docs = clashing(frame(spark, texts))
    spark.createDataFrame([(40, 1), (41, 1), (42, 1)], "doc_id long, quality int").write.parquet(f"{scratch_dir}/labels.parquet")
    spark.createDataFrame([(1, words(9, 30))], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, scratch_dir)
        assert left.columns == docs.columns
        assert sorted(map(str, left.collect())) == sorted(map(str, docs.collect()))


def test_stages_drop_what_they_should(spark, scratch_dir):
    passage, item = words(71, 60), words(72, 30)
    texts = {1: f"{words(73, 40)} {passage}", 2: f"{words(74, 40)} {passage}", 3: f"{words(75, 20)} {item}", 4: passage}
    docs = clashing(frame(spark, texts))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    cut = {row.doc_id: row for row in corpus_pipeline.without_repeated_strings(spark, docs, "").collect()}
    assert sorted(cut) == [1, 2, 3] and cut[1].text == texts[1] and cut[2].text.strip() == words(74, 40)
    assert cut[2].n_chars == len(cut[2].text) and cut[2].n_removed == "n_removed2"
    assert sorted(row.doc_id for row in corpus_pipeline.without_benchmarks(spark, docs, scratch_dir).collect()) == [1, 2, 4]


def test_low_quality_documents_go(spark, scratch_dir):
    """Junk made up for the test: symbols after every word."""
    texts = {key: words(key, 60) if key % 2 else words(key, 60).replace(" ", "### $$ ") for key in range(80)}
    labels = [(key, key % 2) for key in range(40)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{scratch_dir}/labels.parquet")
    left = corpus_pipeline.good_quality(spark, frame(spark, texts), scratch_dir).collect()
    assert sorted(row.doc_id for row in left) == [key for key in range(80) if key % 2]


def test_one_of_several_equal_rows_stays(spark):
    docs = frame(spark, {1: words(91, 60), 2: words(92, 60), 3: None})
    kept = corpus_pipeline.without_near_duplicates(spark, docs.union(docs.where("doc_id = 1")).union(docs), "").collect()
    assert sorted(row.doc_id for row in kept) == [1, 2, 3]


def test_all_stages_run_over_a_folder(spark, sf001):
    result = corpus_pipeline.run(spark, sf001)
    documents = spark.read.parquet(f"{sf001}/documents.parquet")
    assert 0.5 * documents.count() < result.select("doc_id").distinct().count() < documents.count()
