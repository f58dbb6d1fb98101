"""Turn raw documents into a training corpus, stage by stage.

Each stage reads what the stage before it kept and returns documents again;
the last one adds how often and where in the mixture each document is seen.
``STAGES`` names them in order. Write every result as Parquet and read it back
for the next stage, so that a stage can be repeated alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docmirror.config import shared_dir
from docmirror.llm.contamination import find_contamination
from docmirror.llm.documents import read, written
from docmirror.llm.near_duplicates import near_duplicates
from docmirror.llm.quality import score_quality
from docmirror.llm.repeated_strings import remove_repeated_strings
from docmirror.llm.source_mixing import mix_sources


def _packed(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and all other columns as one, so that no result of an operator replaces any."""
    return docs.select("doc_id", "text", F.struct(F.lit(None).cast("int").alias("none"), *_others(docs)).alias("others"))


def _unpacked(rows: DataFrame, docs: DataFrame) -> DataFrame:
    places = {"doc_id": F.col("doc_id"), "text": F.col("text")}
    return rows.select(*(places.get(name, F.col("others").getField(name)).alias(name) for name in docs.columns))


def _others(docs: DataFrame) -> list[Column]:
    return [F.col(f"`{name}`") for name in docs.columns if name not in ("doc_id", "text")]


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier takes for bad ones.

    Null and empty texts are judged as texts without words. Rows that share an
    id go together, and rows without one stay.
    """
    scores = score_quality(docs.select("doc_id", "text"), read(spark, sf_dir, "labels"), held_out=None)
    return docs.join(written(scores.where("score < 0.5").select("doc_id").distinct()), "doc_id", "left_anti")


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose word shingles overlap by 80 percent or more.

    Of several rows with equal id and text one stays. Null and empty texts and
    rows without id are in no group and stay.
    """
    groups = near_duplicates(docs.select("doc_id", "text"), percent=80).select("doc_id", "kept").checkpoint()
    rest = docs.join(written(groups.where("not kept").select("doc_id").distinct()), "doc_id", "left_anti")
    repeated = written(groups.where("kept and doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"))
    single = rest.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return rest.join(repeated, "doc_id", "left_anti").unionByName(single)


def without_repeated_strings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut strings of 100 bytes that an earlier document holds; drop documents with nothing left.

    Null and empty texts lose nothing and stay. ``n_chars``, where there is
    one, counts what is left.
    """
    cut = remove_repeated_strings(_packed(docs)).where("n_removed = 0 or n_removed < n_bytes")
    # a cut inside a character leaves bytes that are no text
    whole = F.replace(F.make_valid_utf8(F.col("kept_bytes").cast("string")), F.lit("\uFFFD"), F.lit(""))
    kept = _unpacked(cut.withColumn("text", F.when(F.col("n_removed") == 0, F.col("text")).otherwise(whole)), docs)
    return kept.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), "n_chars")) if "n_chars" in docs.columns else kept


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold passages of benchmark items; null and empty texts hold none."""
    return _unpacked(find_contamination(_packed(docs), read(spark, sf_dir, "benchmark")).where("not contaminated"), docs)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw documents so that sources weigh more evenly, none seen over 1.25 times."""
    return mix_sources(docs)


STAGES = [
    ("quality classifier", good_quality),
    ("near-duplicate removal", without_near_duplicates),
    ("repeated-string removal", without_repeated_strings),
    ("benchmark decontamination", without_benchmarks),
    ("source mixing", mixed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over the documents of a folder, each written below ``spark.checkpoint.dir``."""
    docs = read(spark, sf_dir, "documents")
    folder = f"{shared_dir(spark)}/corpus-{spark.sparkContext.applicationId}-{spark.range(1).select(F.uuid()).first()[0]}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
