"""Score documents by the difference of two language models' losses.

A bigram model of target texts and one of the documents share a vocabulary
of hashed words and their smoothing. A word costs each model
``-log((pairs + a) / (firsts + a * V))``, so the difference of the losses
splits into a part per pair and a part per first word. As every document is
part of the background, each of its words is judged by the others' counts. First words are few
enough to carry to every task. Pairs are not: they travel to the bucket that
counts them, which sends back only what they add to each document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docmirror.llm.arrays import NON_BLANK, mix, row_ids, text_slices, words_of
from docmirror.llm.documents import keyed, read
from docmirror.llm.repeats import binaries, by_bucket, joined, partition_count

#: Words of the shared vocabulary; each text word is hashed to one.
VOCABULARY = 1 << 18
#: Count added to every pair.
SMOOTHING = 0.01
#: Documents sampled to find pairs so frequent that they are counted apart.
SAMPLE_DOCUMENTS = 20_000

_HASH_BYTES = 5
_CHUNKS = 64


def _pairs(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """First words, pair hashes and batch rows of all neighbouring words."""
    for part in text_slices(batch.column("text")):
        words = words_of(part, NON_BLANK, lower=True)
        rows = row_ids(words.offsets)
        ids = words.hashes % np.uint64(VOCABULARY)
        inside = rows[1:] == rows[:-1]
        first, second = ids[:-1][inside], ids[1:][inside]
        yield first, mix(first * np.uint64(VOCABULARY) + second + np.uint64(1)), rows[:-1][inside] + part.first_row


def _counted(source: DataFrame, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Counts (in documents, in target texts) of first words and of the frequent pairs."""
    size = VOCABULARY + len(frequent)
    bounds = np.linspace(0, 2 * size, _CHUNKS + 1).astype(np.int64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, size), dtype=np.int64)
        for batch in batches:
            target = batch.column("target").to_numpy(zero_copy_only=False)
            for first, pair, rows in _pairs(batch):
                at = np.searchsorted(frequent, pair)
                known = np.append(frequent, np.uint64(0))[at] == pair if len(frequent) else np.zeros(len(pair), dtype=bool)
                items = np.append(first.astype(np.int64), VOCABULARY + at[known])
                chosen = target[np.append(rows, rows[known])]
                totals[0] += np.bincount(items[~chosen], minlength=size)
                totals[1] += np.bincount(items[chosen], minlength=size)
        yield pa.record_batch([pa.array(np.arange(_CHUNKS, dtype=np.int32)), binaries(totals.ravel(), bounds)], names=["chunk", "counts"])

    def add(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: np.ndarray | int = 0
        for batch in batches:
            for cell in batch.column("counts").to_pylist():
                total = total + np.frombuffer(cell, dtype=np.int64)
        yield pa.record_batch([pa.array([key[0].as_py()], pa.int32()), pa.array([total.tobytes()], pa.binary())], names=["chunk", "counts"])

    schema = "chunk int, counts binary"
    rows = source.mapInArrow(count, schema).groupBy("chunk").applyInArrow(add, schema).collect()
    table = joined((bytes(r["counts"]) for r in sorted(rows, key=lambda r: r["chunk"])), np.int64)
    table = table.reshape(2, size) if len(table) else np.zeros((2, size), dtype=np.int64)
    return table[:, :VOCABULARY], table[:, VOCABULARY:]


def _frequent_pairs(source: DataFrame, buckets: int) -> np.ndarray:
    """Pairs that would fill a twentieth of a bucket or more, going by a sample of documents."""
    share = SAMPLE_DOCUMENTS / max(source.count(), 1)
    sample = source.where(F.pmod("key", F.lit(max(int(1 / share), 1))) == 0) if share < 1 else source

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, pair, _ in _pairs(batch):
                seen, counts = np.unique(pair, return_counts=True)
                often = counts > 1
                yield pa.record_batch([pa.array(seen[often].view(np.int64)), pa.array(counts[often])], names=["pair", "n"])

    counts = sample.mapInArrow(hashes, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    total = F.sum("n").alias("total")
    often = counts.join(F.broadcast(counts.agg(total)), F.col("n") * 20 * buckets >= F.col("total")).select("pair").toArrow()
    return np.sort(often["pair"].to_numpy().view(np.uint64))


def _gain(target: np.ndarray, background: np.ndarray, smoothing: float) -> np.ndarray:
    """What one occurrence of each item adds to the difference, itself not counted."""
    others = np.maximum(background - 1, 0)
    return np.log(target + smoothing) - np.log(others + smoothing)


def cross_entropy_difference(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How much better a model of the ``target`` texts predicts each document than a model of the documents.

    ``target`` needs the column ``text_col`` only. Returns a row for each row
    of ``docs``: its id and ``score``, the background model's loss less the
    target model's, in nats a word; higher is closer to the target. Both
    models count all their texts.

    Words are runs of characters other than blanks, with A-Z in lower case. A
    text with fewer than two words, or none, has a null score. Without target
    texts the target model is uniform.
    """
    buckets = partition_count(docs)
    source = keyed(docs, id_col, text_col).select("key", "id", "text")
    wanted = target.select(F.lit(0).cast("long").alias("key"), F.col(f"`{text_col}`").cast("string").alias("text"), F.lit(True).alias("target"))
    corpus = source.select("key", "text", F.lit(False).alias("target")).union(wanted)
    frequent = _frequent_pairs(source, buckets)
    firsts, often = _counted(corpus, frequent)
    first_gain = _gain(firsts[1], firsts[0], SMOOTHING * VOCABULARY)
    often_gain = _gain(often[1], often[0], SMOOTHING)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, target_rows = batch.column("key").to_numpy(), batch.column("target").to_numpy(zero_copy_only=False)
            for first, pair, rows in _pairs(batch):
                at = np.searchsorted(frequent, pair)
                known = np.append(frequent, np.uint64(0))[at] == pair if len(frequent) else np.zeros(len(pair), dtype=bool)
                own = np.bincount(rows, weights=-first_gain[first.astype(np.int64)], minlength=len(keys))
                own += np.bincount(rows[known], weights=often_gain[at[known]], minlength=len(keys))
                amount = np.bincount(rows, minlength=len(keys))
                local = np.flatnonzero((amount > 0) & ~target_rows)
                local_bounds, (k, s, n) = by_bucket(keys[local].view(np.uint64) % np.uint64(buckets), buckets, keys[local], own[local], amount[local])
                bounds, (pair, rows) = by_bucket(pair[~known] % np.uint64(buckets), buckets, pair[~known], rows[~known])
                where = np.repeat(np.arange(buckets), np.diff(bounds))
                heads = np.flatnonzero(np.append(True, (rows[1:] != rows[:-1]) | (where[1:] != where[:-1]))[: len(rows)])
                sizes = np.diff(np.append(heads, len(rows)))
                doc_bounds = np.searchsorted(heads, bounds)
                short = np.ascontiguousarray((pair // np.uint64(buckets)).view(np.uint8).reshape(-1, 8)[:, :_HASH_BYTES])
                yield pa.record_batch(
                    [
                        pa.array(np.arange(buckets, dtype=np.int32)),
                        binaries(short.ravel(), bounds * _HASH_BYTES),
                        binaries(keys[rows[heads]], doc_bounds),
                        binaries(np.where(target_rows[rows[heads]], -sizes, sizes).astype(np.int32), doc_bounds),
                        binaries(k, local_bounds), binaries(s, local_bounds), binaries(n, local_bounds),
                    ],
                    names=["bucket", "pairs", "keys", "sizes", "own_keys", "own_sums", "own_counts"],
                )

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells: dict[str, list[bytes]] = {}
        for batch in batches:
            for name in batch.schema.names[1:]:
                cells.setdefault(name, []).extend(batch.column(name).to_pylist())
        if not cells:
            return
        short = joined(cells["pairs"], np.uint8).reshape(-1, _HASH_BYTES)
        wide = np.zeros((len(short), 8), dtype=np.uint8)
        wide[:, :_HASH_BYTES] = short
        _, pair = np.unique(wide.view(np.uint64).ravel(), return_inverse=True)
        keys, sizes = joined(cells["keys"], np.int64), joined(cells["sizes"], np.int32)
        doc = np.repeat(np.arange(len(keys)), np.abs(sizes))
        count, wanted = int(pair.max(initial=-1)) + 1, sizes[doc] < 0
        gain = _gain(np.bincount(pair[wanted], minlength=count), np.bincount(pair[~wanted], minlength=count), SMOOTHING)
        sums = np.bincount(doc, weights=gain[pair], minlength=len(keys))[sizes > 0]
        own_keys, own_counts = joined(cells["own_keys"], np.int64), joined(cells["own_counts"], np.int64)
        keys = np.append(own_keys, keys[sizes > 0])
        sums = np.append(joined(cells["own_sums"], np.float64), sums)
        counts = np.append(own_counts, np.zeros(len(keys) - len(own_keys), dtype=np.int64))
        bounds, columns = by_bucket(keys.view(np.uint64) % np.uint64(buckets), buckets, keys, sums, counts)
        yield pa.record_batch(
            [pa.array(np.arange(buckets, dtype=np.int32)), *(binaries(column, bounds) for column in columns)],
            names=["bucket", "own_keys", "own_sums", "own_counts"],
        )

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells: dict[str, list[bytes]] = {"own_keys": [], "own_sums": [], "own_counts": []}
        for batch in batches:
            for name, found in cells.items():
                found.extend(batch.column(name).to_pylist())
        documents, at = np.unique(joined(cells["own_keys"], np.int64), return_inverse=True)
        sums, counts = joined(cells["own_sums"], np.float64), joined(cells["own_counts"], np.int64)
        yield pa.record_batch(
            [pa.array(documents), pa.array(np.bincount(at, weights=sums) / np.bincount(at, weights=counts))], names=["key", "score"]
        )

    own = "own_keys binary, own_sums binary, own_counts binary"
    sent = corpus.mapInArrow(send, f"bucket int, pairs binary, keys binary, sizes binary, {own}").repartitionById(buckets, "bucket")
    parts = sent.mapInArrow(weigh, f"bucket int, {own}").repartitionById(buckets, "bucket")
    scores = parts.mapInArrow(add_up, "key long, score double")
    return source.select("key", "id").join(scores, "key", "left").select(F.col("id").alias(id_col), "score")


def conversation_likeness(spark: SparkSession, folder: str) -> DataFrame:
    """How close each document's language is to that of the conversations, against the documents at large."""
    return cross_entropy_difference(read(spark, folder, "documents").select("doc_id", "text"), read(spark, folder, "conversations"))
