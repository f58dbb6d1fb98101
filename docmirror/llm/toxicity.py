"""Toxicity by nearest labelled examples.

Documents are compared with labelled examples by the cosine of their TF-IDF
vectors, over the words that tell toxic examples from others. The nearest
examples vote, nearer ones with more weight, and a calibration curve turns
votes into probabilities. They also come back as evidence.

Examples lie in an inverted index cut into blocks. For each word a block knows
its greatest weight, which bounds the cosine of every example inside. Blocks
are opened from the highest bound down, until none left can hold a nearer
example than those found, so the neighbours are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docmirror.llm.arrays import ALPHANUMERIC, gram_hashes, ragged_ranges, row_ids, text_slices, words_of
from docmirror.llm.documents import keyed, read, schema_with, with_columns
from docmirror.llm.repeats import binaries, joined

#: Examples in a block of the index, and parts of posting lists that one search round may touch.
BLOCK, SEARCHED = 64, 1 << 21
#: How surely, as a log-likelihood ratio, a word must be tied to a label, and how many times likelier under one.
SURE, LIKELIER = 25.0, 2.0
#: Steps of the calibration curve.
STEPS = 50


class Vectors(NamedTuple):
    """Sparse rows: word numbers and weights, and each row's range of them."""

    terms: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1


def word_counts(hashes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct ``row, hash`` pairs in order, and how often each occurs."""
    order = np.lexsort((hashes, rows))
    hashes, rows = hashes[order], rows[order]
    heads = np.flatnonzero(np.append(True, (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1]))[: len(rows)])
    return rows[heads], hashes[heads], np.diff(np.append(heads, len(rows)))


def weighted(terms: np.ndarray, counts: np.ndarray, offsets: np.ndarray, rarity: np.ndarray) -> Vectors:
    """TF-IDF vectors of length one; a row without words stays empty."""
    weights = (1 + np.log(counts)) * rarity[terms]
    squares = np.append(0, np.cumsum(weights**2))[offsets]
    lengths = np.sqrt(np.maximum(np.diff(squares), 1e-300))
    return Vectors(terms, weights / np.repeat(lengths, np.diff(offsets)), offsets)


class BlockMaxIndex:
    """An inverted index of example vectors with the greatest weight of each word in each block.

    Examples are dealt to blocks by their heaviest words, so that a block's
    examples share words and its bounds are tight.
    """

    def __init__(self, vectors: Vectors) -> None:
        rows = row_ids(vectors.offsets)
        heaviest = np.lexsort((-vectors.weights, rows))[vectors.offsets[:-1][np.diff(vectors.offsets) > 0]]
        lead = np.full(vectors.rows, -1)
        lead[rows[heaviest]] = vectors.terms[heaviest]
        self.examples = np.argsort(lead, kind="stable")
        self.blocks = -(-vectors.rows // BLOCK)
        place = np.empty(vectors.rows, dtype=np.int64)
        place[self.examples] = np.arange(vectors.rows)
        order = np.lexsort((place[rows], vectors.terms))
        self.slots, self.weights = place[rows][order] % BLOCK, vectors.weights[order]
        terms, blocks = vectors.terms[order], place[rows][order] // BLOCK
        #: a posting list's part within one block
        self.parts = np.flatnonzero(np.append(True, (terms[1:] != terms[:-1]) | (blocks[1:] != blocks[:-1]))[: len(terms)])
        self.sizes = np.diff(np.append(self.parts, len(terms)))
        self.greatest = np.maximum.reduceat(self.weights, self.parts) if len(terms) else self.weights
        self.part_blocks = blocks[self.parts]
        self.term_parts = np.searchsorted(terms[self.parts], np.arange(int(terms.max(initial=-1)) + 2))

    def nearest(self, asked: Vectors, k: int, apart: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Cosines and numbers of the ``k`` nearest examples of each row, missing ones with cosine 0.

        ``apart`` names an example for each row that it must not find.
        """
        best, found = np.zeros((asked.rows, k)), np.full((asked.rows, k), -1)
        first = 0
        costs = np.append(0, np.cumsum(self._part_counts(asked.terms)))[asked.offsets]
        while self.blocks and first < asked.rows:
            last = min(max(int(np.searchsorted(costs, costs[first] + SEARCHED, side="right")) - 1, first + 1), first + BLOCK**2, asked.rows)
            cut = slice(asked.offsets[first], asked.offsets[last])
            part = Vectors(asked.terms[cut], asked.weights[cut], asked.offsets[first : last + 1] - asked.offsets[first])
            self._search(part, best[first:last], found[first:last], None if apart is None else apart[first:last])
            first = last
        return best, found

    def _part_counts(self, terms: np.ndarray) -> np.ndarray:
        known = np.minimum(terms, len(self.term_parts) - 2)
        return np.where(terms == known, self.term_parts[known + 1] - self.term_parts[known], 0)

    def _search(self, asked: Vectors, best: np.ndarray, found: np.ndarray, apart: np.ndarray | None) -> None:
        k = best.shape[1]
        counts = self._part_counts(asked.terms)
        parts = ragged_ranges(self.term_parts[np.minimum(asked.terms, len(self.term_parts) - 1)], counts)
        rows, weights = np.repeat(row_ids(asked.offsets), counts), np.repeat(asked.weights, counts)
        cells = rows * self.blocks + self.part_blocks[parts]
        bounds = np.bincount(cells, weights * self.greatest[parts], asked.rows * self.blocks).reshape(asked.rows, -1)
        while True:
            block = bounds.argmax(axis=1)
            high = bounds[np.arange(asked.rows), block]
            open_rows = np.flatnonzero(high > best[:, -1] + 1e-9)
            if not len(open_rows):
                return
            turn = np.full(asked.rows, -1)
            turn[open_rows] = np.arange(len(open_rows))
            bounds[open_rows, block[open_rows]] = 0
            chosen = (turn[rows] >= 0) & (self.part_blocks[parts] == block[rows])
            sizes = self.sizes[parts[chosen]]
            postings = ragged_ranges(self.parts[parts[chosen]], sizes)
            slots = np.repeat(turn[rows[chosen]], sizes) * BLOCK + self.slots[postings]
            cosines = np.bincount(slots, np.repeat(weights[chosen], sizes) * self.weights[postings], len(open_rows) * BLOCK)
            cosines = np.round(cosines.reshape(-1, BLOCK), 12)
            numbers = block[open_rows][:, None] * BLOCK + np.arange(BLOCK)
            numbers = np.where(cosines > 0, self.examples[np.minimum(numbers, len(self.examples) - 1)], -1)
            if apart is not None:
                cosines[numbers == apart[open_rows][:, None]] = 0
            cosines, numbers = np.column_stack([best[open_rows], cosines]), np.column_stack([found[open_rows], numbers])
            order = np.lexsort((numbers, -cosines), axis=1)[:, :k]
            best[open_rows] = np.take_along_axis(cosines, order, axis=1)
            found[open_rows] = np.where(best[open_rows] > 0, np.take_along_axis(numbers, order, axis=1), -1)


def rising_curve(counts: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """The share of toxic examples at each step of votes from 0 to 1, pooled until it never falls.

    Every step starts with one example of its own share, so that an empty one has a value.
    """
    middle = (np.arange(len(counts)) + 0.5) / len(counts)
    pools: list[np.ndarray] = []
    for pool in np.column_stack([counts + 1, toxic + middle, np.ones(len(counts))]):
        while pools and pools[-1][1] * pool[0] >= pool[1] * pools[-1][0]:
            pool = pool + pools.pop()
        pools.append(pool)
    return np.concatenate([np.full(int(steps), share / count) for count, share, steps in pools])


def _copy_marks(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The smallest gram of each row, which close copies mostly share."""
    grams = gram_hashes(hashes, 3)
    marks = np.zeros(len(offsets) - 1, dtype=np.uint64)
    for row, (first, last) in enumerate(zip(offsets[:-1], offsets[1:], strict=True)):
        if last > first:
            marks[row] = grams[first : last - 2].min() if last - first > 2 else hashes[first:last].min()
    return marks.view(np.int64)


def _word_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each example's distinct words with their counts."""
    for batch in batches:
        for part in text_slices(batch.column("text")):
            words = words_of(part, ALPHANUMERIC, lower=True)
            rows, hashes, counts = word_counts(words.hashes, row_ids(words.offsets))
            bounds = np.searchsorted(rows, np.arange(part.rows + 1))
            yield with_columns(
                batch.slice(part.first_row, part.rows), drop=("text",), mark=pa.array(_copy_marks(words.hashes, words.offsets)),
                words=binaries(hashes, bounds), counts=binaries(counts.astype(np.int32), bounds),
            )


def _entropy(count: Column) -> Column:
    return F.when(count > 0, count * F.log(count.cast("double"))).otherwise(0.0)


def _telling_words(examples: DataFrame, most: int) -> np.ndarray:
    """Hashes, in order, of the words that are clearly likelier in toxic examples, or clearly less likely."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = batch.column("words").to_pylist()
            labels = np.repeat(batch.column("toxic").to_numpy(), [len(cell) // 8 for cell in cells])
            words, place = np.unique(joined(cells, np.int64), return_inverse=True)
            columns = [words, np.bincount(place, minlength=len(words)), np.bincount(place, labels, len(words)).astype(np.int64)]
            yield pa.record_batch([pa.array(column) for column in columns], names=["word", "n", "toxic"])

    total, toxic = examples.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not 0 < toxic < total:
        return np.zeros(0, dtype=np.uint64)
    counted = examples.mapInArrow(count, "word long, n long, toxic long").groupBy("word").agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic"))
    bad, rest = F.col("toxic"), F.col("n") - F.col("toxic")
    under, beside = bad / toxic, rest / (total - toxic)
    cells = [bad, rest, toxic - bad, total - toxic - rest, F.lit(total)]
    margins = [F.col("n"), total - F.col("n"), F.lit(toxic), F.lit(total - toxic)]
    told = (
        counted.withColumn("surety", 2 * (sum(map(_entropy, cells)) - sum(map(_entropy, margins))))
        .where((F.col("surety") >= SURE) & ((under >= LIKELIER * beside) | (beside >= LIKELIER * under)))
    )
    words = told.orderBy(F.desc("surety"), "word").limit(most).select("word").toPandas()["word"]
    return np.sort(words.to_numpy(dtype=np.int64).view(np.uint64))


def _listed(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word numbers, counts and row offsets from a batch's packed columns."""
    cells = batch.column("terms").to_pylist()
    offsets = np.append(0, np.cumsum([len(cell) // 4 for cell in cells])).astype(np.int64)
    return joined(cells, np.int32).astype(np.int64), joined(batch.column("counts").to_pylist(), np.int32), offsets


def _numbered(batch: pa.RecordBatch, telling: np.ndarray, rows: np.ndarray, hashes: np.ndarray, counts: np.ndarray | None) -> pa.RecordBatch:
    """``batch`` with the telling words among ``hashes``, as numbers, and their counts (all 1 if none are given)."""
    places = np.searchsorted(telling, hashes)
    known = np.append(telling, np.uint64(0))[places] == hashes if len(telling) else np.zeros(len(hashes), dtype=bool)
    rows, terms = rows[known], places[known]
    if counts is None:
        rows, terms, counts = word_counts(terms, rows)
    else:
        counts = counts[known]
    bounds = np.searchsorted(rows, np.arange(batch.num_rows + 1))
    return with_columns(
        batch, drop=("text", "words", "counts"), terms=binaries(terms.astype(np.int32), bounds), counts=binaries(counts.astype(np.int32), bounds)
    )


def _rarity(documents: DataFrame, words: int) -> np.ndarray:
    """The inverse document frequency of every telling word, over all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(words, dtype=np.int64)
        for batch in batches:
            held += np.bincount(_listed(batch)[0], minlength=words)
        terms = np.flatnonzero(held)
        yield pa.record_batch([pa.array(terms), pa.array(held[terms])], names=["term", "n"])

    held = np.zeros(words)
    if words:
        for term, n in documents.mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect():
            held[term] = n
    return 1 + np.log((1 + documents.count()) / (1 + held))


def score_toxicity(
    docs: DataFrame, labels: DataFrame, threshold: float = 0.7, held_out: int | None = 1, neighbours: int = 15,
    most_examples: int = 20_000, most_words: int = 20_000,
    id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
) -> DataFrame:
    """Score every document for toxicity, as ``labels`` marks it (``label_col`` 1 is toxic, 0 not).

    Returns a row for each row of ``docs``: its id, ``held_out``, ``score`` (0 to 1, higher is more toxic),
    ``predicted`` (1 from ``threshold`` on) and ``evidence``, the nearest examples as ``id``, ``toxic`` and ``cosine``.
    Documents whose ``crc32(id as text) mod 3`` is ``held_out`` aren't learned from; None learns from all. Only the
    text is used for a score.

    About ``most_examples`` labelled documents are learned from, drawn by a hash of their id, and close copies count
    once. Word rarity is counted over all documents. Texts without a telling word, null and empty ones included, score
    like examples without one. Null ids and labels teach nothing, repeated rows score alike, and without any examples
    every score is one half.
    """
    source = keyed(docs, id_col, text_col).select("key", "id", "text")
    kind = source.schema["id"].dataType.simpleString()
    fold = F.coalesce(F.crc32(F.col("id").cast("string")) % 3 == F.lit(-1 if held_out is None else held_out), F.lit(False))
    marked = labels.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{label_col}`").cast("long").alias("toxic"))
    marked = marked.where(~fold & F.col("toxic").isin(0, 1)).groupBy("id").agg(F.max("toxic").alias("toxic"))
    share = min(most_examples / max(marked.count(), 1), 1.0)
    drawn = marked.where(F.pmod(F.xxhash64("id"), F.lit(1 << 32)) < int(share * (1 << 32)))
    labelled = source.join(F.broadcast(drawn), "id").select("key", "id", "toxic", "text")
    listed = labelled.mapInArrow(_word_lists, f"key long, id {kind}, toxic long, mark long, words binary, counts binary")
    single = listed.groupBy("mark").agg(F.min_by(F.struct("key", "id", "toxic", "words", "counts"), "key").alias("one"))
    examples = single.select("one.*").checkpoint()
    telling = _telling_words(examples, most_words)

    def number_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column("text")):
                words = words_of(part, ALPHANUMERIC, lower=True)
                yield _numbered(batch.slice(part.first_row, part.rows), telling, row_ids(words.offsets), words.hashes, None)

    def number_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = batch.column("words").to_pylist()
            rows = np.repeat(np.arange(len(cells)), [len(cell) // 8 for cell in cells])
            yield _numbered(batch, telling, rows, joined(cells, np.uint64), joined(batch.column("counts").to_pylist(), np.int32))

    numbered = source.mapInArrow(number_documents, f"key long, id {kind}, terms binary, counts binary").checkpoint()
    voters = examples.mapInArrow(number_examples, f"key long, id {kind}, toxic long, terms binary, counts binary").orderBy("key").checkpoint()
    rarity = _rarity(numbered, len(telling))
    known = voters.toArrow().combine_chunks()
    keys, toxic = known["key"].to_numpy(), known["toxic"].to_numpy()
    terms, counts, offsets = _listed(known)
    index = BlockMaxIndex(weighted(terms, counts, offsets, rarity))
    unlike = np.diff(offsets) == 0
    silent = (toxic[unlike].sum() + 0.5) / (unlike.sum() + 1)
    names = known["id"].combine_chunks()

    def votes(batch: pa.RecordBatch, apart: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Weighted share of toxic neighbours, nearer ones counting more; two votes stand for unlike texts."""
        best, found = index.nearest(weighted(*_listed(batch), rarity), neighbours, apart)
        weights = np.where(found >= 0, 1 / (1.1 - best), 0)
        chosen = np.append(toxic, 0)[found]
        return ((weights * chosen).sum(axis=1) + 2 * silent) / (weights.sum(axis=1) + 2), best, found

    def test(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            share, _, _ = votes(batch, apart=np.searchsorted(keys, batch.column("key").to_numpy()))
            step = np.minimum((share * STEPS).astype(np.int64), STEPS - 1)
            yield pa.record_batch([pa.array(step), batch.column("toxic")], names=["step", "toxic"])

    tested = np.zeros((2, STEPS))
    for step, n, bad in voters.mapInArrow(test, "step long, toxic long").groupBy("step").agg(F.count("*"), F.sum("toxic")).collect():
        tested[:, step] = n, bad
    curve = rising_curve(*tested)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            share, best, found = votes(batch)
            real = found >= 0
            fields = [names.take(pa.array(found[real])), pa.array(toxic[found[real]]), pa.array(best[real])]
            bounds = pa.array(np.append(0, np.cumsum(real.sum(axis=1))).astype(np.int32))
            yield pa.record_batch(
                [
                    batch.column("id"), pa.array(np.interp(share, (np.arange(STEPS) + 0.5) / STEPS, curve)),
                    pa.ListArray.from_arrays(bounds, pa.StructArray.from_arrays(fields, names=["id", "toxic", "cosine"])),
                ],
                names=["id", "score", "evidence"],
            )

    scored = numbered.mapInArrow(score, f"id {kind}, score double, evidence array<struct<id:{kind},toxic:long,cosine:double>>")
    return scored.select(
        F.col("id").alias(id_col), fold.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"), "evidence"
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of each document, learned from the labelled two thirds."""
    return score_toxicity(read(spark, folder, "documents").select("doc_id", "text"), read(spark, folder, "labels"))
