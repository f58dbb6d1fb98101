"""A quality classifier: regularised quadratic discriminant analysis of document statistics.

Each class is a Gaussian over a dozen transformed statistics of a text. Its
covariance is shrunk towards its own diagonal, and a document's score comes
from the difference of the two log densities, worked out from Mahalanobis
distances with Cholesky factors that are computed once.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docmirror.llm.arrays import ALPHANUMERIC, NON_BLANK, TextSlice, byte_table, row_ids, text_slices, words_of
from docmirror.llm.documents import keyed, read, schema_with, with_columns

_UPPER = byte_table(range(0x41, 0x5B))
_DIGIT = byte_table(range(0x30, 0x3A))
_SYMBOL = ~ALPHANUMERIC & NON_BLANK
_PLAIN = byte_table(map(ord, ".,;:'\"?-()"))

#: Statistics that are shares, and what each is in ordinary prose.
SHARES = {
    "upper case": 0.02,
    "digits": 0.002,
    "symbols": 0.03,
    "unusual symbols": 0.001,
    "symbol pairs": 0.001,
    "words without letters": 0.002,
    "distinct words": 0.7,
    "words said twice in a row": 0.005,
}
FEATURES = ("words", "bytes a word", *SHARES)
#: Bytes or words of ordinary prose added to every text, so that a short one says little.
PRIOR = 20.0


def _row_sums(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.append(0, np.cumsum(flags))[offsets])


def _log_odds(part: np.ndarray, whole: np.ndarray, expected: float) -> np.ndarray:
    return np.log((part + PRIOR * expected) / (whole - part + PRIOR * (1 - expected)))


def statistics(part: TextSlice) -> np.ndarray:
    """One row of transformed statistics per document; all are finite, for empty texts too."""
    words = words_of(part, NON_BLANK, lower=True)
    count, size = np.diff(words.offsets), np.diff(part.offsets)
    symbol = _SYMBOL[part.data]
    pair = symbol & np.append(symbol[1:], False)[: len(symbol)]
    alphanumeric = np.append(0, np.cumsum(~symbol & NON_BLANK[part.data]))
    bare = alphanumeric[words.ends] == alphanumeric[words.starts]
    rows = row_ids(words.offsets)
    marks = np.sort(rows.astype(np.uint64) << np.uint64(40) | words.hashes >> np.uint64(24))
    first = np.append(True, marks[1:] != marks[:-1])[: len(marks)]
    distinct = np.bincount((marks[first] >> np.uint64(40)).astype(np.int64), minlength=part.rows)
    again = np.append(False, (words.hashes[1:] == words.hashes[:-1]) & (rows[1:] == rows[:-1]))[: len(rows)]
    flags = (_UPPER[part.data], _DIGIT[part.data], symbol, symbol & ~_PLAIN[part.data], pair)
    shares = [(_row_sums(flag, part.offsets), size) for flag in flags]
    shares += [(_row_sums(bare, words.offsets), count), (distinct, count), (_row_sums(again, words.offsets), count)]
    odds = [_log_odds(*share, expected) for share, expected in zip(shares, SHARES.values(), strict=True)]
    return np.column_stack([np.log(count + PRIOR), np.log((size + 6 * PRIOR) / (count + PRIOR)), *odds])


class Discriminant(NamedTuple):
    """Class means, inverted Cholesky factors of the covariances, and log weights; class 1 is the good one."""

    means: np.ndarray
    whiteners: np.ndarray
    offsets: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1."""
        logs = [
            offset - 0.5 * (((x - mean) @ whitener.T) ** 2).sum(axis=1)
            for mean, whitener, offset in zip(self.means, self.whiteners, self.offsets, strict=True)
        ]
        return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -500, 500)))


def discriminant(counts: np.ndarray, sums: np.ndarray, products: np.ndarray, shrinkage: float) -> Discriminant:
    """Fit from each class's row count, sums, and sums of products.

    A class without rows takes the mean and covariance of all rows.
    """
    total = max(counts.sum(), 1)
    means, whiteners, offsets = [], [], []
    for count, one, two in zip(counts, sums, products, strict=True):
        if not count:
            count, one, two = total, sums.sum(axis=0), products.sum(axis=0)
        mean = one / count
        covariance = two / count - np.outer(mean, mean)
        spread = np.diag(np.maximum(np.diag(covariance), 0)) + 1e-3 * np.eye(len(mean))
        factor = np.linalg.cholesky((1 - shrinkage) * covariance + shrinkage * spread + 1e-3 * np.eye(len(mean)))
        means.append(mean)
        whiteners.append(np.linalg.inv(factor))
        offsets.append(np.log((count + 1) / (total + 2)) - np.log(np.diag(factor)).sum())
    return Discriminant(np.array(means), np.array(whiteners), np.array(offsets))


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch.column("text")):
            values = statistics(part)
            column = pa.FixedSizeListArray.from_arrays(pa.array(values.ravel()), len(FEATURES)).cast(pa.list_(pa.float64()))
            yield with_columns(batch.slice(part.first_row, part.rows), drop=("text",), features=column)


def fit(measured: DataFrame, shrinkage: float = 0.1) -> Discriminant:
    """Fit on rows of ``features`` and ``good`` (0 or 1; others are left out).

    Every row counts: Spark sums values and products class by class.
    """
    size = len(FEATURES)
    x = [F.col("features")[i] for i in range(size)]
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    sums = [F.sum(value) for value in x] + [F.sum(x[i] * x[j]) for i, j in pairs]
    counts, ones, twos = np.zeros(2), np.zeros((2, size)), np.zeros((2, size, size))
    for row in measured.where("good in (0, 1)").groupBy("good").agg(F.count("*"), *sums).collect():
        kind = int(row[0])
        counts[kind], ones[kind] = row[1], row[2 : 2 + size]
        for (i, j), value in zip(pairs, row[2 + size :], strict=True):
            twos[kind, i, j] = twos[kind, j, i] = value
    return discriminant(counts, ones, twos, shrinkage)


def score_quality(
    docs: DataFrame, labels: DataFrame, threshold: float = 0.7, held_out: int | None = 2,
    id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
) -> DataFrame:
    """Score every document for quality, as ``labels`` marks it (``label_col`` 1 is good, 0 bad).

    Returns a row for each row of ``docs``: its id, ``held_out``, ``score``
    (0 to 1, higher is better) and ``predicted`` (1 from ``threshold`` on).
    Documents whose ``crc32(id as text) mod 4`` is ``held_out`` aren't learned
    from; None learns from all. Only the text is used for a score.

    Null and empty texts are scored like any other, as texts without words. Null
    ids and labels teach nothing. Without labels every score is one half.
    """
    source = keyed(docs, id_col, text_col).select("key", "id", "text")
    measured = source.mapInArrow(_measure, schema_with(source.drop("text"), "features array<double>")).checkpoint()
    fold = F.coalesce(F.crc32(F.col("id").cast("string")) % 4 == F.lit(-1 if held_out is None else held_out), F.lit(False))
    marks = labels.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{label_col}`").alias("good"))
    model = fit(measured.where(~fold).join(marks, "id"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                values = batch.column("features").flatten().to_numpy().reshape(batch.num_rows, -1)
                yield with_columns(batch, drop=("features",), score=pa.array(model.score(values)))

    scored = measured.mapInArrow(score, schema_with(measured.drop("features"), "score double"))
    return scored.select(
        F.col("id").alias(id_col), fold.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of each document, learned from the labelled three quarters."""
    return score_quality(read(spark, folder, "documents").select("doc_id", "text"), read(spark, folder, "labels"))
