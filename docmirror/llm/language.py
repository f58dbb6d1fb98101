"""Language identification: multinomial naive Bayes over hashed character n-grams.

Counting runs over every labelled document and leaves one row per language
and n-gram bucket, so the log-probability matrix has a fixed number of rows.
It travels with the scoring function; a batch looks up all its n-grams at once
and adds them up by document.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docmirror.llm.arrays import TextSlice, row_ids, text_slices
from docmirror.llm.documents import read, schema_with, with_columns

#: Rows of the probability matrix.
BUCKETS = 1 << 15
#: Lengths of the n-grams in characters.
SIZES = (2, 3)

_PLAIN_CHARACTERS = 0x20000


def _letter_codes() -> np.ndarray:
    """Lower-case code of each letter, and 0 for all other characters."""
    codes = np.zeros(_PLAIN_CHARACTERS, dtype=np.uint32)
    for code in range(_PLAIN_CHARACTERS):
        letter = chr(code)
        if letter.isalpha():
            small = letter.lower()
            codes[code] = ord(small) if len(small) == 1 else code
    return codes


_LETTERS = _letter_codes()


def _letters(part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """Letter codes of a slice, one per character, and each row's range of them."""
    starts = (part.data & 0xC0) != 0x80
    offsets = np.append(0, np.cumsum(starts))[part.offsets]
    points = np.frombuffer(part.data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), dtype=np.uint32)
    codes = _LETTERS[np.minimum(points, _PLAIN_CHARACTERS - 1)]
    beyond = np.flatnonzero(points >= _PLAIN_CHARACTERS)
    if len(beyond):
        rare, places = np.unique(points[beyond], return_inverse=True)
        codes[beyond] = np.where([chr(point).isalpha() for point in rare], rare, 0)[places]
    return codes, offsets


def gram_buckets(part: TextSlice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets and rows of all n-grams with letters, and the number of letters of each row."""
    letters, offsets = _letters(part)
    rows = row_ids(offsets)
    found, owners = [], []
    for size in SIZES:
        count = len(letters) - size + 1
        if count <= 0:
            continue
        hashed = np.full(count, size, dtype=np.uint32)
        some = np.zeros(count, dtype=bool)
        for at in range(size):
            hashed = (hashed ^ letters[at : at + count]) * np.uint32(0x9E3779B1)
            hashed ^= hashed >> np.uint32(15)
            some |= letters[at : at + count] > 0
        whole = some & (rows[:count] == rows[size - 1 :])
        found.append(hashed[whole] % BUCKETS)
        owners.append(rows[:count][whole])
    amount = np.diff(np.append(0, np.cumsum(letters > 0))[offsets])
    if not found:
        return np.zeros(0, np.uint32), np.zeros(0, np.int64), amount
    return np.concatenate(found), np.concatenate(owners), amount


class LanguageModel(NamedTuple):
    """Languages, the log probability of each bucket in each, and their log shares."""

    languages: list[str]
    log_bucket: np.ndarray
    log_share: np.ndarray

    def predict(self, part: TextSlice) -> tuple[list[str], np.ndarray]:
        """Language and probability of every row; ``und`` without letters or without a model."""
        buckets, rows, letters = gram_buckets(part)
        if not self.languages:
            return ["und"] * part.rows, np.zeros(part.rows)
        totals = np.column_stack([np.bincount(rows, weights=column[buckets], minlength=part.rows) for column in self.log_bucket]) + self.log_share
        best = totals.argmax(axis=1)
        share = 1 / np.exp(totals - totals.max(axis=1, keepdims=True)).sum(axis=1)
        return [self.languages[b] if n else "und" for b, n in zip(best, letters, strict=True)], np.where(letters > 0, share, 0.0)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bucket counts of the whole partition by language; bucket -1 counts its documents."""
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        names = np.array(batch.column("lang").to_pylist(), dtype=object)
        for part in text_slices(batch.column("text")):
            buckets, rows, _ = gram_buckets(part)
            known, codes = np.unique(names[part.first_row : part.first_row + part.rows], return_inverse=True)
            counts = np.bincount(codes[rows] * BUCKETS + buckets, minlength=len(known) * BUCKETS).reshape(len(known), BUCKETS)
            for name, row, documents in zip(known, counts, np.bincount(codes), strict=True):
                totals[name] = totals.get(name, 0) + np.append(row, documents)
    for name, row in totals.items():
        seen = np.flatnonzero(row)
        yield pa.record_batch(
            [pa.array([name] * len(seen), pa.string()), pa.array(np.where(seen == BUCKETS, -1, seen).astype(np.int32)), pa.array(row[seen])],
            names=["lang", "bucket", "n"],
        )


def fit(labelled: DataFrame, smoothing: float = 0.5) -> LanguageModel:
    """Count all rows of ``lang`` and ``text`` and turn the counts into smoothed log probabilities."""
    counts = labelled.mapInArrow(_count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    names, codes = np.unique(np.array(counts["lang"].to_pylist(), dtype=object), return_inverse=True)
    table = np.zeros((len(names), BUCKETS + 1))
    table[codes, counts["bucket"].to_numpy()] = counts["n"].to_numpy()
    buckets, documents = table[:, :-1] + smoothing, table[:, -1] + 1
    return LanguageModel(list(names), np.log(buckets / buckets.sum(axis=1, keepdims=True)), np.log(documents / documents.sum()))


def identify_languages(
    docs: DataFrame, held_out: int | None = 2, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang"
) -> DataFrame:
    """Predict the language of every document from its text alone.

    Returns a row for each row of ``docs``: its id, ``held_out``, ``lang_pred``
    (a language seen in ``lang_col``, or ``und`` for a text without letters)
    and ``score`` (its probability, 0 for ``und``). Documents whose
    ``crc32(id as text) mod 4`` is ``held_out`` aren't learned from; None
    learns from all. Null texts have no letters, and null languages teach
    nothing; if no document teaches, every prediction is ``und``.
    """
    source = docs.select(
        F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").cast("string").alias("text"), F.col(f"`{lang_col}`").cast("string").alias("lang")
    )
    fold = F.coalesce(F.crc32(F.col("id").cast("string")) % 4 == F.lit(-1 if held_out is None else held_out), F.lit(False))
    model = fit(source.where(~fold & F.col("lang").isNotNull()).select("lang", "text"))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column("text")):
                languages, scores = model.predict(part)
                yield with_columns(batch.slice(part.first_row, part.rows), drop=("text",), lang_pred=pa.array(languages, pa.string()), score=pa.array(scores))

    plain = source.select("id", "text")
    predicted = plain.mapInArrow(predict, schema_with(plain.drop("text"), "lang_pred string, score double"))
    return predicted.select(F.col("id").alias(id_col), fold.alias("held_out"), "lang_pred", "score")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of each document, learned from the three quarters not held out."""
    return identify_languages(read(spark, folder, "documents").select("doc_id", "text", "lang"))
