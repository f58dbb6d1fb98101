"""Remove passages whose word windows occur more than once in a corpus.

Every run of a fixed number of words gets a Rabin-Karp hash, the hashes are
counted across the corpus, and the windows seen at least twice merge into
maximal intervals of words to remove.

Hashing all windows is cheap, but sending all of them is not: a corpus has
one per word. A first count of one short gram per stretch of windows rules
out most windows that cannot repeat, without losing any that do (see
``Anchors``), so only the others are counted in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docmirror.llm.arrays import NON_BLANK, Words, anchors_of, covered, ragged_ranges, rolling_sums, row_ids, span_hashes, text_slices, words_of
from docmirror.llm.documents import keyed, read, restored, schema_with, with_columns
from docmirror.llm.repeats import Entries, repeated_places

#: Words of the grams that are counted first; a window must be longer.
GRAM_WORDS = 8


def marked_items(cells: list[bytes | None], offsets: np.ndarray) -> np.ndarray:
    """Indices of the items that each row's packed numbers name."""
    numbers = [np.frombuffer(cell or b"", dtype=np.int32) for cell in cells]
    counts = np.array([len(n) for n in numbers], dtype=np.int64)
    if not counts.sum():
        return np.zeros(0, dtype=np.int64)
    items = np.concatenate(numbers).astype(np.int64)
    bases, limits = np.repeat(offsets[:-1], counts), np.repeat(offsets[1:], counts)
    return (items + bases)[items + bases < limits]


def join_words(data: np.ndarray, words: Words, kept: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's kept words joined by single spaces: bytes and row offsets."""
    rows = row_ids(words.offsets)[kept]
    starts, lengths = words.starts[kept], (words.ends - words.starts)[kept] + 1
    ends_row = np.append(rows[1:] != rows[:-1], True)[: len(rows)]
    source = ragged_ranges(starts, lengths)
    text = np.append(data, np.uint8(0x20))[source]
    separators = np.cumsum(lengths) - 1
    text[separators] = 0x20
    text = np.delete(text, separators[ends_row])
    sizes = np.bincount(rows, weights=lengths - ends_row, minlength=len(words.offsets) - 1).astype(np.int64)
    return text, np.append(0, np.cumsum(sizes))


def remove_repeated_windows(docs: DataFrame, window: int = 35, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Words left after every window of ``window`` words that occurs twice is removed.

    Returns the rows and columns of ``docs`` and, replacing columns of the same
    name, ``n_words``, ``n_removed``, ``removed`` (maximal removed intervals of
    word positions, ``end`` exclusive) and ``kept_text`` (kept words joined by
    one space). Words are runs of characters other than space and the control
    blanks. Windows stay within one row; two windows of the same row count as
    two, and so do those of repeated rows. Null and empty texts have no words,
    texts shorter than a window lose none, and an empty table gives an empty one.

    Equal windows always meet. Two different ones are taken for equal with a
    chance of 2**-64 a pair.
    """
    if window <= GRAM_WORDS:
        raise ValueError(f"a window needs more than {GRAM_WORDS} words")
    source = keyed(docs, id_col, text_col)

    def grams(batch: pa.RecordBatch) -> Iterator[Entries]:
        keys = batch.column("key").to_numpy()
        for part in text_slices(batch.column("text")):
            words = words_of(part, NON_BLANK, lower=False)
            anchors = anchors_of(words.hashes, words.offsets, window, GRAM_WORDS)
            rows = row_ids(anchors.offsets)
            yield anchors.gram, keys[part.first_row + rows], np.arange(len(rows)) - anchors.offsets[rows]

    def windows(batch: pa.RecordBatch) -> Iterator[Entries]:
        keys, cells = batch.column("key").to_numpy(), batch.column("places").to_pylist()
        for part in text_slices(batch.column("text")):
            words = words_of(part, NON_BLANK, lower=False)
            anchors = anchors_of(words.hashes, words.offsets, window, GRAM_WORDS)
            chosen = marked_items(cells[part.first_row : part.first_row + part.rows], anchors.offsets)
            starts = ragged_ranges(anchors.first[chosen], anchors.count[chosen])
            rows = np.repeat(row_ids(anchors.offsets)[chosen], anchors.count[chosen])
            hashes = span_hashes(rolling_sums(words.hashes), starts, starts + window)
            yield hashes, keys[part.first_row + rows], starts - words.offsets[rows]

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = batch.column("places").to_pylist()
            for part in text_slices(batch.column("text")):
                own = slice(part.first_row, part.first_row + part.rows)
                words = words_of(part, NON_BLANK, lower=False)
                starts = marked_items(cells[own], words.offsets)
                gone = covered(len(words.starts), starts, starts + window)
                yield _result(batch.slice(part.first_row, part.rows), part.data, words, gone)

    candidates = repeated_places(source.select("key", "text"), grams)
    repeated = repeated_places(source.join(candidates, "key"), windows)
    marked = source.join(repeated, "key", "left")
    results = "n_words long, n_removed long, removed array<struct<start:long,end:long>>, kept_text string"
    done = marked.mapInArrow(remove, schema_with(source, results))
    return restored(done, docs, ["n_words", "n_removed", "removed", "kept_text"], id_col, text_col)


def _result(batch: pa.RecordBatch, data: np.ndarray, words: Words, gone: np.ndarray) -> pa.RecordBatch:
    rows = row_ids(words.offsets)
    edge = np.append(True, (gone[1:] != gone[:-1]) | (rows[1:] != rows[:-1]))[: len(gone)]
    heads = np.flatnonzero(edge)
    tails = np.append(heads[1:], len(gone))[: len(heads)]
    spans = gone[heads]
    span_rows, base = rows[heads][spans], words.offsets[rows[heads][spans]]
    counts = np.bincount(span_rows, minlength=len(words.offsets) - 1)
    text, offsets = join_words(data, words, np.flatnonzero(~gone))
    return with_columns(
        batch,
        drop=("places",),
        n_words=pa.array(np.diff(words.offsets)),
        n_removed=pa.array(np.bincount(rows, weights=gone, minlength=len(words.offsets) - 1).astype(np.int64)),
        removed=pa.ListArray.from_arrays(
            pa.array(np.append(0, np.cumsum(counts)).astype(np.int32)),
            pa.StructArray.from_arrays([pa.array(heads[spans] - base), pa.array(tails[spans] - base)], names=["start", "end"]),
        ),
        kept_text=pa.Array.from_buffers(
            pa.string(), len(words.offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(text)]
        ),
    )


def repeated_word_windows(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document once repeated runs of 35 words are removed, as counts and a digest."""
    found = remove_repeated_windows(read(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
