"""Find benchmark passages in training documents with suffix arrays.

Every slice of the training texts is a shard with its own suffix array over
words. All suffixes of the benchmark items are located in it by binary search,
which gives the places where an item's words occur verbatim; each place is
then followed word by word to the end of its match. Documents never leave
their partition, so there is no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docmirror.llm.arrays import ALPHANUMERIC, Words, covered, ragged_ranges, row_ids, text_slices, words_of
from docmirror.llm.documents import keyed, read, restored, with_columns
from docmirror.llm.suffixes import multikey_sort

#: Bytes of benchmark text that one search carries to the executors.
ITEM_BYTES = 16 << 20
#: Bytes of training text in one suffix array.
SHARD_BYTES = 4 << 20


class Items(NamedTuple):
    """Benchmark suffixes to look for: word numbers, and where each item's windows start."""

    names: np.ndarray
    vocabulary: np.ndarray
    tokens: np.ndarray
    ends: np.ndarray
    start: np.ndarray
    size: np.ndarray
    item: np.ndarray


def index_items(names: list[str | None], texts: list[str | None], window: int) -> Items:
    """Number the words of the items; a window is ``window`` words, or a whole shorter item."""
    hashes, offsets = [np.zeros(0, dtype=np.uint64)], [np.zeros(1, dtype=np.int64)]
    for part in text_slices(pa.array(texts, pa.string())):
        words = words_of(part, ALPHANUMERIC, lower=True)
        hashes.append(words.hashes)
        offsets.append(words.offsets[1:] + offsets[-1][-1])
    bounds = np.concatenate(offsets)
    vocabulary, tokens = np.unique(np.concatenate(hashes), return_inverse=True)
    lengths = np.diff(bounds)
    windows = np.where(lengths > 0, np.maximum(lengths - window, 0) + 1, 0)
    item = np.repeat(np.arange(len(lengths)), windows)
    return Items(
        np.array(names, dtype=object), vocabulary, np.append(tokens + 1, np.zeros(window)).astype(np.int64),
        bounds[1:], ragged_ranges(bounds[:-1], windows), np.minimum(lengths, window)[item], item,
    )


class Matches(NamedTuple):
    """Verbatim occurrences: word position in the shard, benchmark suffix, and length of the match."""

    position: np.ndarray
    suffix: np.ndarray
    length: np.ndarray


def _number(words: Words, items: Items) -> tuple[np.ndarray, np.ndarray]:
    """Each word's number in the items' vocabulary (0 if none), and how many known words its row has from it on."""
    at = np.searchsorted(items.vocabulary, words.hashes)
    at[at == len(items.vocabulary)] = 0
    known = items.vocabulary[at] == words.hashes
    stops = np.union1d(np.flatnonzero(~known), words.offsets[1:])
    positions = np.flatnonzero(known)
    reach = np.zeros(len(known), dtype=np.int64)
    reach[positions] = stops[np.searchsorted(stops, positions, side="right")] - positions
    return np.where(known, at + 1, 0), reach


def search(words: Words, items: Items, window: int) -> Matches:
    """Locate every benchmark suffix in the suffix array of a shard."""
    none = np.zeros(0, dtype=np.int64)
    if not len(words.hashes) or not len(items.start):
        return Matches(none, none, none)
    tokens, reach = _number(words, items)
    padded = np.append(tokens, np.zeros(window, dtype=np.int64))

    def token_at(suffixes: np.ndarray, level: int) -> np.ndarray:
        # an unknown word or the end of the row ends a suffix
        return np.where(level < reach[suffixes], padded[suffixes + level], 0)

    # suffixes too short for any window are left out of the array
    suffixes = np.flatnonzero(reach >= items.size.min())
    if not len(suffixes):
        return Matches(none, none, none)
    suffixes = suffixes[multikey_sort(token_at, suffixes, window)[0]]

    def order_of(suffix: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """-1, 0 or 1: the suffix comes before the wanted window, begins with it, or comes after it."""
        sign = np.zeros(len(suffix), dtype=np.int8)
        undecided = np.arange(len(suffix))
        for level in range(window):
            undecided = undecided[level < items.size[wanted[undecided]]]
            have, want = token_at(suffix[undecided], level), items.tokens[items.start[wanted[undecided]] + level]
            sign[undecided] = np.sign(have - want)
            undecided = undecided[have == want]
        return sign

    def bound(past: bool) -> np.ndarray:
        """For every window, the first suffix that begins with it or comes after; or, with ``past``, that comes after."""
        low, high = np.zeros(len(items.start), dtype=np.int64), np.full(len(items.start), len(suffixes))
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            below = order_of(suffixes[middle], active) < (1 if past else 0)
            low[active[below]] = middle[below] + 1
            high[active[~below]] = middle[~below]
        return low

    left = bound(past=False)
    found = bound(past=True) - left
    position, suffix = suffixes[ragged_ranges(left, found)], np.repeat(np.arange(len(found)), found)
    length = items.size[suffix].copy()
    growing = np.arange(len(position))
    while len(growing):
        here, there = position[growing] + length[growing], items.start[suffix[growing]] + length[growing]
        inside = (length[growing] < reach[position[growing]]) & (there < items.ends[items.item[suffix[growing]]])
        growing, here, there = growing[inside], here[inside], there[inside]
        growing = growing[tokens[here] == items.tokens[there]]
        length[growing] += 1
    return Matches(position, suffix, length)


_STATE = {
    "n_words": "long",
    "n_hit": "long",
    "hit_words": "binary",
    "items": "array<string>",
    "longest": "struct<item_id:string,position:long,words:long>",
}


def _marker(items: Items, window: int):
    """Adds one block of items to what is known of each document."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column("text"), limit=SHARD_BYTES):
                words = words_of(part, ALPHANUMERIC, lower=True)
                found = search(words, items, window)
                hit = covered(len(words.starts), found.position, found.position + items.size[found.suffix])
                own = batch.slice(part.first_row, part.rows)
                names = [set(x or ()) for x in own.column("items").to_pylist()]
                longest = own.column("longest").to_pylist()
                rows = row_ids(words.offsets)[found.position]
                best = np.lexsort((found.position, -found.length, rows))
                for at in best[np.append(True, rows[best][1:] != rows[best][:-1])[: len(best)]]:
                    row = rows[at]
                    if longest[row] is None or longest[row]["words"] < found.length[at]:
                        place = int(found.position[at] - words.offsets[row])
                        longest[row] = {"item_id": items.names[items.item[found.suffix[at]]], "position": place, "words": int(found.length[at])}
                for row, item in np.unique(np.stack([rows, items.item[found.suffix]]), axis=1).T:
                    if items.names[item] is not None:
                        names[row].add(items.names[item])
                cells = []
                for row, before in enumerate(own.column("hit_words").to_pylist()):
                    bits = np.packbits(hit[words.offsets[row] : words.offsets[row + 1]])
                    cells.append((bits | np.frombuffer(before, np.uint8) if before else bits).tobytes())
                yield with_columns(
                    own,
                    drop=("n_words", "n_hit", "hit_words", "items", "longest"),
                    n_words=pa.array(np.diff(words.offsets)),
                    n_hit=pa.array([int(np.bitwise_count(np.frombuffer(cell, np.uint8)).sum()) for cell in cells], pa.int64()),
                    hit_words=pa.array(cells, pa.binary()),
                    items=pa.array([sorted(x) for x in names], pa.list_(pa.string())),
                    longest=pa.array(longest, pa.struct([("item_id", pa.string()), ("position", pa.int64()), ("words", pa.int64())])),
                )

    return mark


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, id_col: str = "doc_id", text_col: str = "text",
    item_id_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """Mark the words of documents that lie in a verbatim passage of a benchmark item.

    Words are runs of letters, digits and non-ASCII characters, with A-Z in
    lower case. A passage is ``window`` consecutive words of an item, or all
    words of an item with fewer. Returns the rows and columns of ``docs`` and,
    replacing columns of the same name, ``n_words``, ``n_hit`` (words inside a
    passage), ``items`` (ids of the items with passages in the document, sorted
    as strings), ``longest`` (the longest match: item, word position, words)
    and ``contaminated``.

    Null and empty texts have no words, and null or empty items no passages.
    An item without id counts in ``n_hit`` but isn't listed; items that share
    an id are listed once. An empty table gives an empty one.

    Items are carried to the executors in blocks of bounded size, one after
    another over the same stream of documents, so a benchmark may be of any size.
    """
    source = keyed(docs, id_col, text_col).drop("key")
    tests = benchmark.select(F.col(f"`{item_id_col}`").cast("string").alias("name"), F.col(f"`{item_text_col}`").alias("text"))
    size = tests.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(-(-size // ITEM_BYTES), 1)
    marked = source.select("*", *(F.lit(None).cast(kind).alias(name) for name, kind in _STATE.items()))
    for block in range(blocks):
        rows = tests.where(F.pmod(F.xxhash64("name", "text"), F.lit(blocks)) == block).collect()
        items = index_items([r["name"] for r in rows], [r["text"] for r in rows], window)
        marked = marked.mapInArrow(_marker(items, window), marked.schema)
    return restored(marked.withColumn("contaminated", F.col("n_hit") > 0), docs, ["n_words", "n_hit", "items", "longest", "contaminated"], id_col, text_col)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in ten-word passages of benchmark items, and of which items."""
    found = find_contamination(read(spark, folder, "documents").select("doc_id", "text"), read(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated",
    )
