"""Remove long strings that already occurred earlier in a corpus, by sorted suffixes.

Suffixes are range-partitioned by their leading bytes at sampled splitters,
each bucket sorts its own by multikey sorting, and neighbours that agree over
the full length are repeats; the earliest stays.

Sorting every suffix of a corpus would multiply it a hundredfold. Instead each
string of the given length is looked up by the suffix at its anchor (see
``Anchors``): a suffix travels once, with the text of all strings it stands
for, and only where the gram at the anchor occurs twice at all. Splitters fall
between different grams, so equal strings never part. A gram so frequent that
it would fill several buckets is split further: its strings then travel one by
one, ranged by their own leading bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docmirror.llm.arrays import anchors_of, byte_codes, covered, ragged_ranges, rolling_sums, row_ids, span_hashes, text_slices
from docmirror.llm.documents import keyed, read, restored, schema_with, with_columns
from docmirror.llm.repeated_windows import marked_items
from docmirror.llm.repeats import PLACED, Entries, binaries, by_bucket, by_document, joined, partition_count, repeated_places
from docmirror.llm.suffixes import multikey_sort

#: Bytes of the grams at anchors.
GRAM_BYTES = 25
#: Suffixes sampled to place the splitters, for each bucket.
SAMPLES_PER_BUCKET = 50
#: Buckets that a task sorts one after another, so that it holds little at once.
BUCKETS_PER_TASK = 4
#: Strings compared within a task before they are sent on, and bytes of the texts that hold them.
_FLUSH, _FLUSH_BYTES = 1 << 20, 1 << 22

_RECORDS = "bucket int, texts binary, counts binary, keys binary, ids binary, starts binary, known_keys binary, known_places binary"


class Splitters(NamedTuple):
    """Bounds between buckets, for anchor grams and for whole strings of the grams in ``hot``."""

    grams: np.ndarray
    hot: np.ndarray
    strings: np.ndarray


class _Runs(NamedTuple):
    """Consecutive string starts with one anchor: where they begin in ``data`` and in their row."""

    data: np.ndarray
    first: np.ndarray
    count: np.ndarray
    anchor: np.ndarray
    key: np.ndarray
    id: np.ndarray
    start: np.ndarray


def _candidate_runs(batch: pa.RecordBatch, length: int) -> Iterator[_Runs]:
    keys, ids = batch.column("key").to_numpy(), batch.column("id").cast(pa.int64())
    ids = ids.fill_null(np.iinfo(np.int64).max).to_numpy()
    cells = batch.column("places").to_pylist()
    for part in text_slices(batch.column("text")):
        anchors = anchors_of(byte_codes(part.data), part.offsets, length, GRAM_BYTES)
        chosen = marked_items(cells[part.first_row : part.first_row + part.rows], anchors.offsets)
        rows = row_ids(anchors.offsets)[chosen]
        first = anchors.first[chosen]
        yield _Runs(
            part.data, first, anchors.count[chosen], anchors.position[chosen],
            keys[part.first_row + rows], ids[part.first_row + rows], first - part.offsets[rows],
        )


def _strings(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Fixed-length byte strings at ``starts``."""
    view = np.lib.stride_tricks.sliding_window_view(data, length)
    return np.ascontiguousarray(view[starts]).view(f"S{length}").ravel()


def _together(waiting: list[_Runs]) -> _Runs:
    """One text buffer with all runs, earliest document and start first."""
    sizes = [len(r.data) for r in waiting]
    shifts = np.repeat(np.append(0, np.cumsum(sizes))[:-1], [len(r.first) for r in waiting])
    joint = [np.concatenate(column) for column in zip(*waiting, strict=True)]
    joint[1], joint[3] = joint[1] + shifts, joint[3] + shifts
    order = np.lexsort((joint[6], joint[5]))
    return _Runs(joint[0], *(column[order] for column in joint[1:]))


def _spans(keys: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Merge string starts, in order, into packed spans ``start << 32 | end`` of their documents."""
    heads = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]) | (starts[1:] != starts[:-1] + 1))[: len(keys)])
    tails = np.append(heads[1:], len(keys))[: len(heads)] - 1
    return keys[heads], starts[heads] << 32 | (starts[tails] + length)


def _pack(waiting: list[_Runs], length: int, count: int, splitters: Splitters) -> pa.RecordBatch:
    runs = _together(waiting)
    run = np.repeat(np.arange(len(runs.first)), runs.count)
    shift = ragged_ranges(np.zeros(len(runs.first)), runs.count)
    at, start = runs.first[run] + shift, runs.start[run] + shift
    hashes = span_hashes(rolling_sums(byte_codes(runs.data)), at, at + length)
    order = np.argsort(hashes, kind="stable")
    first = np.append(True, hashes[order][1:] != hashes[order][:-1])
    leader = order[np.flatnonzero(first)[np.cumsum(first) - 1]]
    later = np.zeros(len(run), dtype=bool)
    later[order] = (runs.id[run[order]] != runs.id[run[leader]]) | (start[order] != start[leader])
    left = np.zeros(len(run), dtype=bool)
    left[order[first]] = True

    known_keys, known_places = _spans(runs.key[run[later]], start[later], length)
    known_bounds, (known_keys, known_places) = by_bucket(known_keys.view(np.uint64) % np.uint64(count), count, known_keys, known_places)

    # what is left of each run, in pieces of consecutive strings
    grams = _strings(runs.data, runs.anchor, GRAM_BYTES)
    hot = np.isin(grams, splitters.hot) if len(splitters.hot) else np.zeros(len(grams), dtype=bool)
    kept = np.flatnonzero(left)
    heads = np.append(True, (np.diff(kept) != 1) | (run[kept][1:] != run[kept][:-1])) | hot[run[kept]]
    pieces = kept[heads]
    counts = np.diff(np.append(np.flatnonzero(heads), len(kept)))
    owner = run[pieces]
    buckets = np.searchsorted(splitters.grams, grams[owner], side="right")
    alone = hot[owner]
    if alone.any():
        buckets[alone] = np.searchsorted(splitters.strings, _strings(runs.data, at[pieces[alone]], length), side="right")
    bounds, (pieces, counts, owner) = by_bucket(buckets, count, pieces, counts, owner)
    sizes = counts + length - 1
    texts = runs.data[ragged_ranges(at[pieces], sizes)]
    return pa.record_batch(
        [
            pa.array(np.arange(count, dtype=np.int32)),
            binaries(texts, np.append(0, np.cumsum(sizes))[bounds]),
            binaries(counts.astype(np.int32), bounds),
            binaries(runs.key[owner], bounds), binaries(runs.id[owner], bounds), binaries(start[pieces], bounds),
            binaries(known_keys, known_bounds), binaries(known_places, known_bounds),
        ],
        names=["bucket", "texts", "counts", "keys", "ids", "starts", "known_keys", "known_places"],
    )


def repeats_in_bucket(
    texts: np.ndarray, counts: np.ndarray, ids: np.ndarray, starts: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort a bucket's suffixes; give the run and shift of each string that is not the earliest of its kind."""
    bases = np.append(0, np.cumsum(counts.astype(np.int64) + length - 1))[:-1]
    earliest = np.lexsort((starts, ids))
    run = np.repeat(earliest, counts[earliest])
    shift = ragged_ranges(np.zeros(len(counts)), counts[earliest])
    padded = np.append(texts, np.zeros(8, dtype=np.uint8))
    words = np.ndarray(shape=(len(padded) - 7,), dtype=">u8", buffer=padded, strides=(1,))

    def token_at(suffixes: np.ndarray, level: int) -> np.ndarray:
        # the last token overlaps the one before it, so none reads past the string
        return words[suffixes + min(8 * level, length - 8)].astype(np.uint64)

    order, new = multikey_sort(token_at, bases[run] + shift, -(-length // 8))
    leader = order[np.flatnonzero(new)[np.cumsum(new) - 1]]
    later = (ids[run[order]] != ids[run[leader]]) | ((starts[run] + shift)[order] != (starts[run] + shift)[leader])
    found = np.sort(order[later])
    return run[found], shift[found]


def _repeats_of(rows: list[dict[str, bytes]], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Document keys and packed spans of all repeats in a bucket, those known before it included."""

    def column(name: str, dtype: type) -> np.ndarray:
        return joined((row[name] for row in rows), dtype)

    keys, starts = column("keys", np.int64), column("starts", np.int64)
    known_keys, known_places = column("known_keys", np.int64), column("known_places", np.int64)
    if not len(keys):
        return known_keys, known_places
    run, shift = repeats_in_bucket(column("texts", np.uint8), column("counts", np.int32), column("ids", np.int64), starts, length)
    found_keys, found_places = _spans(keys[run], starts[run] + shift, length)
    return np.append(found_keys, known_keys), np.append(found_places, known_places)


def remove_repeated_strings(docs: DataFrame, length: int = 100, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Bytes left after removing every string of ``length`` bytes that also starts earlier.

    Earlier means in a row with a smaller id, or in the same row before. Texts
    count as UTF-8 bytes, strings stay within one row and may overlap, and all
    are judged on the input. Returns the rows and columns of ``docs`` and,
    replacing columns of the same name, ``n_bytes``, ``n_removed``, ``removed``
    (maximal removed runs of bytes, ``end`` exclusive) and ``kept_bytes``.

    Ids are integers; a null id comes after all others. Rows equal in id and
    text count as one, so neither is removed for the other. Null and empty texts have no
    bytes, texts shorter than ``length`` lose none, and an empty table gives
    an empty one.
    """
    if length <= GRAM_BYTES:
        raise ValueError(f"strings need more than {GRAM_BYTES} bytes")
    source = keyed(docs, id_col, text_col)
    tasks = partition_count(docs)
    count = tasks * BUCKETS_PER_TASK

    def grams(batch: pa.RecordBatch) -> Iterator[Entries]:
        keys = batch.column("key").to_numpy()
        for part in text_slices(batch.column("text")):
            anchors = anchors_of(byte_codes(part.data), part.offsets, length, GRAM_BYTES)
            rows = row_ids(anchors.offsets)
            yield anchors.gram, keys[part.first_row + rows], np.arange(len(rows)) - anchors.offsets[rows]

    # cut here: the splitters are sampled from the candidates before they are used
    candidates = repeated_places(source.select("key", "text"), grams).checkpoint()
    splitters = _sampled_splitters(source, candidates, length, count)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[_Runs] = []
        for batch in batches:
            for runs in _candidate_runs(batch, length):
                if len(runs.first):
                    waiting.append(runs)
                if sum(int(r.count.sum()) for r in waiting) >= _FLUSH or sum(len(r.data) for r in waiting) >= _FLUSH_BYTES:
                    yield _pack(waiting, length, count, splitters)
                    waiting = []
        if waiting:
            yield _pack(waiting, length, count, splitters)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buckets: dict[int, list[dict[str, bytes]]] = {}
        for batch in batches:
            for row in batch.to_pylist():
                buckets.setdefault(row["bucket"], []).append(row)
        while buckets:
            keys, places = _repeats_of(buckets.popitem()[1], length)
            if len(keys):
                bounds, (keys, places) = by_bucket(keys.view(np.uint64) % np.uint64(tasks), tasks, keys, places)
                yield pa.record_batch(
                    [pa.array(np.arange(tasks, dtype=np.int32)), binaries(keys, bounds), binaries(places, bounds)],
                    names=["bucket", "keys", "places"],
                )

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = batch.column("places").to_pylist()
            for part in text_slices(batch.column("text")):
                own = cells[part.first_row : part.first_row + part.rows]
                yield _result(batch.slice(part.first_row, part.rows), part.data, part.offsets, own)

    sent = source.join(candidates, "key").mapInArrow(send, _RECORDS).repartitionById(tasks, "bucket")
    repeated = by_document(sent.mapInArrow(compare, PLACED), tasks, np.int64)
    results = "n_bytes long, n_removed long, removed array<struct<start:long,end:long>>, kept_bytes binary"
    done = source.join(repeated, "key", "left").mapInArrow(remove, schema_with(source, results))
    return restored(done, docs, ["n_bytes", "n_removed", "removed", "kept_bytes"], id_col, text_col)


def _sampled_splitters(source: DataFrame, candidates: DataFrame, length: int, count: int) -> Splitters:
    """Place bucket bounds at even steps through a sample of the candidate suffixes.

    The sample grows with the number of buckets only; it steers the balance of
    the buckets, never what is found.
    """
    total = candidates.agg(F.sum(F.length("places") / 4)).first()[0] or 0
    wanted = SAMPLES_PER_BUCKET * count
    share = min(1.0, wanted / max(total, 1))
    per_row = 20  # suffixes from one document at most, so that a long one doesn't fill the sample

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for runs in _candidate_runs(batch, length):
                picked = np.flatnonzero(np.random.default_rng(7).random(len(runs.first)) < max(share * 8, 1 / per_row))
                if len(picked):
                    grams = _strings(runs.data, runs.anchor[picked], GRAM_BYTES)
                    strings = _strings(runs.data, runs.first[picked], length)
                    yield pa.record_batch([pa.array(list(grams), pa.binary()), pa.array(list(strings), pa.binary())], names=["gram", "string"])

    modulus = max(int(1 / max(share * 4, 1e-9)), 1)
    chosen = candidates.where(F.pmod(F.xxhash64("key"), F.lit(modulus)) == 0)
    rows = source.join(chosen, "key").mapInArrow(sample, "gram binary, string binary").limit(4 * wanted).collect()
    if not rows:
        none = np.zeros(0, dtype="S1")
        return Splitters(none, none, none)
    grams = np.sort(np.array([bytes(r["gram"]) for r in rows], dtype=f"S{GRAM_BYTES}"))
    bounds = grams[np.linspace(0, len(grams), count + 1).astype(int)[1:-1]]
    same = bounds[1:][bounds[1:] == bounds[:-1]]
    hot = np.unique(same)
    strings = np.sort(np.array([bytes(r["string"]) for r in rows if np.bytes_(r["gram"]) in set(hot.tolist())] or [b""], dtype=f"S{length}"))
    return Splitters(np.unique(bounds), hot, np.unique(strings[np.linspace(0, len(strings), count + 1).astype(int)[1:-1]]))


def _result(batch: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray, cells: list[bytes | None]) -> pa.RecordBatch:
    places = [np.frombuffer(cell or b"", dtype=np.int64) for cell in cells]
    bases = np.repeat(offsets[:-1], [len(p) for p in places])
    spans = np.concatenate(places) if places else np.zeros(0, dtype=np.int64)
    gone = covered(len(data), (spans >> 32) + bases, (spans & 0xFFFFFFFF) + bases)
    breaks = np.zeros(len(data) + 1, dtype=bool)
    breaks[offsets] = True
    heads = np.flatnonzero(gone & (breaks[:-1] | ~np.append(False, gone[:-1])[: len(gone)]))
    tails = np.flatnonzero(gone & (breaks[1:] | ~np.append(gone[1:], False)[: len(gone)])) + 1
    rows = np.searchsorted(offsets, heads, side="right") - 1
    removed = np.append(0, np.cumsum(gone))[offsets]
    kept = offsets - removed
    counts = np.bincount(rows, minlength=len(cells))
    return with_columns(
        batch,
        drop=("places",),
        n_bytes=pa.array(np.diff(offsets)),
        n_removed=pa.array(np.diff(removed)),
        removed=pa.ListArray.from_arrays(
            pa.array(np.append(0, np.cumsum(counts)).astype(np.int32)),
            pa.StructArray.from_arrays([pa.array(heads - offsets[rows]), pa.array(tails - offsets[rows])], names=["start", "end"]),
        ),
        kept_bytes=binaries(data[~gone], kept),
    )


def repeated_byte_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document once 100-byte strings seen earlier are removed, as counts and a digest."""
    found = remove_repeated_strings(read(spark, folder, "documents").select("doc_id", "text"))
    return found.select(
        "doc_id", "n_bytes", "n_removed", F.size("removed").cast("long").alias("n_spans"), F.sha2("kept_bytes", 256).alias("kept_sha256")
    )
