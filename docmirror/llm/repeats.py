"""Find hashes that occur more than once anywhere, and say where.

Every entry is a hash with its place: a document key and a number within the
document. Entries travel packed, one row of binary columns per task batch and
bucket, so hundreds of millions of them cost bytes rather than rows.

A hash held by a large share of all documents stays cheap: a batch that holds
it twice already knows the answer for its own places and sends the hash only
once, so a bucket gets at most one entry per hash and batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: A batch's entries: 64-bit hashes, document keys and numbers within the document.
Entries = tuple[np.ndarray, np.ndarray, np.ndarray]

_HASHED = "bucket int, hashes binary, keys binary, places binary, known_keys binary, known_places binary"
PLACED = "bucket int, keys binary, places binary"
FOUND = "key long, places binary"

_KNOWN = np.int32(-1)
#: Entries collected before they are packed and sent.
_FLUSH = 1 << 20


def partition_count(df: DataFrame) -> int:
    """Buckets of an exchange: the session's shuffle partitions."""
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)


def binaries(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A binary column whose row ``i`` holds ``values[bounds[i]:bounds[i + 1]]``."""
    values = np.ascontiguousarray(values)
    offsets = (bounds * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(values)])


def joined(rows: Iterable[bytes], dtype: type) -> np.ndarray:
    """The numbers of all binary cells, one after another."""
    return np.frombuffer(b"".join(rows), dtype=dtype)


def by_bucket(buckets: np.ndarray, count: int, *columns: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Reorder columns by bucket; gives the bounds of each bucket."""
    order = np.argsort(buckets.astype(np.uint16 if count < 1 << 16 else np.uint32), kind="stable")
    bounds = np.zeros(count + 1, dtype=np.int64)
    np.cumsum(np.bincount(buckets.astype(np.int64), minlength=count), out=bounds[1:])
    return bounds, [column[order] for column in columns]


def shared(ordered: np.ndarray) -> np.ndarray:
    """Which items of a sorted array equal a neighbour."""
    same = ordered[1:] == ordered[:-1]
    return (np.append(same, False) | np.append(False, same))[: len(ordered)]


def _pack(count: int, entries: list[Entries]) -> pa.RecordBatch:
    hashes, keys, places = (np.concatenate(column) for column in zip(*entries, strict=True))
    order = np.argsort(hashes)
    hashes, keys, places = hashes[order], keys[order], places[order].astype(np.int32)
    known = shared(hashes)
    first = np.append(True, hashes[1:] != hashes[:-1]) if len(hashes) else known
    sent = np.where(known, _KNOWN, places)[first]
    n = np.uint64(count)
    bounds, (h, k, p) = by_bucket(hashes[first] % n, count, hashes[first], np.where(sent == _KNOWN, 0, keys[first]), sent)
    known_bounds, (kk, kp) = by_bucket(keys[known].view(np.uint64) % n, count, keys[known], places[known])
    return pa.record_batch(
        [
            pa.array(np.arange(count, dtype=np.int32)),
            binaries(h, bounds), binaries(k, bounds), binaries(p, bounds),
            binaries(kk, known_bounds), binaries(kp, known_bounds),
        ],
        names=["bucket", "hashes", "keys", "places", "known_keys", "known_places"],
    )


def repeated_places(df: DataFrame, entries_of: Callable[[pa.RecordBatch], Iterator[Entries]]) -> DataFrame:
    """Places whose hash occurs at two places or more, as one row per document key.

    ``entries_of`` turns a batch of ``df`` into entries. ``places`` holds the
    distinct numbers of a document in order, as 32-bit integers.
    """
    count = partition_count(df)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[Entries] = []
        for batch in batches:
            for entries in entries_of(batch):
                waiting.append(entries)
                if sum(len(e[0]) for e in waiting) >= _FLUSH:
                    yield _pack(count, waiting)
                    waiting = []
        if waiting:
            yield _pack(count, waiting)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns: dict[str, list[bytes]] = {name: [] for name in ("hashes", "keys", "places", "known_keys", "known_places")}
        for batch in batches:
            for name, cells in columns.items():
                cells.extend(batch.column(name).to_pylist())
        hashes = joined(columns.pop("hashes"), np.uint64)
        order = np.argsort(hashes)
        keys, places = joined(columns.pop("keys"), np.int64)[order], joined(columns.pop("places"), np.int32)[order]
        found = shared(hashes[order]) & (places != _KNOWN)
        keys = np.concatenate([keys[found], joined(columns.pop("known_keys"), np.int64)])
        places = np.concatenate([places[found], joined(columns.pop("known_places"), np.int32)])
        if len(keys):
            bounds, (keys, places) = by_bucket(keys.view(np.uint64) % np.uint64(count), count, keys, places)
            yield pa.record_batch(
                [pa.array(np.arange(count, dtype=np.int32)), binaries(keys, bounds), binaries(places, bounds)],
                names=["bucket", "keys", "places"],
            )

    hashed = df.mapInArrow(send, _HASHED).repartitionById(count, "bucket")
    return by_document(hashed.mapInArrow(compare, PLACED), count, np.int32)


def by_document(placed: DataFrame, count: int, dtype: type) -> DataFrame:
    """Gather packed places, bucketed by document key, into one row per document.

    Each row holds the distinct places of one document, in order, as ``dtype``.
    """

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys_in: list[bytes] = []
        places_in: list[bytes] = []
        for batch in batches:
            keys_in.extend(batch.column("keys").to_pylist())
            places_in.extend(batch.column("places").to_pylist())
        keys, places = joined(keys_in, np.int64), joined(places_in, dtype)
        if not len(keys):
            return
        order = np.lexsort((places, keys))
        keys, places = keys[order], places[order]
        new = np.append(True, (keys[1:] != keys[:-1]) | (places[1:] != places[:-1]))
        keys, places = keys[new], places[new]
        heads = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        bounds = np.append(heads, len(keys))
        step = 1 << 13
        for at in range(0, len(heads), step):
            part = bounds[at : at + step + 1]
            yield pa.record_batch(
                [pa.array(keys[part[:-1]]), binaries(places[part[0] : part[-1]], part - part[0])], names=["key", "places"]
            )

    return placed.repartitionById(count, "bucket").mapInArrow(gather, FOUND)
