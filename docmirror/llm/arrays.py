"""Vectorised text kernels over Arrow string columns.

Tasks see their documents as one byte buffer with row offsets, so a batch is
tokenised and hashed with a few numpy passes instead of a Python loop per
word. All hashes are functions of the text alone: equal token sequences hash
equally in every task and every run.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; a longer document is a slice of its own.
SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * 2 + 1


def byte_table(members: Iterable[int]) -> np.ndarray:
    """A 256-entry membership table of byte values."""
    table = np.zeros(256, dtype=bool)
    table[list(members)] = True
    return table


#: Words are runs of bytes other than the space and the control blanks 0x09 to 0x0D.
NON_BLANK = ~byte_table([0x20, *range(0x09, 0x0E)])
#: Words are runs of digits, letters and bytes of non-ASCII characters.
ALPHANUMERIC = byte_table([*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)])

#: Byte values with A-Z mapped to a-z.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20


class TextSlice(NamedTuple):
    """Consecutive rows of a batch: their bytes and row offsets into them."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1


def text_slices(column: pa.Array | pa.ChunkedArray, limit: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Cut a string column into slices of whole rows of about ``limit`` bytes; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.large_string())
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        last = int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1
        last = min(max(last, row + 1), len(column))
        yield TextSlice(row, data[offsets[row] : offsets[last]], offsets[row : last + 1] - offsets[row])
        row = last
    # a worker outlives its task, and what Arrow keeps for later would add up beside the next one's
    pa.default_memory_pool().release_unused()


class _Powers:
    """Powers of the rolling base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self) -> None:
        self.up = np.ones(1, dtype=np.uint64)
        self.down = np.ones(1, dtype=np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 2 * len(self.up), 1 << 16)
            steps = np.full(size, _BASE, dtype=np.uint64)
            steps[0] = 1
            self.up = np.multiply.accumulate(steps)
            steps[1:] = _BASE_INVERSE
            self.down = np.multiply.accumulate(steps)
        return self.up[:n], self.down[:n]


_POWERS = _Powers()


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that their high and low bits are usable alone."""
    values = values ^ (values >> np.uint64(31))
    values *= np.uint64(0x7FB5D329728EA185)
    values ^= values >> np.uint64(29)
    values *= np.uint64(0x81DADEF4BC2DD44D)
    values ^= values >> np.uint64(32)
    return values


def rolling_sums(codes: np.ndarray) -> np.ndarray:
    """Prefix sums of a Rabin-Karp polynomial over ``codes`` (one more entry than codes)."""
    up, _ = _POWERS.get(len(codes))
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(codes * up, out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the code runs ``[start, end)``, equal for equal runs wherever they stand."""
    _, down = _POWERS.get(len(sums))
    return mix((sums[ends] - sums[starts]) * down[starts])


def gram_hashes(codes: np.ndarray, size: int) -> np.ndarray:
    """The hash of every run of ``size`` consecutive codes (empty when there are fewer)."""
    count = len(codes) - size + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    sums = rolling_sums(codes)
    _, down = _POWERS.get(count)
    return mix((sums[size:] - sums[:count]) * down)


class Words(NamedTuple):
    """Words of a slice: byte spans, hashes, and each row's range of word indices."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray


def words_of(part: TextSlice, members: np.ndarray, lower: bool) -> Words:
    """Split every row of a slice into runs of ``members`` bytes; words never span rows."""
    inside = members[part.data]
    size = len(inside)
    before = np.zeros(size, dtype=bool)
    before[1:] = inside[:-1]
    row_starts = part.offsets[:-1][part.offsets[:-1] < size]
    before[row_starts] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.zeros(size, dtype=bool)
    after[:-1] = inside[1:]
    row_ends = part.offsets[1:][part.offsets[1:] > 0] - 1
    after[row_ends] = False
    ends = np.flatnonzero(inside & ~after) + 1
    codes = _BYTE_CODES[LOWER] if lower else _BYTE_CODES
    hashes = span_hashes(rolling_sums(codes[part.data]), starts, ends)
    return Words(starts, ends, hashes, np.searchsorted(starts, part.offsets))


def byte_codes(data: np.ndarray) -> np.ndarray:
    """One 64-bit code for each byte."""
    return _BYTE_CODES[data]


def row_ids(offsets: np.ndarray) -> np.ndarray:
    """The row of every item, from each row's item range."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ragged_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``start, start+1, ...`` for ``count`` steps, for every pair, joined together."""
    counts = counts.astype(np.int64)
    total = int(counts.sum())
    if not total:
        return np.zeros(0, dtype=np.int64)
    shifts = starts.astype(np.int64) - (np.cumsum(counts) - counts)
    return np.repeat(shifts, counts) + np.arange(total)


def covered(length: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of ``length`` positions lie inside any span ``[start, end)``."""
    edges = np.zeros(length + 1, dtype=np.int64)
    np.add.at(edges, starts, 1)
    np.subtract.at(edges, ends, 1)
    return np.cumsum(edges[:-1]) > 0


class Anchors(NamedTuple):
    """Content-chosen sample points of token sequences.

    Every window of a fixed number of tokens has one anchor: the start of its
    smallest gram. ``first`` and ``count`` give the window starts an anchor
    stands for, all consecutive; equal windows have equal grams at equal
    distances, so a window can only repeat where its anchor's gram does.
    """

    position: np.ndarray
    first: np.ndarray
    count: np.ndarray
    gram: np.ndarray
    offsets: np.ndarray


_POSITION_BITS = 24


def _smallest(grams: np.ndarray, span: int, count: int) -> np.ndarray:
    """Position of the smallest (leftmost of equals) of every ``span`` consecutive grams."""
    low = np.uint64((1 << _POSITION_BITS) - 1)
    step = 1 << (_POSITION_BITS - 1)
    best = np.empty(count, dtype=np.int64)
    for at in range(0, count, step):
        size = min(step, count - at)
        part = grams[at : at + size + span - 1]
        keys = (part & ~low) | np.arange(len(part), dtype=np.uint64)
        reach = 1
        while 2 * reach <= span:
            keys = np.minimum(keys[: len(keys) - reach], keys[reach:])
            reach *= 2
        keys = np.minimum(keys[:size], keys[span - reach : span - reach + size])
        best[at : at + size] = (keys & low).astype(np.int64) + at
    return best


def anchors_of(codes: np.ndarray, offsets: np.ndarray, window: int, gram: int) -> Anchors:
    """Anchors of all windows of ``window`` codes that lie inside one row."""
    starts = ragged_ranges(offsets[:-1], np.maximum(np.diff(offsets) - window + 1, 0))
    if not len(starts):
        none = np.zeros(0, dtype=np.int64)
        return Anchors(none, none, none, np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64))
    grams = gram_hashes(codes, gram)
    chosen = _smallest(grams, window - gram + 1, len(codes) - window + 1)[starts]
    heads = np.flatnonzero(np.append(True, chosen[1:] != chosen[:-1]))
    counts = np.diff(np.append(heads, len(starts)))
    position = chosen[heads]
    return Anchors(position, starts[heads], counts, grams[position], np.searchsorted(starts[heads], offsets))
