"""Pick the rows whose number is in a set, where they lie, without shuffling them.

The set travels as a bitmap with one bit for each remainder of its numbers, so
a few other rows pass too and the caller must not mind them. Its size follows
the set up to a bound; a set far beyond that lets more of the others pass.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits for each number, the most bits of a set (32 MB), and the bits of one aggregated piece.
BITS_EACH, MOST_BITS, PIECE_BITS = 32, 1 << 28, 1 << 15


class Members:
    """A set of numbers that may hold others with the same remainder."""

    def __init__(self, bits: np.ndarray) -> None:
        self.bits = bits

    def holds(self, numbers: np.ndarray) -> np.ndarray:
        places = numbers % np.int64(8 * len(self.bits))
        return (self.bits[places >> 3] >> (places & 7).astype(np.uint8)) & 1 == 1


def members_of(numbers: DataFrame) -> Members:
    """The set of the numbers in the only column of ``numbers``; nulls are left out."""
    column = F.col(f"`{numbers.columns[0]}`")
    pieces = min(max(-(-BITS_EACH * numbers.count() // PIECE_BITS), 1), MOST_BITS // PIECE_BITS)
    place = F.pmod(column, F.lit(pieces * PIECE_BITS)) + 1
    held = numbers.where(column.isNotNull()).groupBy(F.bitmap_bucket_number(place).alias("piece"))
    bits = np.zeros((pieces, PIECE_BITS // 8), dtype=np.uint8)
    for piece, cell in held.agg(F.bitmap_construct_agg(F.bitmap_bit_position(place))).toLocalIterator():
        bits[piece - 1] = np.frombuffer(cell, dtype=np.uint8)
    return Members(bits.ravel())


def picked(rows: DataFrame, column: str, members: Members) -> DataFrame:
    """The rows whose ``column`` is in ``members``."""

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(members.holds(batch.column(column).to_numpy())))

    return rows.mapInArrow(pick, rows.schema)
