"""Search every shard of a table of vectors with every query.

A shard is one task. Its vectors arrive first and are indexed once; the
queries then stream past the index batch by batch, so a task holds one shard
and one batch, however many queries there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docmirror.llm.repeats import partition_count

#: Numbers (vectors times their length) in a shard: enough to be worth a task, and the most that one may hold.
LEAST_NUMBERS, MOST_NUMBERS = 1 << 18, 1 << 24
#: Queries that search an index together.
QUERY_BLOCK = 2_048


def usable_vectors(table: DataFrame, id_col: str, vector_col: str, zeros: bool = False, **others: str) -> DataFrame:
    """``id, vector`` and others: rows with an id and a vector of finite components, not all zero unless ``zeros``."""
    number = F.col("vector")
    cast = table.select(
        F.col(f"`{id_col}`").cast("long").alias("id"),
        F.col(f"`{vector_col}`").cast("array<double>").alias("vector"),
        *(F.col(f"`{column}`").alias(name) for name, column in others.items()),
    )
    finite = F.forall(number, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    known = cast.where(F.col("id").isNotNull() & finite)
    return known if zeros else known.where(F.exists(number, lambda x: x != 0))


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A column of number lists of one length, one row each."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def inner_products(ones: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Products of vector pairs, always summed in the same order, so that equal vectors get equal ones."""
    total = np.zeros(len(ones))
    for one, other in zip(ones.T, others.T, strict=True):
        total += one * other
    return total


def keep_best(scores: np.ndarray, found: np.ndarray, rows: np.ndarray, query: np.ndarray, score: np.ndarray, number: np.ndarray) -> None:
    """Take new finds into the best of each row: ``query`` counts within ``rows``, ties go to the smaller number."""
    k = scores.shape[1]
    queries = np.append(np.repeat(np.arange(len(rows)), k), query)
    values, numbers = np.append(scores[rows], score), np.append(found[rows], number)
    order = np.lexsort((numbers, -values, queries))
    best = order[np.searchsorted(queries[order], np.arange(len(rows)))[:, None] + np.arange(k)]
    scores[rows], found[rows] = values[best], numbers[best]


def search_shards(
    vectors: DataFrame, queries: DataFrame, index: Callable[[pa.Table], object],
    search: Callable[[object, pa.Table], pa.RecordBatch], schema: str,
) -> DataFrame:
    """What ``search`` finds for every query in every shard of ``vectors``.

    Both tables have a column ``vector``, and columns of one name have one
    type. ``index`` prepares a shard's vectors, ``search`` meets it with up to
    ``QUERY_BLOCK`` queries; both see vectors of one length only.
    """
    numbers = vectors.agg(F.coalesce(F.sum(F.size("vector")), F.lit(0))).first()[0]
    shards = max(-(-numbers // MOST_NUMBERS), min(-(-numbers // LEAST_NUMBERS), partition_count(vectors)), 1)
    every = F.explode(F.sequence(F.lit(0), F.lit(int(shards) - 1)))
    placed = (
        vectors.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int")).withColumn("asks", F.lit(False))
        .unionByName(queries.withColumn("shard", every).withColumn("asks", F.lit(True)), allowMissingColumns=True)
        .repartitionById(int(shards), "shard").sortWithinPartitions("asks")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        indexes: dict[int, object] = {}
        for batch in batches:
            own = batch.num_rows - (pc.sum(batch.column("asks")).as_py() or 0)
            if own:
                held.append(batch.slice(0, own))
            if own < batch.num_rows:
                if held:
                    indexes = {size: index(part) for size, part in _by_length(pa.Table.from_batches(held))}
                    held = []
                for size, part in _by_length(pa.Table.from_batches([batch.slice(own)])):
                    if size in indexes:
                        for at in range(0, part.num_rows, QUERY_BLOCK):
                            yield search(indexes[size], part.slice(at, QUERY_BLOCK))

    return placed.mapInArrow(run, schema)


def _by_length(table: pa.Table) -> Iterator[tuple[int, pa.Table]]:
    sizes = pc.list_value_length(table["vector"])
    for size in pc.unique(sizes).to_pylist():
        yield size, table.filter(pc.equal(sizes, size))
