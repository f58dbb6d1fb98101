"""Previous value within an ordered key, without one task per key.

``lag`` over ``Window.partitionBy(key)`` sends every row of a key to one
task, so a key holding a third of the rows would hold a third of the data in
one task. Here the rows are range-partitioned on ``(key, order...)`` instead:
the sampled range boundaries split a hot key over many partitions. ``lag``
runs within each range; the first row of a range takes its predecessor from
the last row of the nearest earlier range that has rows. Those tails are one
small row per partition, a bound fixed by the partition count rather than by
the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docmirror.config import shared_dir


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point reliable checkpoints at the session's shared folder if not done yet."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir(spark) + "/docmirror-checkpoints")


def previous_value(
    df: DataFrame,
    key: str,
    order: list[str],
    value: str,
    out: str = "previous",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``out``: ``value`` of the preceding row of the same ``key`` in ``order``.

    Null for a key's first row. Rows must be unique on ``(key, *order)``.
    Without ``partitions`` the range shuffle uses the session's partition
    count, which adaptive execution coalesces to the data's size.
    """
    cols = [key, *order]
    ranged = df.repartitionByRange(partitions, *cols) if partitions else df.repartitionByRange(*cols)
    ensure_checkpoint_dir(df.sparkSession)
    # Fix which range a row is in once; the ranges and their tails below must agree on it.
    ranged = ranged.withColumn("_range", F.spark_partition_id()).checkpoint(eager=True)

    # One row per range, so ordering them in one task is bounded by the partition count.
    tails = ranged.groupBy("_range").agg(F.max_by(F.struct(F.col(key).alias("key"), F.col(value).alias("value")), F.struct(*cols)).alias("_tail"))
    carried = tails.select("_range", F.lag("_tail").over(Window.orderBy("_range")).alias("_carried"))

    # A key's rows are spread by range, so a hot key still takes as many tasks as it has ranges.
    spread = ranged.repartition(partitions, "_range", key) if partitions else ranged.repartition("_range", key)
    within = Window.partitionBy("_range", key).orderBy(*order)
    before = F.lag(F.struct(F.col(value).alias("value"))).over(within)
    joined = spread.withColumn("_before", before).join(F.broadcast(carried), "_range", "left")
    previous = F.when(F.col("_before").isNotNull(), F.col("_before.value")).when(F.col("_carried.key") == F.col(key), F.col("_carried.value"))
    return joined.select(*df.columns, previous.alias(out))
