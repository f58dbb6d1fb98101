"""The range-partitioned previous value equals a window lag, hot keys included."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from docmirror.operators.sequences import previous_value


def test_previous_value_with_a_hot_key(spark):
    # One key holds most rows, so range partitioning must split it.
    rows = [("hot", i, f"h{(i // 3) % 5}") for i in range(4000)]
    rows += [(f"k{j}", i, f"h{i % 2}") for j in range(50) for i in range(7)]
    df = spark.createDataFrame(rows, "key string, t long, v string")
    got = previous_value(df, "key", ["t"], "v", "prev", partitions=8)
    assert got.rdd.getNumPartitions() == 8
    parts_with_hot = got.filter("key = 'hot'").select(F.spark_partition_id()).distinct().count()
    assert parts_with_hot > 1
    brute = df.withColumn("prev", F.lag("v").over(Window.partitionBy("key").orderBy("t")))
    assert sorted(map(tuple, got.select("key", "t", "v", "prev").collect())) == sorted(
        map(tuple, brute.collect())
    )


def test_previous_value_with_empty_partitions(spark):
    df = spark.createDataFrame([("a", 1, "x"), ("a", 2, "y")], "key string, t long, v string")
    got = sorted(map(tuple, previous_value(df, "key", ["t"], "v", "prev", partitions=8).collect()))
    assert got == [("a", 1, "x", None), ("a", 2, "y", "x")]


def test_repeated_autumn_hour_keeps_its_times(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # 05:30 and 06:30 UTC are both 01:30 on the clocks of that day
        times = spark.range(2).selectExpr("'u' AS key", "timestamp_seconds(1793511000 + id * 3600) AS t", "id AS v")
        got = previous_value(times, "key", ["t"], "v", "prev", partitions=2).selectExpr("unix_seconds(t)", "prev")
        assert sorted(map(tuple, got.collect())) == [(1793511000, None), (1793514600, 0)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
