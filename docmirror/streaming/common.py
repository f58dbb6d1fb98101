"""Stream sources and the runner shared by the continuous jobs."""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from docmirror.plans.warehouse import Warehouse
from docmirror.schemas import TABLES
from docmirror.sources import table_path

# Poll period of the continuous sync, matching the panels' poll interval.
DEFAULT_INTERVAL = "60 seconds"


def read_stream(
    spark: SparkSession, directory: str, table: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Arriving Parquet files of ``table``, with its explicit schema.

    ``directory`` is a landing folder of such files, or a folder of tables that
    holds ``<table>.parquet``, a file or a folder of files that may grow.
    """
    reader = spark.readStream.schema(TABLES[table])
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(directory, table))
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if files.exists(path):
        if files.getFileStatus(path).isDirectory():
            directory = path.toString()
        else:
            reader = reader.option("pathGlobFilter", path.getName())
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(directory)


def start(
    stream: DataFrame,
    wh: Warehouse,
    name: str,
    handle: Callable[[DataFrame, int], None],
    available_now: bool = True,
    interval: str = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Start ``handle`` on every micro-batch; the checkpoint lives in the warehouse.

    ``available_now`` processes what has arrived and stops; otherwise the
    query triggers every ``interval``.
    """
    writer = stream.writeStream.foreachBatch(handle).option(
        "checkpointLocation", f"{wh.root}/_streams/{name}"
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def run_available(
    stream: DataFrame, wh: Warehouse, name: str, handle: Callable[[DataFrame, int], None]
) -> None:
    """Process everything that has arrived, then return."""
    query = start(stream, wh, name, handle, available_now=True)
    query.awaitTermination()


def once_per_batch(wh: Warehouse, prefix: str, batch_id: int) -> tuple[str, int] | None:
    """Key and version for a batch's commit, or None when it is already committed."""
    key = f"{prefix}:{batch_id}"
    if wh.find(key) is not None:
        return None
    return key, wh.next_version()
