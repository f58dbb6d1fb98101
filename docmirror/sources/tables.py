"""Parquet tables of a sync deployment, read with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docmirror.schemas import COPY_KEYS, TABLES


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside ``folder`` (a file or a directory of parts)."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the known tables with its explicit schema.

    Only columns a job selects are read from Parquet, and its filters are
    pushed into the scan.
    """
    return spark.read.schema(TABLES[name]).parquet(table_path(folder, name))


def table_state(spark: SparkSession, folder: str) -> str:
    """Path, length and modification time of every file of the known tables in ``folder``."""
    files = []
    for name in sorted(TABLES):
        path = spark._jvm.org.apache.hadoop.fs.Path(table_path(folder, name))
        fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
        if fs.exists(path):
            listed = fs.listFiles(path, True)
            while listed.hasNext():
                file = listed.next()
                files.append(f"{file.getPath()} {file.getLen()} {file.getModificationTime()}")
    return "\n".join(sorted(files))


def distinct_rows(df: DataFrame, table: str, columns: list[str] | None = None) -> DataFrame:
    """Drop exact repeats of a table's rows, keeping ``columns`` (default: all).

    Rows that agree on the table's copy key are exact copies, so a distinct
    over any projection that keeps the key leaves one row per key. Projecting
    first keeps the scan narrow and lets the partial aggregation hash its
    keys instead of sorting.
    """
    cols = list(columns or df.columns)
    if COPY_KEYS[table] not in cols:
        raise ValueError(f"the projection of {table} must keep {COPY_KEYS[table]}")
    return df.select(*cols).distinct()
