"""The shape every text operator works on, whatever columns its input has."""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docmirror.config import shared_dir
from docmirror.sources import table_path


def read(spark, folder: str, table: str) -> DataFrame:
    """A table of the corpus, in the schema it was written with."""
    return spark.read.parquet(table_path(folder, table))


def written(df: DataFrame) -> DataFrame:
    """``df`` written to the cluster's shared folder and read back, so that Spark knows its size."""
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/corpus-table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)


def keyed(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``key, id, text, rest``: a never-null key, the two named columns, and all others as one struct.

    The key is a hash of id and text, so rows that repeat exactly share one
    and null ids still have one. Other columns travel in ``rest``, where no
    name can clash.
    """
    others = [F.col(f"`{name}`") for name in docs.columns if name not in (id_col, text_col)]
    return docs.select(
        F.xxhash64(F.col(f"`{id_col}`"), F.col(f"`{text_col}`")).alias("key"),
        F.col(f"`{id_col}`").alias("id"),
        F.col(f"`{text_col}`").cast("string").alias("text"),
        F.struct(*(others or [F.lit(None).cast("boolean").alias("none")])).alias("rest"),
    )


def restored(df: DataFrame, docs: DataFrame, results: list[str], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The columns of ``docs`` in their order, then ``results``, which replace columns of the same name."""
    places = {id_col: F.col("id"), text_col: F.col("text")}
    columns = [
        places.get(name, F.col("rest").getField(name)).alias(name) for name in docs.columns if name not in results
    ]
    return df.select(*columns, *(F.col(f"`{name}`") for name in results))


def schema_with(df: DataFrame, added: str) -> str:
    """DDL of ``df`` followed by the columns ``added``."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema) + ", " + added


def with_columns(batch: pa.RecordBatch, drop: tuple[str, ...] = (), **columns: pa.Array) -> pa.RecordBatch:
    """A batch without ``drop`` and with ``columns`` after the rest."""
    names = [name for name in batch.schema.names if name not in drop]
    return pa.record_batch(
        [batch.column(name) for name in names] + list(columns.values()), names=names + list(columns)
    )
