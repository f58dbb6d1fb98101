"""Receiver jobs: decode the command log, apply it to the store, answer it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docmirror.config import DEFAULT_SECRET
from docmirror.operators import receiver, reports
from docmirror.sources import read_commands as decode_log
from docmirror.sources import read_table


def _commands(spark: SparkSession, folder: str, secret: str = DEFAULT_SECRET) -> DataFrame:
    return decode_log(read_table(spark, folder, "raw_commands"), secret)


def read_commands(spark: SparkSession, folder: str) -> DataFrame:
    """The decoded, validated command log; rejected rows carry the receiver's error."""
    return _commands(spark, folder)


def command_rejections(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected commands counted per exact error text."""
    return reports.command_rejections(_commands(spark, folder))


def derive_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Title the receiver gives each accepted create."""
    return receiver.derive_titles(_commands(spark, folder))


def encode_receipts(spark: SparkSession, folder: str) -> DataFrame:
    """Receipts of the whole log in the receiver's JSON reply form."""
    from docmirror.jobs.sync import apply_command_log

    return receiver.encode_receipts(apply_command_log(spark, folder))
