"""Small hand-built tables for tests; every value is made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession

from docmirror.plans.warehouse import Warehouse
from docmirror.schemas import ACCOUNTS, DOC_STORE, FETCHES, ORIGINS, TABLES

T0 = dt.datetime(2026, 10, 1, 0, 0, 0)


def origins(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([("vps1", "https://p1"), ("eu_1", "https://p2/")], ORIGINS)


def account(user_id, origin, username, url, note):
    return (user_id, origin, username, "active", url, note, None, 0, None, T0)


def fetch(fetch_id, url, body, status=200, cycle=1, minutes=0, origin="vps1"):
    return (fetch_id, origin, cycle, url, T0 + dt.timedelta(minutes=minutes), status, body)


def doc(doc_id, title="t", body="b", trashed=False):
    return (doc_id, title, body, True, trashed, 0, T0)


def write(spark: SparkSession, folder: str, name: str, rows: list[tuple]) -> str:
    path = os.path.join(folder, f"{name}.parquet")
    spark.createDataFrame(rows, TABLES[name]).write.parquet(path)
    return path


def warehouse(spark: SparkSession, folder: str, accounts: list[tuple], store: list[tuple]) -> Warehouse:
    base = {
        "accounts": write(spark, folder, "accounts", accounts),
        "doc_store": write(spark, folder, "doc_store", store),
    }
    return Warehouse(
        spark, os.path.join(folder, "wh"), base=base,
        schemas={"accounts": ACCOUNTS, "doc_store": DOC_STORE},
    )


def fetches(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, FETCHES)
