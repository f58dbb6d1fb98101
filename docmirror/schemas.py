"""Explicit schemas of the input tables and of the JSON bodies they carry.

Reading with a declared schema avoids inference passes over large folders and
fails fast when a producer changes a column type.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


ORIGINS = _struct(("origin", StringType()), ("base_url", StringType()))

ACCOUNTS = _struct(
    ("user_id", LongType()),
    ("origin", StringType()),
    ("username", StringType()),
    ("status", StringType()),
    ("subscription_url", StringType()),
    ("note", StringType()),
    ("data_limit", LongType()),
    ("used_traffic", LongType()),
    ("expire", TimestampType()),
    ("created_at", TimestampType()),
)

LISTINGS = _struct(
    ("listing_id", LongType()),
    ("origin", StringType()),
    ("cycle_id", LongType()),
    ("polled_at", TimestampType()),
    ("status", IntegerType()),
    ("body", StringType()),
)

FETCHES = _struct(
    ("fetch_id", LongType()),
    ("origin", StringType()),
    ("cycle_id", LongType()),
    ("url", StringType()),
    ("fetched_at", TimestampType()),
    ("status", IntegerType()),
    ("body", StringType()),
)

DOC_STORE = _struct(
    ("doc_id", StringType()),
    ("title", StringType()),
    ("body", StringType()),
    ("link_readable", BooleanType()),
    ("trashed", BooleanType()),
    ("created_seq", LongType()),
    ("modified_at", TimestampType()),
)

RAW_COMMANDS = _struct(
    ("command_id", StringType()),
    ("seq", LongType()),
    ("body", StringType()),
)

SENT_COMMANDS = _struct(
    ("command_id", StringType()),
    ("cycle_id", LongType()),
    ("origin", StringType()),
    ("username", StringType()),
    ("action", StringType()),
    ("doc_id", StringType()),
    ("content_hash", StringType()),
    ("sent_at", TimestampType()),
)

RECEIPTS = _struct(
    ("command_id", StringType()),
    ("ok", BooleanType()),
    ("doc_id", StringType()),
    ("doc_link", StringType()),
    ("error", StringType()),
    ("received_at", TimestampType()),
)

SYNC_RECEIPTS = _struct(
    ("reply_id", LongType()),
    ("cycle_id", LongType()),
    ("origin", StringType()),
    ("username", StringType()),
    ("ok", BooleanType()),
    ("doc_id", StringType()),
    ("doc_link", StringType()),
    ("error", StringType()),
    ("received_at", TimestampType()),
)

# One flattened account entry of a listing response.
ACCOUNT_ENTRIES = StructType(
    [
        StructField("listing_id", LongType(), True),
        StructField("pos", IntegerType(), True),
        StructField("origin", StringType(), True),
        StructField("cycle_id", LongType(), True),
        StructField("username", StringType(), True),
        StructField("subscription_url", StringType(), True),
        StructField("note", StringType(), True),
        StructField("user_status", StringType(), True),
    ]
)

TABLES: dict[str, StructType] = {
    "origins": ORIGINS,
    "accounts": ACCOUNTS,
    "listings": LISTINGS,
    "fetches": FETCHES,
    "doc_store": DOC_STORE,
    "raw_commands": RAW_COMMANDS,
    "sent_commands": SENT_COMMANDS,
    "receipts": RECEIPTS,
    "sync_receipts": SYNC_RECEIPTS,
}

# Column whose equal values mark exact copies of a row, per table.
COPY_KEYS: dict[str, str] = {
    "origins": "origin",
    "accounts": "user_id",
    "listings": "listing_id",
    "fetches": "fetch_id",
    "doc_store": "doc_id",
    "raw_commands": "command_id",
    "sent_commands": "command_id",
    "receipts": "command_id",
    "sync_receipts": "reply_id",
}

# One entry of a panel listing's ``users`` array, as the poll job reads it.
LISTING_ENTRY_DDL = (
    "struct<username: string, subscription_url: string, note: string, status: string>"
)
