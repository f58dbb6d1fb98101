"""Scan of raw panel listing responses.

A listing response is readable when its HTTP status is below 400 and its body
is a JSON object whose ``users`` member is an array. Anything else yields no
accounts: a failed listing looks empty, and it never stops the job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docmirror.functions.json import JSON_OPTIONS, is_json, json_object
from docmirror.schemas import LISTING_ENTRY_DDL


def listing_users() -> Column:
    """The ``users`` array of a listing body, each object as its JSON text; null when unreadable.

    A string that holds an object's text reads like that object. Only a body
    with such a string has its entries' types looked up.
    """
    body = F.col("body")
    users = json_object(body, "users: array<string>")["users"]
    typed = json_object(body, "users: array<variant>")["users"]
    quoted = body.contains('"{') | body.contains('\\u007')
    objects = F.transform(users, lambda user, at: F.when(~F.coalesce(F.schema_of_variant(F.get(typed, at)) == "STRING", F.lit(False)), user))
    return F.when(quoted, objects).otherwise(users)


def listing_reason() -> Column:
    """Why a listing response yields no accounts, null when it is readable."""
    status = F.col("status")
    return (
        F.when(status.isNull(), F.lit("no_response"))
        .when(status >= 400, F.lit("http_error"))
        .when(listing_users().isNotNull(), F.lit(None).cast("string"))
        .when(is_json(F.col("body")), F.lit("no_users"))
        .otherwise(F.lit("not_json"))
    )


def with_listing_reason(listings: DataFrame) -> DataFrame:
    return listings.withColumn("reason", listing_reason())


def unreadable_listings(listings: DataFrame) -> DataFrame:
    """Listing responses that yield no accounts, with the reason (quarantine rows)."""
    return (
        with_listing_reason(listings.select("listing_id", "origin", "cycle_id", "status", "body"))
        .filter(F.col("reason").isNotNull())
        .select("listing_id", "origin", "cycle_id", "status", "reason")
    )


def read_accounts(listings: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Flatten readable listing responses into one row per listed account entry.

    Each array element that is a JSON object gives a row with its 0-based
    position; members missing or JSON null give null values, and values are
    kept verbatim. Elements that are not objects are skipped. The entry is
    decoded with an explicit schema. ``keep`` names columns of the response to
    repeat on its entries.
    """
    readable = listings.select(
        "listing_id",
        "origin",
        "cycle_id",
        *keep,
        F.when(F.col("status") < 400, listing_users()).alias("users"),
    )
    entries = readable.select(
        "listing_id", "origin", "cycle_id", *keep, F.posexplode("users").alias("pos", "entry")
    ).select(
        "listing_id",
        "pos",
        "origin",
        "cycle_id",
        *keep,
        F.when(F.col("entry").startswith("{"), F.from_json(F.col("entry"), LISTING_ENTRY_DDL, JSON_OPTIONS)).alias("entry"),
    )
    return entries.filter(F.col("entry").isNotNull()).select(
        "listing_id",
        "pos",
        "origin",
        "cycle_id",
        F.col("entry.username").alias("username"),
        F.col("entry.subscription_url").alias("subscription_url"),
        F.col("entry.note").alias("note"),
        F.col("entry.status").alias("user_status"),
        *keep,
    )
