"""Fetched subscription content: fingerprints and each URL's latest fetch.

The latest fetch of a URL is chosen by the greatest ``(fetched_at,
fetch_id)`` *before* any filtering, so a failed latest fetch hides an earlier
success. Content is usable when the status is below 400 and the body is
neither null nor empty. Fingerprints are computed before the shuffle, so plan
queries move 12 characters per fetch instead of whole bodies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docmirror.functions import fingerprint
from docmirror.config import DEFAULT_BROADCAST_ROWS
from docmirror.operators.sizing import fits
from docmirror.sources import distinct_rows


def usable() -> Column:
    status, body = F.col("status"), F.col("body")
    return status.isNotNull() & (status < 400) & body.isNotNull() & (body != "")


def fingerprint_fetches(fetches: DataFrame) -> DataFrame:
    """One row per distinct fetch with the fingerprint of its body (null body: null)."""
    hashed = fetches.select(
        "fetch_id", "url", "status", fingerprint("body").alias("content_hash")
    )
    return distinct_rows(hashed, "fetches")


def latest_fetches(
    fetches: DataFrame,
    by: list[str] | None = None,
    details: bool = False,
) -> DataFrame:
    """Each URL's latest fetch, with ``usable`` and ``content_hash``.

    ``by`` adds grouping columns, for example ``cycle_id`` for the latest fetch
    of a URL within each cycle. ``details`` adds the fetch's ``origin`` and an
    ``empty_body`` flag for health reports; plan jobs leave them out so the
    shuffle carries only what they use.

    ``max_by`` over a struct is a partial aggregate, so a hot URL is combined
    map-side instead of landing whole in one task. Exact repeated rows tie on
    the ordering key and are identical, so they count once.
    """
    is_usable = usable()
    fields = [
        F.col("fetch_id"),
        F.col("fetched_at"),
        F.col("status"),
        is_usable.alias("usable"),
        F.when(is_usable, fingerprint("body")).alias("content_hash"),
    ]
    if details:
        empty = (F.col("status") < 400) & (F.col("body").isNull() | (F.col("body") == ""))
        fields += [F.col("origin"), empty.alias("empty_body")]
    keys = list(by or []) + ["url"]
    # hashed in a step of its own: the aggregation would sort whole bodies otherwise
    hashed = fetches.select(*keys, F.struct(*fields).alias("fetch"))
    latest = hashed.groupBy(*keys).agg(
        F.max_by("fetch", F.struct("fetch.fetched_at", "fetch.fetch_id")).alias("latest")
    )
    return latest.select(*keys, "latest.*")


def latest_content(fetches: DataFrame) -> DataFrame:
    return latest_fetches(fetches).select(
        "url", "fetch_id", "fetched_at", "status", "usable", "content_hash"
    )


def fetch_bodies(
    fetches: DataFrame,
    wanted: DataFrame,
    max_broadcast: int = DEFAULT_BROADCAST_ROWS,
    wanted_rows: int | None = None,
) -> DataFrame:
    """``(fetch_id, content)`` of the fetches ``wanted`` names by ``fetch_id``.

    Plans carry fingerprints, not bodies; the few bodies a pass writes are
    read back here. When the wanted ids are proven few they are broadcast, so
    the fetch scan is filtered map-side and only wanted bodies move.
    """
    ids = wanted.select("fetch_id").filter(F.col("fetch_id").isNotNull()).distinct()
    small = wanted_rows <= max_broadcast if wanted_rows is not None else fits(ids, max_broadcast)
    hits = fetches.select("fetch_id", F.col("body").alias("content")).join(
        F.broadcast(ids) if small else ids, "fetch_id", "left_semi"
    )
    return hits.distinct()
