"""Subscription URL resolution against a panel's base URL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def resolve_url(subscription_url: Column | str, base_url: Column | str) -> Column:
    """Null for a null or empty URL; base + URL by plain concatenation when the
    URL starts with '/' (null when the base is unknown); else the URL as is.

    Nothing is trimmed or tidied: a base ending in '/' gives '//', and
    '//host/x' is prefixed too.
    """
    url = F.col(subscription_url) if isinstance(subscription_url, str) else subscription_url
    base = F.col(base_url) if isinstance(base_url, str) else base_url
    return (
        F.when(url.isNull() | (url == ""), F.lit(None).cast("string"))
        .when(url.startswith("/"), F.concat(base, url))
        .otherwise(url)
    )


def has_no_url(subscription_url: Column | str) -> Column:
    url = F.col(subscription_url) if isinstance(subscription_url, str) else subscription_url
    return url.isNull() | (url == "")
