"""Size checks that decide when a side may be broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame


def fits(df: DataFrame, max_rows: int) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows, reading no more than that."""
    return df.limit(max_rows + 1).count() <= max_rows

