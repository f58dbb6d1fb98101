"""Keyed changes to large tables without shuffling their unchanged rows.

Applying a few changed rows to a table with a plain join would shuffle every
row of the table. When the set of changed keys is proven small it is
broadcast instead: the rows a change touches are found by a map-side semi
join, unchanged rows pass a map-side anti join, and only the changed rows
meet their change in a shuffle join. Above the bound, shuffle joins are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docmirror.config import DEFAULT_BROADCAST_ROWS
from docmirror.operators.sizing import fits


def greatest_changes(
    current: DataFrame | None,
    incoming: DataFrame,
    keys: list[str],
    order: list[str],
    max_broadcast_keys: int = DEFAULT_BROADCAST_ROWS,
    incoming_rows: int | None = None,
) -> DataFrame:
    """Rows of ``incoming`` (one per key) that win over ``current``: new keys,
    and keys whose incoming ``order`` is greater. Late or repeated rows drop out.

    Only the current rows of incoming keys are read (see ``touched_rows``).
    """
    if current is None:
        return incoming
    values = [c for c in incoming.columns if c not in keys]
    arriving = incoming.select(*keys, F.struct(*values).alias("_in"))
    now = current.select(*keys, F.struct(*order).alias("_now"))
    met = touched_rows(now, arriving, keys, max_broadcast_keys, incoming_rows)
    newer = met.filter(F.struct(*[F.col(f"_in.{c}") for c in order]) > F.col("_now")).select(
        *keys, "_in.*"
    )
    fresh = arriving.join(current.select(*keys), keys, "left_anti").select(*keys, "_in.*")
    return newer.unionByName(fresh)


def touched_rows(
    base: DataFrame,
    patch: DataFrame,
    key: str | list[str],
    max_broadcast_keys: int = DEFAULT_BROADCAST_ROWS,
    patch_rows: int | None = None,
) -> DataFrame:
    """The rows of ``base`` whose key the patch names, joined with the patch.

    When the patch is proven small its keys are broadcast, so finding the
    touched rows is a map-side filter of ``base`` and only those rows reach
    the shuffle join with the patch.
    """
    keys = [key] if isinstance(key, str) else list(key)
    small = (
        patch_rows <= max_broadcast_keys
        if patch_rows is not None
        else fits(patch.select(*keys), max_broadcast_keys)
    )
    if not small:
        return base.join(patch, keys)
    return base.join(F.broadcast(patch.select(*keys)), keys, "left_semi").join(patch, keys)


def overlay(
    base: DataFrame,
    changed: DataFrame,
    key: str | list[str],
    max_broadcast_keys: int = DEFAULT_BROADCAST_ROWS,
    changed_rows: int | None = None,
) -> DataFrame:
    """``base`` with every row whose key appears in ``changed`` replaced by it.

    ``changed`` holds at most one row per key. Unchanged rows pass a map-side
    anti join against the broadcast changed keys when those are proven small.
    Otherwise one full join meets both: a union of two sides shuffled by the
    same key could not be joined again.
    """
    keys = [key] if isinstance(key, str) else list(key)
    small = (
        changed_rows <= max_broadcast_keys
        if changed_rows is not None
        else fits(changed.select(*keys), max_broadcast_keys)
    )
    if small:
        kept = base.join(F.broadcast(changed.select(*keys)), keys, "left_anti")
        return kept.unionByName(changed, allowMissingColumns=True)
    columns = base.columns + [c for c in changed.columns if c not in base.columns]
    old, new = (
        df.select(*keys, *[F.col(c).alias(f"{side}{c}") for c in df.columns if c not in keys], F.lit(True).alias(side))
        for df, side in ((base, "_old_"), (changed, "_new_"))
    )
    none = F.lit(None)

    def value(c: str) -> Column:
        before = F.col(f"_old_{c}") if c in base.columns else none
        return F.when(F.col("_new_"), F.col(f"_new_{c}") if c in changed.columns else none).otherwise(before).alias(c)

    return old.join(new, keys, "full").select(*[F.col(c) if c in keys else value(c) for c in columns])
