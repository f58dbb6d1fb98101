"""Deterministic identities for commands and created documents.

Ids are hashes of the work's own key, never random, so a retried task or a
re-run of the same cycle reproduces them, while a later cycle gets new ones.
Created document ids are 33 characters, so they can never equal the
44-character ids of the remote store.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separator of key parts; a control character that does not occur in names.
_SEP = "\u001f"


def command_key(*parts: Column) -> Column:
    """Stable command id from its key parts (cycle, origin, username, ...)."""
    return F.sha2(F.concat_ws(_SEP, *[p.cast("string") for p in parts]), 256)


def fresh_doc_id(key: Column) -> Column:
    """New document id derived from a command id: 'D' and 32 hex digits."""
    return F.concat(F.lit("D"), F.substring(F.sha2(key.cast("string"), 256), 1, 32))
