"""Sync state carried in an account's free-text note.

A mirror note looks like
``{link_base}/document/d/{doc_id}/export?format=txt&h={hash}#{username}``.
The two patterns below are searched independently, unanchored, and the first
match of each wins; the hash is lowercase hex of any length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Document id inside a document link.
DOC_ID_PATTERN = r"/document/d/([a-zA-Z0-9_-]+)"
# Fingerprint query parameter of a mirror note.
HASH_PATTERN = r"[?&]h=([a-f0-9]+)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def note_doc_id(note: Column | str) -> Column:
    """Document id named by the note, ``''`` when there is none (null note included)."""
    return F.regexp_extract(F.coalesce(_col(note), F.lit("")), DOC_ID_PATTERN, 1)


def note_hash(note: Column | str) -> Column:
    """Last mirrored fingerprint recorded in the note, ``''`` when there is none."""
    return F.regexp_extract(F.coalesce(_col(note), F.lit("")), HASH_PATTERN, 1)


def document_link(doc_id: Column | str, link_base: str) -> Column:
    """Plain-text export link of a document."""
    return F.concat(
        F.lit(f"{link_base}/document/d/"), _col(doc_id), F.lit("/export?format=txt")
    )


def mirror_note(link: Column | str, content_hash: Column | str, username: Column | str) -> Column:
    """Note recording a mirrored write: link, fingerprint and username, unescaped."""
    return F.concat(_col(link), F.lit("&h="), _col(content_hash), F.lit("#"), _col(username))
