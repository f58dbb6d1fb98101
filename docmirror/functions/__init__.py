"""Column expressions shared by the operators.

All of them are built from Spark's own functions, so they run inside
whole-stage code generation and never leave the JVM.
"""

from docmirror.functions.fingerprint import fingerprint
from docmirror.functions.json import is_json, json_object
from docmirror.functions.notes import (
    DOC_ID_PATTERN,
    HASH_PATTERN,
    document_link,
    mirror_note,
    note_doc_id,
    note_hash,
)
from docmirror.functions.titles import document_title
from docmirror.functions.urls import resolve_url
from docmirror.functions.ids import command_key, fresh_doc_id

__all__ = [
    "DOC_ID_PATTERN",
    "HASH_PATTERN",
    "command_key",
    "document_link",
    "document_title",
    "fingerprint",
    "fresh_doc_id",
    "is_json",
    "json_object",
    "mirror_note",
    "note_doc_id",
    "note_hash",
    "resolve_url",
]
