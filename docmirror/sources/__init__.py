"""Readers of the input tables and decoders of the raw bodies they carry."""

from docmirror.sources.tables import distinct_rows, read_table, table_path, table_state
from docmirror.sources.listings import listing_users, read_accounts, unreadable_listings
from docmirror.sources.commands import read_commands

__all__ = [
    "distinct_rows",
    "listing_users",
    "read_accounts",
    "read_commands",
    "read_table",
    "table_path",
    "table_state",
    "unreadable_listings",
]
