"""Audits of notes, documents and listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docmirror.config import DEFAULT_LINK_BASE
from docmirror.operators import audits
from docmirror.sources import distinct_rows, read_accounts, read_table

_NOTE_COLUMNS = ["user_id", "origin", "username", "note"]


def _accounts(spark: SparkSession, folder: str) -> DataFrame:
    return distinct_rows(read_table(spark, folder, "accounts"), "accounts", _NOTE_COLUMNS)


def dangling_doc_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts whose note names a document the store does not hold."""
    return audits.dangling_doc_ids(_accounts(spark, folder), read_table(spark, folder, "doc_store"))


def orphan_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents no current account points to."""
    return audits.orphan_documents(_accounts(spark, folder), read_table(spark, folder, "doc_store"))


def title_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Titles shared by several live documents."""
    return audits.title_collisions(read_table(spark, folder, "doc_store"))


def document_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Mirrored documents whose body no longer matches the note's fingerprint."""
    return audits.document_drift(_accounts(spark, folder), read_table(spark, folder, "doc_store"))


def removed_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts seen in past listings that are gone from their panel."""
    entries = read_accounts(read_table(spark, folder, "listings"))
    return audits.removed_accounts(entries, read_table(spark, folder, "accounts"))


def repair_drifted_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Commands re-mirroring content into documents edited by hand."""
    from docmirror.operators.planning import plan_accounts

    fetches = read_table(spark, folder, "fetches")
    planned = plan_accounts(
        read_table(spark, folder, "accounts"), read_table(spark, folder, "origins"), fetches
    )
    return audits.repair_drifted_documents(planned, read_table(spark, folder, "doc_store"), fetches)


def overwritten_notes(spark: SparkSession, folder: str, link_base: str = DEFAULT_LINK_BASE) -> DataFrame:
    """Notes with hand-written text that the next pass will overwrite."""
    from docmirror.operators.planning import plan_accounts

    planned = plan_accounts(
        read_table(spark, folder, "accounts"),
        read_table(spark, folder, "origins"),
        read_table(spark, folder, "fetches"),
    )
    return audits.overwritten_notes(planned, read_table(spark, folder, "doc_store"), link_base)


def verify_mirrors(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each customer's link serves the subscription's current content."""
    from docmirror.operators.planning import plan_accounts

    planned = plan_accounts(*(read_table(spark, folder, name) for name in ("accounts", "origins", "fetches")))
    return audits.verify_mirrors(planned, read_table(spark, folder, "doc_store"))


def broken_subscriptions(spark: SparkSession, folder: str) -> DataFrame:
    """Subscription URLs without usable content in any cycle."""
    return audits.broken_subscriptions(read_table(spark, folder, "fetches"))


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts with several live documents, left by resets or lost write-backs."""
    return audits.duplicate_documents(_accounts(spark, folder), read_table(spark, folder, "doc_store"))
