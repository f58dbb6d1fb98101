"""Audits on small tables with rows made up for the tests."""

from __future__ import annotations

import hashlib

from docmirror.config import DEFAULT_LINK_BASE
from docmirror.operators.audits import overwritten_notes, repair_drifted_documents
from docmirror.operators.planning import plan_accounts
from tests import builders


def mark(text):
    return hashlib.md5(text.encode()).hexdigest()[:12]


def note(doc_id, text):
    return f"{DEFAULT_LINK_BASE}/document/d/{doc_id}/export?format=txt&h={mark(text)}"


def tables(spark, accounts, fetches, docs):
    accounts = spark.createDataFrame([builders.account(*row) for row in accounts], builders.ACCOUNTS)
    fetched = builders.fetches(spark, fetches)
    return plan_accounts(accounts, builders.origins(spark), fetched), spark.createDataFrame(docs, builders.DOC_STORE), fetched


def test_accounts_sharing_a_document_do_not_overwrite_each_other(spark):
    accounts = [(1, "vps1", "a", "u1", note("K1", "one")), (2, "vps1", "b", "u2", note("K1", "two")),
                (3, "vps1", "c", "u1", note("K2", "one")), (4, "vps1", "d", "u2", note("K2", "two"))]
    fetched = [builders.fetch(1, "u1", "one"), builders.fetch(2, "u2", "two")]
    planned, store, fetches = tables(spark, accounts, fetched, [builders.doc("K1", body="edited"), builders.doc("K2", body="two")])
    repairs = repair_drifted_documents(planned, store, fetches).collect()
    assert [(r.user_id, r.doc_id, r.body_hash, r.content) for r in repairs] == [(1, "K1", mark("edited"), "one")]


def test_notes_of_lost_documents_stay(spark):
    accounts = [(1, "vps1", "a", "u1", "call me " + note("K1", "old")), (2, "vps1", "b", "u1", "call me " + note("gone", "old")),
                (3, "vps1", "c", "u1", "no link yet"), (4, "vps1", "d", "u1", None)]
    planned, store, _ = tables(spark, accounts, [builders.fetch(1, "u1", "new")], [builders.doc("K1")])
    rows = overwritten_notes(planned, store, DEFAULT_LINK_BASE).collect()
    assert sorted((r.user_id, r.action) for r in rows) == [(1, "update"), (3, "create")]
