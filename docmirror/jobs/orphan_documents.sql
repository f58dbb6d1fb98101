-- Documents no current account's note points to.
SELECT doc_id, title, trashed FROM doc_store
WHERE doc_id NOT IN (
  SELECT regexp_extract(coalesce(note, ''), '/document/d/([a-zA-Z0-9_-]+)', 1) FROM accounts)
