-- Accounts whose note names a document the store does not hold.
WITH s AS (
  SELECT user_id, origin, username,
         regexp_extract(coalesce(note, ''), '/document/d/([a-zA-Z0-9_-]+)', 1) AS doc_id
  FROM (SELECT DISTINCT user_id, origin, username, note FROM accounts))
SELECT * FROM s WHERE doc_id <> '' AND doc_id NOT IN (SELECT doc_id FROM doc_store)
