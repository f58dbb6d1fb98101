-- Mirrored documents whose body no longer matches the fingerprint in the note.
WITH s AS (
  SELECT user_id,
         regexp_extract(coalesce(note, ''), '/document/d/([a-zA-Z0-9_-]+)', 1) AS doc_id,
         regexp_extract(coalesce(note, ''), '[?&]h=([a-f0-9]+)', 1) AS old_hash
  FROM (SELECT DISTINCT user_id, note FROM accounts))
SELECT s.user_id, s.doc_id, s.old_hash, substr(md5(d.body), 1, 12) AS body_hash, d.trashed
FROM s JOIN doc_store d ON s.doc_id = d.doc_id
WHERE s.doc_id <> '' AND s.old_hash <> '' AND substr(md5(d.body), 1, 12) <> s.old_hash
