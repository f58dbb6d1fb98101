-- Class of sync state carried by each distinct account's note.
WITH s AS (
  SELECT user_id, origin, username, note,
         regexp_extract(coalesce(note, ''), '/document/d/([a-zA-Z0-9_-]+)', 1) AS doc_id,
         regexp_extract(coalesce(note, ''), '[?&]h=([a-f0-9]+)', 1) AS old_hash
  FROM (SELECT DISTINCT user_id, origin, username, note FROM accounts))
SELECT user_id, origin, username,
       CASE WHEN note IS NULL OR note = '' THEN 'empty'
            WHEN doc_id <> '' AND old_hash <> '' THEN 'mirror'
            WHEN doc_id <> '' THEN 'id_only'
            WHEN old_hash <> '' THEN 'hash_only'
            ELSE 'free_text' END AS note_class
FROM s
