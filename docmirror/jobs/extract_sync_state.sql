-- Document id and fingerprint recovered from each distinct account's note.
SELECT user_id, origin, username,
       regexp_extract(coalesce(note, ''), '/document/d/([a-zA-Z0-9_-]+)', 1) AS doc_id,
       regexp_extract(coalesce(note, ''), '[?&]h=([a-f0-9]+)', 1) AS old_hash
FROM (SELECT DISTINCT user_id, origin, username, note FROM accounts)
