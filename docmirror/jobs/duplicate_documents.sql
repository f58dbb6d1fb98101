-- Accounts that own several live documents, by their note or by a title that is theirs alone.
WITH a AS (
  SELECT DISTINCT user_id, origin, username, regexp_extract(coalesce(note, ''), '/document/d/([a-zA-Z0-9_-]+)', 1) AS doc_id,
         regexp_replace(regexp_replace(regexp_replace(origin || '_' || username, '^[^_]*_', ''),
           '[\x{10000}-\x{10FFFF}]', '__', 'g'), '[^a-zA-Z0-9._-]', '_', 'g') AS title
  FROM accounts),
live AS (SELECT doc_id, title FROM doc_store WHERE NOT trashed),
alone AS (SELECT title FROM a WHERE title IS NOT NULL GROUP BY title HAVING count(*) = 1),
owned AS (
  SELECT a.user_id, a.origin, a.username, l.doc_id, true AS named FROM a JOIN live l ON l.doc_id = a.doc_id
  UNION ALL
  SELECT a.user_id, a.origin, a.username, l.doc_id, false FROM a JOIN alone USING (title) JOIN live l ON l.title = a.title
  WHERE l.doc_id NOT IN (SELECT doc_id FROM a))
SELECT * FROM owned WHERE user_id IN (SELECT user_id FROM owned GROUP BY user_id HAVING count(*) > 1)
