-- Live documents that only notes of removed accounts name.
WITH l AS (
  SELECT listing_id, origin, cycle_id, status, body,
         CASE WHEN body IS NOT NULL AND json_valid(body) THEN body::JSON END AS j
  FROM listings),
readable AS (
  SELECT * FROM l
  WHERE status IS NOT NULL AND status < 400 AND j IS NOT NULL
    AND json_type(j) = 'OBJECT' AND json_type(j, '$.users') = 'ARRAY'),
el AS (
  SELECT listing_id, origin, cycle_id, i::INTEGER AS pos, json_extract(j, '$.users[' || i || ']') AS e
  FROM readable, range(0, json_array_length(j, '$.users')::BIGINT) t(i)),
entries AS (
  SELECT listing_id, pos, origin, cycle_id,
         json_extract_string(e, '$.username') AS username,
         json_extract_string(e, '$.subscription_url') AS subscription_url,
         json_extract_string(e, '$.note') AS note,
         json_extract_string(e, '$.status') AS user_status
  FROM el WHERE json_type(e) = 'OBJECT'),
gone AS (
  SELECT e.*, regexp_extract(coalesce(e.note, ''), '/document/d/([a-zA-Z0-9_-]+)', 1) AS doc_id FROM entries e
  WHERE e.username IS NOT NULL AND e.origin IN (SELECT origin FROM accounts)
    AND NOT EXISTS (SELECT 1 FROM accounts a WHERE a.origin = e.origin AND a.username = e.username))
SELECT g.doc_id, arg_max(g.origin, (g.cycle_id, g.listing_id, g.pos)) AS origin,
       arg_max(g.username, (g.cycle_id, g.listing_id, g.pos)) AS username
FROM gone g JOIN doc_store d ON d.doc_id = g.doc_id AND NOT d.trashed
WHERE g.doc_id NOT IN (SELECT regexp_extract(coalesce(note, ''), '/document/d/([a-zA-Z0-9_-]+)', 1) FROM accounts)
GROUP BY g.doc_id
