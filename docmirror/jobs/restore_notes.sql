-- The last listed note of each account of vps1 that names a live document.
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
candidates AS (
  SELECT e.username, e.note, (e.cycle_id, e.listing_id, e.pos) AS listed
  FROM entries e JOIN doc_store d ON d.doc_id = regexp_extract(coalesce(e.note, ''), '/document/d/([a-zA-Z0-9_-]+)', 1) AND NOT d.trashed
  WHERE e.origin = 'vps1'),
last AS (SELECT username, arg_max(note, listed) AS note FROM candidates GROUP BY username)
SELECT a.user_id, a.username, coalesce(l.note, '') AS note, l.note IS NOT NULL AS restored
FROM (SELECT DISTINCT user_id, username FROM accounts WHERE origin = 'vps1') a LEFT JOIN last l ON a.username = l.username
