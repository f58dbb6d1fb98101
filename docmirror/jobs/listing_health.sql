-- Failed responses, entries and listed accounts per origin and cycle.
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
  FROM el WHERE json_type(e) = 'OBJECT')
, resp AS (
  SELECT l.origin, l.cycle_id, count(*) AS responses,
         count(*) FILTER (WHERE r.listing_id IS NULL) AS failed
  FROM l LEFT JOIN readable r ON l.listing_id = r.listing_id
  GROUP BY l.origin, l.cycle_id),
ent AS (
  SELECT origin, cycle_id, count(*) AS entries, count(DISTINCT username) AS accounts
  FROM entries GROUP BY origin, cycle_id)
SELECT resp.origin, resp.cycle_id, responses, failed,
       coalesce(ent.entries, 0) AS entries, coalesce(ent.accounts, 0) AS accounts
FROM resp LEFT JOIN ent ON resp.origin = ent.origin AND resp.cycle_id = ent.cycle_id
