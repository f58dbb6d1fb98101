-- Stateless plan of every listing cycle from that cycle's own notes and content.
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
, latest_entry AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY cycle_id, origin, username
                                 ORDER BY listing_id DESC, pos DESC) AS rn
    FROM entries WHERE username IS NOT NULL) WHERE rn = 1),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY cycle_id, url ORDER BY fetched_at DESC, fetch_id DESC) AS rn
  FROM fetches),
latest AS (
  SELECT cycle_id, url,
         CASE WHEN status IS NOT NULL AND status < 400 AND body IS NOT NULL AND body <> ''
              THEN substr(md5(body), 1, 12) END AS content_hash
  FROM ranked WHERE rn = 1),
resolved AS (
  SELECT e.cycle_id, e.origin, e.username, e.subscription_url, e.note,
         CASE WHEN e.subscription_url IS NULL OR e.subscription_url = '' THEN NULL
              WHEN starts_with(e.subscription_url, '/') THEN o.base_url || e.subscription_url
              ELSE e.subscription_url END AS resolved_url
  FROM latest_entry e LEFT JOIN origins o ON e.origin = o.origin),
st AS (
  SELECT r.*, l.content_hash AS new_hash,
         regexp_extract(coalesce(r.note, ''), '/document/d/([a-zA-Z0-9_-]+)', 1) AS doc_id,
         regexp_extract(coalesce(r.note, ''), '[?&]h=([a-f0-9]+)', 1) AS old_hash
  FROM resolved r LEFT JOIN latest l ON r.cycle_id = l.cycle_id AND r.resolved_url = l.url),
plans AS (
  SELECT cycle_id, origin, username, resolved_url, doc_id, old_hash, new_hash,
         CASE WHEN subscription_url IS NULL OR subscription_url = '' THEN 'skip_no_url'
              WHEN new_hash IS NULL THEN 'skip_no_content'
              WHEN doc_id = '' THEN 'create'
              WHEN new_hash <> old_hash THEN 'update'
              ELSE 'unchanged' END AS action
  FROM st)
SELECT * FROM plans
