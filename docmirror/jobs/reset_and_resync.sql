-- Notes of origin vps1 emptied, then one pass.
WITH acc AS (SELECT DISTINCT * FROM accounts),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) AS rn
  FROM fetches),
latest AS (
  SELECT url, body,
         CASE WHEN status IS NOT NULL AND status < 400 AND body IS NOT NULL AND body <> ''
              THEN substr(md5(body), 1, 12) END AS content_hash
  FROM ranked WHERE rn = 1),
resolved AS (
  SELECT a.*,
         CASE WHEN a.subscription_url IS NULL OR a.subscription_url = '' THEN NULL
              WHEN starts_with(a.subscription_url, '/') THEN o.base_url || a.subscription_url
              ELSE a.subscription_url END AS resolved_url
  FROM (SELECT * REPLACE (CASE WHEN origin = 'vps1' THEN '' ELSE note END AS note) FROM acc) a LEFT JOIN origins o ON a.origin = o.origin),
st AS (
  SELECT r.*, l.content_hash AS new_hash, l.body AS content,
         regexp_extract(coalesce(r.note, ''), '/document/d/([a-zA-Z0-9_-]+)', 1) AS parsed_id,
         regexp_extract(coalesce(r.note, ''), '[?&]h=([a-f0-9]+)', 1) AS old_hash
  FROM resolved r LEFT JOIN latest l ON r.resolved_url = l.url),
planned AS (
  SELECT *,
         CASE WHEN username IS NULL THEN 'invalid'
              WHEN subscription_url IS NULL OR subscription_url = '' THEN 'skip_no_url'
              WHEN new_hash IS NULL THEN 'skip_no_content'
              WHEN parsed_id = '' THEN 'create'
              WHEN new_hash <> old_hash THEN 'update'
              ELSE 'unchanged' END AS action
  FROM st),
outcomes AS (
  SELECT p.*,
         CASE WHEN action = 'create' THEN 'created'
              WHEN action = 'update' AND parsed_id IN (SELECT doc_id FROM doc_store) THEN 'updated'
              WHEN action = 'update' THEN 'update_failed'
              ELSE action END AS outcome
  FROM planned p),
final AS (
  SELECT *,
         CASE WHEN outcome = 'created'
              THEN 'D' || substr(sha256(sha256(concat_ws(chr(31), '1', origin, username, CAST(user_id AS VARCHAR)))), 1, 32)
              ELSE parsed_id END AS doc_id
  FROM outcomes)
SELECT user_id, origin, username, outcome, doc_id FROM final
