-- Latest usable content fingerprint at each distinct account's resolved URL.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) AS rn
  FROM fetches),
l AS (
  SELECT url, fetch_id,
         CASE WHEN status IS NOT NULL AND status < 400 AND body IS NOT NULL AND body <> ''
              THEN substr(md5(body), 1, 12) END AS content_hash
  FROM ranked WHERE rn = 1),
r AS (
  SELECT a.user_id,
         CASE WHEN a.subscription_url IS NULL OR a.subscription_url = '' THEN NULL
              WHEN starts_with(a.subscription_url, '/') THEN o.base_url || a.subscription_url
              ELSE a.subscription_url END AS resolved_url
  FROM (SELECT DISTINCT user_id, origin, subscription_url FROM accounts) a
  LEFT JOIN origins o ON a.origin = o.origin)
SELECT r.user_id, r.resolved_url, l.fetch_id, l.content_hash, l.content_hash IS NOT NULL AS has_content
FROM r LEFT JOIN l ON r.resolved_url = l.url
