-- Per URL: usable fetches, content changes and when it first appeared and last changed.
WITH u AS (
  SELECT DISTINCT fetch_id, url, fetched_at, substr(md5(body), 1, 12) AS content_hash
  FROM fetches WHERE status IS NOT NULL AND status < 400 AND body IS NOT NULL AND body <> ''),
p AS (
  SELECT *, lag(content_hash) OVER (PARTITION BY url ORDER BY fetched_at, fetch_id) AS prev,
         row_number() OVER (PARTITION BY url ORDER BY fetched_at, fetch_id) AS rn
  FROM u),
replay AS (
  SELECT fetch_id, url, CAST(fetched_at AS TIMESTAMP) AS fetched_at, content_hash,
         CASE WHEN rn = 1 THEN 'create' WHEN prev <> content_hash THEN 'update' ELSE 'unchanged' END AS action
  FROM p)
SELECT url, count(*) AS usable_fetches,
       count(*) FILTER (WHERE action = 'update') AS updates,
       count(DISTINCT content_hash) AS distinct_hashes,
       max(fetched_at) FILTER (WHERE action = 'create') AS first_seen,
       max(fetched_at) FILTER (WHERE action IN ('create', 'update')) AS last_change
FROM replay GROUP BY url
