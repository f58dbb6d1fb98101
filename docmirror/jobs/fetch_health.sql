-- Usability of each URL's latest fetch, counted per origin of that fetch.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) AS rn
  FROM fetches),
l AS (SELECT * FROM ranked WHERE rn = 1)
SELECT origin, count(*) AS urls,
       count(*) FILTER (WHERE status IS NOT NULL AND status < 400 AND body IS NOT NULL AND body <> '') AS usable,
       count(*) FILTER (WHERE status >= 400) AS http_error,
       count(*) FILTER (WHERE status IS NULL) AS no_response,
       count(*) FILTER (WHERE status < 400 AND (body IS NULL OR body = '')) AS empty_body
FROM l GROUP BY origin
