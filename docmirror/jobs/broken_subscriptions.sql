-- URLs whose fetches were all unusable, with the kinds of failure.
WITH f AS (
  SELECT DISTINCT fetch_id, url, origin, cycle_id, fetched_at, status, (body IS NULL OR body = '') AS empty FROM fetches)
SELECT url, arg_max(origin, (fetched_at, fetch_id)) AS origin, count(DISTINCT cycle_id) AS cycles,
       count(*) FILTER (WHERE status >= 400) AS http_error,
       count(*) FILTER (WHERE status IS NULL) AS no_response,
       count(*) FILTER (WHERE status < 400 AND empty) AS empty_body
FROM f GROUP BY url
HAVING count(*) FILTER (WHERE status < 400 AND NOT empty) = 0
