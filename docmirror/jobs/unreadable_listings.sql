-- Listing responses that yield no accounts, with the reason.
WITH l AS (
  SELECT listing_id, origin, cycle_id, status, body,
         CASE WHEN body IS NOT NULL AND json_valid(body) THEN body::JSON END AS j
  FROM listings),
r AS (
  SELECT *, CASE WHEN status IS NULL THEN 'no_response'
                 WHEN status >= 400 THEN 'http_error'
                 WHEN j IS NULL THEN 'not_json'
                 WHEN json_type(j) <> 'OBJECT' OR json_type(j, '$.users') IS DISTINCT FROM 'ARRAY' THEN 'no_users'
            END AS reason
  FROM l)
SELECT listing_id, origin, cycle_id, status, reason FROM r WHERE reason IS NOT NULL
