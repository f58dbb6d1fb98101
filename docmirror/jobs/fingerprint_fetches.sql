-- Fingerprint of every distinct fetch's body.
SELECT DISTINCT fetch_id, url, status, substr(md5(body), 1, 12) AS content_hash FROM fetches
