-- What the document behind each note serves, compared with the planned content.
WITH planned AS (
WITH acc AS (SELECT DISTINCT * FROM accounts),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) AS rn
  FROM fetches),
latest AS (
  SELECT url,
         CASE WHEN status IS NOT NULL AND status < 400 AND body IS NOT NULL AND body <> ''
              THEN substr(md5(body), 1, 12) END AS content_hash
  FROM ranked WHERE rn = 1),
resolved AS (
  SELECT a.*,
         CASE WHEN a.subscription_url IS NULL OR a.subscription_url = '' THEN NULL
              WHEN starts_with(a.subscription_url, '/') THEN o.base_url || a.subscription_url
              ELSE a.subscription_url END AS resolved_url
  FROM acc a LEFT JOIN origins o ON a.origin = o.origin),
st AS (
  SELECT r.*, l.content_hash AS new_hash,
         regexp_extract(coalesce(r.note, ''), '/document/d/([a-zA-Z0-9_-]+)', 1) AS doc_id,
         regexp_extract(coalesce(r.note, ''), '[?&]h=([a-f0-9]+)', 1) AS old_hash
  FROM resolved r LEFT JOIN latest l ON r.resolved_url = l.url)
SELECT user_id, origin, username, resolved_url, doc_id, old_hash, new_hash,
       CASE WHEN username IS NULL THEN 'invalid'
            WHEN subscription_url IS NULL OR subscription_url = '' THEN 'skip_no_url'
            WHEN new_hash IS NULL THEN 'skip_no_content'
            WHEN doc_id = '' THEN 'create'
            WHEN new_hash <> old_hash THEN 'update'
            ELSE 'unchanged' END AS action
FROM st
)
SELECT p.user_id, p.origin, p.username, p.doc_id,
       CASE WHEN d.doc_id IS NULL THEN 'missing'
            WHEN d.trashed THEN 'trashed'
            WHEN NOT d.link_readable THEN 'private'
            WHEN p.new_hash IS NULL THEN 'unknown'
            WHEN substr(md5(d.body), 1, 12) = p.new_hash THEN 'current'
            ELSE 'outdated' END AS state
FROM planned p LEFT JOIN doc_store d ON d.doc_id = p.doc_id
WHERE p.doc_id <> ''
