-- Acknowledged creates whose returned link would not carry the document id.
WITH r AS (SELECT DISTINCT command_id, ok, doc_id, doc_link FROM receipts),
m AS (
  SELECT s.command_id, s.origin, s.username, r.doc_id, r.doc_link
  FROM sent_commands s JOIN r ON s.command_id = r.command_id
  WHERE s.action = 'create' AND r.ok AND r.doc_id IS NOT NULL AND r.doc_id <> ''),
p AS (
  SELECT *, CASE WHEN doc_link IS NULL OR doc_link = '' THEN 'missing_link'
                 WHEN regexp_extract(doc_link, '/document/d/([a-zA-Z0-9_-]+)', 1) <> doc_id THEN 'id_not_in_link'
            END AS problem
  FROM m)
SELECT command_id, origin, username, doc_id, doc_link, problem FROM p WHERE problem IS NOT NULL
