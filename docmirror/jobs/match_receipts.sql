-- Sent commands gated on their acknowledgements.
WITH r AS (SELECT DISTINCT command_id, ok, doc_id, doc_link FROM receipts)
SELECT s.command_id, s.origin, s.username, s.action,
       r.command_id IS NOT NULL AS has_receipt,
       coalesce(CASE WHEN s.action = 'create'
                     THEN r.ok AND r.doc_id IS NOT NULL AND r.doc_id <> ''
                     ELSE r.ok END, false) AS acked,
       CASE WHEN s.action = 'create' THEN r.doc_id ELSE s.doc_id END AS doc_id,
       r.doc_link
FROM sent_commands s LEFT JOIN r ON s.command_id = r.command_id
