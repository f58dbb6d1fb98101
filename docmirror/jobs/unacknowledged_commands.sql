-- Sent commands whose write was not acknowledged, with the reason.
WITH r AS (SELECT DISTINCT command_id, ok, doc_id, error FROM receipts),
m AS (
  SELECT s.*, r.command_id IS NOT NULL AS has_receipt, r.ok AS r_ok, r.error AS r_error,
         coalesce(CASE WHEN s.action = 'create'
                       THEN r.ok AND r.doc_id IS NOT NULL AND r.doc_id <> ''
                       ELSE r.ok END, false) AS acked
  FROM sent_commands s LEFT JOIN r ON s.command_id = r.command_id)
SELECT command_id, cycle_id, origin, username, action,
       CASE WHEN NOT has_receipt THEN 'no_receipt' WHEN NOT r_ok THEN 'rejected' ELSE 'no_doc_id' END AS reason,
       r_error AS error
FROM m WHERE NOT acked
