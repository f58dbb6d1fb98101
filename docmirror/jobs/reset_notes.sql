-- Distinct accounts with every note of origin vps1 emptied.
SELECT user_id, origin, username,
       CASE WHEN origin = 'vps1' THEN '' ELSE note END AS note, note AS old_note
FROM (SELECT DISTINCT user_id, origin, username, note FROM accounts)
