-- Each distinct account's subscription URL resolved against its origin's base URL.
SELECT a.user_id, a.origin, a.username, a.subscription_url,
       CASE WHEN a.subscription_url IS NULL OR a.subscription_url = '' THEN NULL
            WHEN starts_with(a.subscription_url, '/') THEN o.base_url || a.subscription_url
            ELSE a.subscription_url END AS resolved_url,
       (a.subscription_url IS NULL OR a.subscription_url = '') AS no_url
FROM (SELECT DISTINCT user_id, origin, username, subscription_url FROM accounts) a
LEFT JOIN origins o ON a.origin = o.origin
