SELECT posted_at::DATE AS day, count(DISTINCT post_id) AS greetings,
       count(DISTINCT account_id) AS accounts,
       count(DISTINCT post_id) FILTER (received_at::DATE > posted_at::DATE) AS late_greetings
FROM greeting_posts
WHERE outcome = 'posted' AND posted_at IS NOT NULL
GROUP BY ALL
