SELECT account_id, posted_at::DATE AS day, count(DISTINCT post_id) AS greetings,
       count(DISTINCT friend_id) AS friends
FROM greeting_posts
WHERE outcome = 'posted' AND posted_at IS NOT NULL
GROUP BY ALL
