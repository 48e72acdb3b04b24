SELECT account_id, day, coalesce(greetings, total) AS tcount,
       CASE WHEN greetings IS NULL THEN 'kept' WHEN total IS NULL THEN 'inserted'
            ELSE 'replaced' END AS origin
FROM (SELECT account_id, bday::DATE AS day, sum(tcount)::BIGINT AS total
      FROM count_log GROUP BY ALL)
FULL JOIN ($daily_greeting_count) USING (account_id, day)
