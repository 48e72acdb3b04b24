WITH calendar AS (
    SELECT account_id,
           unnest(generate_series(min(bday)::DATE, max(bday)::DATE, INTERVAL 1 DAY))::DATE AS day
    FROM count_log GROUP BY account_id
), series AS MATERIALIZED (
    SELECT c.account_id, c.day, count(tcount) > 0 AS logged,
           coalesce(sum(tcount), 0)::BIGINT AS total
    FROM calendar c LEFT JOIN count_log l ON l.account_id = c.account_id AND l.bday::DATE = c.day
    GROUP BY ALL
)
SELECT a.*, sum(a.total) OVER seven_days / count(*) OVER seven_days AS mean_7d,
       (sum(a.total) OVER (PARTITION BY a.account_id, year(a.day) ORDER BY a.day))::BIGINT
           AS year_to_date,
       b.total AS year_ago
FROM series a
LEFT JOIN series b ON b.account_id = a.account_id AND b.day = (a.day - INTERVAL 1 YEAR)::DATE
WINDOW seven_days AS (PARTITION BY a.account_id ORDER BY a.day ROWS 6 PRECEDING)
