SELECT grain, date_trunc(grain, bday)::DATE AS period_start, sum(tcount)::BIGINT AS total,
       count(*) AS runs, count(DISTINCT account_id) AS accounts
FROM (SELECT *, unnest(['day', 'month', 'year']) AS grain FROM count_log)
GROUP BY ALL
