WITH lines AS (
    SELECT * REPLACE (allowed_difference::VARCHAR AS scope, allowed_difference AS tolerance)
    FROM (SELECT *, unnest([0, 1, 10, 100]) AS allowed_difference FROM ($stacked_lines))
)
SELECT allowed_difference, Datasource, Final_Remarks,
       count(*) AS lines, sum(totaltax)::BIGINT AS tax
FROM ($line_verdicts)
GROUP BY ALL
