WITH lines AS (
    SELECT * REPLACE (closing::VARCHAR AS scope)
    FROM (SELECT *, unnest(range(2018, 2023)) AS closing FROM ($stacked_lines))
    WHERE loaded_at < make_date(closing, 4, 1)
), runs AS (
    SELECT Datasource, row_id, Final_Remarks, closing,
           closing - row_number() OVER (PARTITION BY Datasource, row_id, Final_Remarks
                                        ORDER BY closing) AS run
    FROM ($line_verdicts)
)
SELECT Datasource, row_id, make_date(min(closing), 4, 1) AS valid_from,
       make_date(nullif(max(closing), 2022) + 1, 4, 1) AS valid_to, Final_Remarks
FROM runs
GROUP BY Datasource, row_id, Final_Remarks, run
