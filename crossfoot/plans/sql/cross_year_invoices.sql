WITH sides AS MATERIALIZED (
    SELECT Datasource, ctinno, invoiceno, sum(first_tax)::BIGINT AS tax,
           string_agg(DISTINCT FY, ',' ORDER BY FY) AS listed_years
    FROM ($pooled_lines)
    WHERE valid_id AND first_tax > 0
    GROUP BY ALL
)
SELECT ctinno, invoiceno, a.listed_years AS register_years, b.listed_years AS portal_years,
       a.tax AS register_tax, b.tax AS portal_tax, abs(a.tax - b.tax) <= 10 AS agreed
FROM sides a JOIN sides b USING (ctinno, invoiceno)
WHERE a.Datasource = 'Invoice' AND b.Datasource = 'Portal' AND a.listed_years != b.listed_years
