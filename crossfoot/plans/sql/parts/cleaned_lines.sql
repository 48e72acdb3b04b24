-- What follows from each row of the table "lines" alone.
WITH filled AS (
    SELECT * EXCLUDE (invoice_date, taxablevalue)
             REPLACE (coalesce(cgst, 0) AS cgst, coalesce(sgst, 0) AS sgst,
                      coalesce(igst, 0) AS igst),
           trim(invoice_date, ' ') AS typed_date,
           taxablevalue AS exact_value,
           coalesce(cgst, sgst, igst) IS NULL AS no_tax_given,
           (coalesce(cgst, 0)::DECIMAL(20, 2) + coalesce(sgst, 0) + coalesce(igst, 0))
               ::DECIMAL(20, 2) AS raw_tax,
           list_reduce(
               ['2017-18', '2017-2018', '2018-19', '2018-2019', '/1718', '/1819', '/17-18',
                '17-18/', '17-18', '18-19', '/2017', '/2018', '/2019'],
               lambda rest, token: if(contains(invoiceno, token), replace(rest, token, ''), rest),
               regexp_replace(invoiceno, '[ A-Za-z]', '', 'g')) AS yearless
    FROM lines
), parsed AS (
    SELECT *, ($parsed_date) AS invoice_date,
           ltrim(translate(yearless, '-/&', ''), '0') AS core,
           [if(abs(amount) % 2 = 0.5, trunc(amount), round(amount))::BIGINT
            FOR amount IN [coalesce(exact_value, 0), raw_tax]] AS rounded
    FROM filled
)
SELECT *,
       rounded[1] AS taxablevalue,
       year(invoice_date) - (month(invoice_date) < 4)::INT AS start_year,
       CASE WHEN start_year BETWEEN 2017 AND 2020 OR (corrected AND start_year IS NOT NULL)
            THEN printf('%04d-%02d', start_year, (start_year + 1) % 100) ELSE '0' END AS FY,
       if(invoiceno = '0' OR (corrected AND core = ''), invoiceno, core) AS invoiceno_New1
FROM parsed
