WITH invoices AS (
    SELECT ctinno, bool_or(counter_filing_status IN ('N', 'n')) AS pending,
           date_diff('month', min(invoice_date),
                     min(CASE WHEN regexp_full_match(period, '(0[1-9]|1[0-2])\d{4}')
                              THEN make_date(period[3:]::INT, period[:2]::INT, 1) END)) AS delay
    FROM ($pooled_lines)
    WHERE Datasource = 'Portal' AND valid_id AND invoiceno != '0'
    GROUP BY ctinno, invoiceno, FY
)
SELECT ctinno, count(*) AS invoices, count(delay) AS timed_invoices,
       count(*) FILTER (delay > 0) AS late_invoices, sum(delay) / count(delay) AS mean_delay,
       max(delay)::INT AS max_delay, count(*) FILTER (pending) AS pending_invoices
FROM invoices
GROUP BY ctinno
