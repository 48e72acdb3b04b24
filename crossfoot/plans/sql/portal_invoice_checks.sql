SELECT gstin, ctinno, invoiceno, FY, count(*) AS lines,
       count(*) FILTER (abs(raw_tax * 100 - exact_value::DECIMAL(30, 2) * rate) > 1000)
           AS rate_errors,
       count(DISTINCT invoice_value) AS stated_values,
       (max(invoice_value) - sum(raw_tax + coalesce(exact_value, 0) + coalesce(cess, 0)))
           ::DECIMAL(30, 2) AS value_gap
FROM ($pooled_lines)
WHERE Datasource = 'Portal' AND dup_rank = 1 AND invoiceno != '0'
GROUP BY ALL
HAVING rate_errors > 0 OR stated_values != 1 OR abs(value_gap) > 10
