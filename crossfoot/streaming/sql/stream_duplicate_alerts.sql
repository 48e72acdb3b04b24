SELECT ctinno, invoiceno, FY, taxablevalue, raw_tax, dup_original AS original_row_id,
       max(row_id) AS last_row_id, count(*) AS copies
FROM ($pooled_lines)
WHERE Datasource = 'Invoice' AND dup_rank > 1
GROUP BY ALL
