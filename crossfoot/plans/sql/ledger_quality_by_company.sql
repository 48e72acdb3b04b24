SELECT Datasource, gstin, count(*) AS lines,
       count(*) FILTER (ctinno = '0') AS missing_id,
       count(*) FILTER (NOT valid_id AND ctinno != '0') AS bad_length_id,
       count(*) FILTER (invoiceno = '0') AS missing_number,
       count(*) FILTER (invoice_date IS NULL) AS no_date,
       count(invoice_date) FILTER (FY = '0') AS unknown_year,
       count(*) FILTER (exact_value IS NULL) AS missing_value,
       count(*) FILTER (no_tax_given) AS missing_tax,
       count(*) FILTER (raw_tax < 0) AS negative_tax,
       count(*) FILTER (dup_rank > 1) AS exact_duplicates
FROM ($pooled_lines)
GROUP BY ALL
