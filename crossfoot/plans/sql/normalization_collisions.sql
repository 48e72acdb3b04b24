SELECT Datasource, ctinno, FY, invoiceno_New1, count(DISTINCT invoiceno) AS raw_numbers,
       min(invoiceno) AS first_number, max(invoiceno) AS last_number, count(*) AS lines,
       count(*) FILTER (dup_rank = 1 AND norm_rank > 1) AS struck_lines,
       sum(first_tax - totaltax)::BIGINT AS struck_tax
FROM ($pooled_lines)
GROUP BY ALL
HAVING raw_numbers > 1
