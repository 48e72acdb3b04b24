-- The table "lines" after cleaning and both searches for duplicates.
WITH as_written AS (
    SELECT *, row_number() OVER copies AS dup_rank, min(row_id) OVER copies AS dup_original
    FROM ($cleaned_lines)
    WINDOW copies AS (PARTITION BY scope, Datasource, ctinno, invoiceno, FY, taxablevalue, raw_tax,
                                   coalesce(rate, 0) ORDER BY row_id)
), taxed AS (
    SELECT *, if(dup_rank > 1 OR raw_tax < 0 OR invoiceno = '0', 0, rounded[2]) AS first_tax
    FROM as_written
), as_normalized AS (
    SELECT *, row_number() OVER copies AS norm_rank, min(row_id) OVER copies AS norm_original
    FROM taxed
    WINDOW copies AS (PARTITION BY scope, Datasource, ctinno, invoiceno_New1, FY, taxablevalue,
                                   first_tax, coalesce(rate, 0) ORDER BY row_id)
)
SELECT *, length(ctinno) = 15 AS valid_id, dup_rank > 1 OR norm_rank > 1 AS is_duplicate,
       if(norm_rank > 1, 0, first_tax) AS totaltax
FROM as_normalized
