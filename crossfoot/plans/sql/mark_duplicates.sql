SELECT Datasource, row_id, invoiceno_New1, norm_rank, is_duplicate,
       CASE WHEN dup_rank > 1 THEN dup_original WHEN norm_rank > 1 THEN norm_original END
           AS duplicate_of,
       totaltax
FROM ($pooled_lines)
