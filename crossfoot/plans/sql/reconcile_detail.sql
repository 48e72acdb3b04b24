SELECT row_id, $detail_columns FROM ($pooled_verdicts)
