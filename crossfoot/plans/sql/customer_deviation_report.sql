SELECT row_id, $detail_columns FROM ($company_verdicts) WHERE NOT is_matched
