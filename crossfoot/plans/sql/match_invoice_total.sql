SELECT Datasource, row_id, own1 AS invoice_tax, own5 IS NOT NULL AS eligible, ordinal5 AS ordinal,
       own5 AS own_tax, other5 AS other_tax, own5 - other5 AS difference, hit5 AS hit
FROM ($pooled_verdicts)
