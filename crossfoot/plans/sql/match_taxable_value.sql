SELECT Datasource, row_id, own3 IS NOT NULL AS eligible, ordinal3 AS ordinal, own3 AS own_tax,
       other3 AS other_tax, own3 - other3 AS difference, hit3 AS hit
FROM ($pooled_verdicts)
