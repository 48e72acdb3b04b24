SELECT Datasource, row_id, ordinal4 AS ordinal, partner4 IS NOT NULL AS paired, own4 AS own_tax,
       other4 AS other_tax, hit4 AS hit
FROM ($pooled_verdicts)
