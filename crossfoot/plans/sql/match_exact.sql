SELECT Datasource, row_id, ordinal1 AS ordinal, own1 AS own_tax, other1 AS other_tax,
       own1 - other1 AS difference, hit1 AS hit
FROM ($pooled_verdicts)
