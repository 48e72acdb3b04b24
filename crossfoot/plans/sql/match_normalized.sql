SELECT Datasource, row_id, ordinal2 AS ordinal, own2 AS own_tax, other2 AS other_tax,
       own2 - other2 AS difference, hit2 AS hit
FROM ($pooled_verdicts)
