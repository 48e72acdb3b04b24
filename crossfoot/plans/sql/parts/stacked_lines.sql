-- Both ledgers in one table. Lines meet only within one scope.
SELECT * REPLACE (coalesce(gstin, '0') AS gstin,
                  coalesce(ctinno, '0') AS ctinno,
                  coalesce(invoiceno, '0') AS invoiceno),
       '' AS scope, 10 AS tolerance, false AS corrected
FROM (SELECT 'Invoice' AS Datasource, 'Portal' AS other_side, * FROM purchase_register
      UNION ALL BY NAME
      SELECT 'Portal' AS Datasource, 'Invoice' AS other_side, * FROM portal_statement)
