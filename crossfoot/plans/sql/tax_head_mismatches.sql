WITH sides AS MATERIALIZED (
    SELECT Datasource, gstin, ctinno, invoiceno, sum(first_tax)::BIGINT AS tax,
           sum(cgst) AS cgst, sum(sgst) AS sgst, sum(igst) AS igst
    FROM ($pooled_lines)
    WHERE valid_id AND first_tax > 0
    GROUP BY ALL
)
SELECT gstin, ctinno, invoiceno, a.tax AS register_tax, b.tax AS portal_tax,
       (a.cgst - b.cgst)::DECIMAL(30, 2) AS cgst_gap,
       (a.sgst - b.sgst)::DECIMAL(30, 2) AS sgst_gap,
       (a.igst - b.igst)::DECIMAL(30, 2) AS igst_gap
FROM sides a JOIN sides b USING (gstin, ctinno, invoiceno)
WHERE a.Datasource = 'Invoice' AND b.Datasource = 'Portal' AND abs(a.tax - b.tax) <= 10
  AND (abs(cgst_gap) > 10 OR abs(sgst_gap) > 10 OR abs(igst_gap) > 10)
