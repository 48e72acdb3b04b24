WITH invoices AS MATERIALIZED ($open_invoices)
SELECT a.invoice_id AS register_invoice_id, b.invoice_id AS portal_invoice_id, gstin, ctinno,
       a.open_tax - b.open_tax AS tax_gap, (a.invoice_date - b.invoice_date)::INT AS day_gap,
       (row_number() OVER (PARTITION BY a.invoice_id
                           ORDER BY abs(tax_gap), abs(day_gap), b.invoice_id))::INT AS place
FROM invoices a JOIN invoices b USING (gstin, ctinno)
WHERE a.Datasource = 'Invoice' AND b.Datasource = 'Portal'
  AND abs(tax_gap) <= 10 AND abs(day_gap) <= 30
