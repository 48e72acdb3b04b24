WITH invoices AS MATERIALIZED ($open_invoices),
nearby AS MATERIALIZED (
    SELECT a.Datasource, a.invoice_id, a.open_tax, b.invoice_id AS part_id, b.open_tax AS part_tax
    FROM invoices a JOIN invoices b USING (gstin, ctinno)
    WHERE a.Datasource != b.Datasource AND abs(a.invoice_date - b.invoice_date) <= 30
)
SELECT Datasource, invoice_id, open_tax, a.part_id AS first_invoice_id,
       b.part_id AS second_invoice_id, open_tax - a.part_tax - b.part_tax AS tax_gap
FROM nearby a JOIN nearby b USING (Datasource, invoice_id, open_tax)
WHERE a.part_id < b.part_id AND abs(tax_gap) <= 10
QUALIFY row_number() OVER (PARTITION BY Datasource, invoice_id
                           ORDER BY abs(tax_gap), a.part_id, b.part_id) = 1
