WITH invoices AS MATERIALIZED (FROM ($open_invoices) WHERE invoiceno_New1 != '')
SELECT a.invoice_id AS register_invoice_id, b.invoice_id AS portal_invoice_id, gstin, ctinno,
       a.invoiceno AS register_invoiceno, b.invoiceno AS portal_invoiceno,
       a.open_tax - b.open_tax AS tax_gap
FROM (SELECT *, invoiceno_New1 AS one FROM invoices WHERE Datasource = 'Invoice') a
JOIN (SELECT *, invoiceno_New1 AS two FROM invoices WHERE Datasource = 'Portal') b
    USING (gstin, ctinno, FY)
WHERE ($one_edit_apart)
