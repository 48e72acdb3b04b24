-- The one-sided lines of each company, gathered into invoices.
SELECT Datasource, min(row_id) AS invoice_id, gstin, ctinno, invoiceno, FY,
       min(invoice_date) AS invoice_date, count(*) AS lines, sum(totaltax)::BIGINT AS open_tax,
       invoiceno_New1
FROM ($company_verdicts)
WHERE Final_Remarks LIKE 'Available%'
GROUP BY ALL
