SELECT Datasource, row_id, gstin, ctinno, invoiceno, invoice_date, FY, taxablevalue,
       cgst, sgst, igst, valid_id, raw_tax, dup_rank, first_tax
FROM ($pooled_lines)
