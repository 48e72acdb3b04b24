ctinno, FY, gstin, invoice_date, invoiceno, invoiceno_New1, taxablevalue, totaltax, Datasource,
Final_Remarks, cgst, sgst, igst
