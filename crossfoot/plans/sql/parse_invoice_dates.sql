SELECT Datasource, row_id, invoice_date, FY FROM ($pooled_lines)
