SELECT Datasource, row_id, invoiceno, invoiceno_New1 FROM ($pooled_lines)
