SELECT request_id, record_no, fields[1] AS gstin, fields[2] AS invoice_date,
       fields[3] AS customer_name, fields[4] AS invoiceno, fields[5] AS ctinno,
       amounts[6] AS taxablevalue, amounts[7] AS cgst, amounts[8] AS sgst, amounts[9] AS igst
FROM ($upload_records)
WHERE Datasource = 'Invoice' AND header_fields = width AND record_no > 0 AND len(fields) <= width
