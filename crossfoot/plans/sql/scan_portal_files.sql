SELECT request_id, record_no, fields[1] AS gstin, fields[2] AS period, fields[3] AS ctinno,
       fields[4] AS customer_name, fields[5] AS counter_filing_status, fields[6] AS invoiceno,
       amounts[7] AS invoice_value, fields[8] AS invoice_date, fields[9] AS placeofsupply,
       fields[10] AS invoicetype, fields[11] AS reversecharge, num, rate,
       amounts[14] AS taxablevalue, amounts[15] AS igst, amounts[16] AS cgst, amounts[17] AS sgst,
       amounts[18] AS cess
FROM ($upload_records)
WHERE Datasource = 'Portal' AND header_fields = width AND record_no > 0 AND len(fields) <= width
