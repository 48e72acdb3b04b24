SELECT * EXCLUDE (invoiceno_New1),
       ((SELECT max(loaded_at)::DATE FROM ($stacked_lines)) - invoice_date)::INT AS age_days
FROM ($open_invoices)
