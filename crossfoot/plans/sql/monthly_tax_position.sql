SELECT *, register_tax - confirmed_tax AS unconfirmed_tax,
       if(invoice_month = 'unknown', NULL,
          sum(register_tax - portal_tax) OVER (PARTITION BY gstin, invoice_month = 'unknown'
                                               ORDER BY invoice_month))::BIGINT AS running_gap
FROM (SELECT gstin, coalesce((invoice_date::VARCHAR)[:7], 'unknown') AS invoice_month,
             $booked_tax AS register_tax, $filed_tax AS portal_tax,
             sum(if(Datasource = 'Invoice' AND is_matched, totaltax, 0))::BIGINT AS confirmed_tax
      FROM ($company_verdicts)
      GROUP BY ALL)
