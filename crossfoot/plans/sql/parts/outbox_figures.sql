-- The outbox without report_location, which differs from run to run.
SELECT d.gstin, company_name, nullif(trim(report_email, ' '), '') AS recipient,
       CASE WHEN c.gstin IS NULL THEN 'unknown_company'
            WHEN recipient IS NULL THEN 'no_address' ELSE 'ready' END AS status,
       deviation_lines, register_tax, portal_tax
FROM (SELECT gstin, count(*) AS deviation_lines,
             $booked_tax AS register_tax, $filed_tax AS portal_tax
      FROM ($customer_deviation_report) GROUP BY gstin) d
LEFT JOIN companies c ON c.gstin = d.gstin
