SELECT gstin, Final_Remarks, FY, $booked_tax AS Invoice, $filed_tax AS Portal, count(*) AS lines
FROM ($company_verdicts)
GROUP BY ALL
