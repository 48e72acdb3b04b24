SELECT coalesce(v.Final_Remarks, 'GrandTotal') AS Final_Remarks, coalesce(v.FY, '') AS FY,
       $booked_tax AS Invoice, $filed_tax AS Portal
FROM ($pooled_verdicts) v
GROUP BY GROUPING SETS ((v.Final_Remarks, v.FY), ())
