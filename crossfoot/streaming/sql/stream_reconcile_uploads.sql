SELECT request_id, case_id, status,
       if(status = 'accepted', count(*) FILTER (Final_Remarks < '6'), NULL) AS matched_lines,
       if(status = 'accepted', count(*) FILTER (Final_Remarks > '6'), NULL) AS deviation_lines,
       if(status = 'accepted', $booked_tax, NULL) AS register_tax,
       if(status = 'accepted', $filed_tax, NULL) AS portal_tax
FROM ledger_uploads
JOIN ($validate_uploads) USING (request_id)
LEFT JOIN ($reconcile_uploads) USING (request_id)
GROUP BY request_id, case_id, status
