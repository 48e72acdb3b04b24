WITH latest AS (
    SELECT case_id, request_id
    FROM ledger_uploads JOIN ($validate_uploads) USING (request_id)
    WHERE status = 'accepted'
    QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY submitted_at DESC, request_id DESC) = 1
), detail AS MATERIALIZED ($reconcile_uploads)
SELECT case_id, request_id, Final_Remarks, FY, $booked_tax AS Invoice, $filed_tax AS Portal
FROM latest JOIN detail USING (request_id) GROUP BY ALL
UNION ALL
SELECT case_id, request_id, 'GrandTotal', '', $booked_tax, $filed_tax
FROM latest LEFT JOIN detail USING (request_id) GROUP BY ALL
