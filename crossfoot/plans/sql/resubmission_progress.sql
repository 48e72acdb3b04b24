WITH compared AS (
    SELECT case_id, request_id,
           lag(request_id) OVER (PARTITION BY case_id ORDER BY submitted_at, request_id)
               AS previous_request_id
    FROM ledger_uploads JOIN ($validate_uploads) USING (request_id)
    WHERE status = 'accepted'
    QUALIFY previous_request_id IS NOT NULL
), both_requests AS (
    SELECT c.*, Datasource, ctinno, invoiceno, FY, totaltax, d.request_id = c.request_id AS is_new,
           Final_Remarks[1] NOT BETWEEN '1' AND '5' AS deviates
    FROM compared c
    JOIN ($reconcile_uploads) d ON d.request_id IN (c.request_id, c.previous_request_id)
), items AS (
    SELECT case_id, request_id, previous_request_id, Datasource, ctinno, invoiceno, FY,
           count(*) FILTER (deviates AND NOT is_new) AS old_lines,
           count(*) FILTER (deviates AND is_new) AS new_lines,
           sum(if(deviates AND NOT is_new, totaltax, 0))::BIGINT AS old_tax,
           sum(if(deviates AND is_new, totaltax, 0))::BIGINT AS new_tax,
           bool_or(is_new) AS present
    FROM both_requests
    GROUP BY ALL
)
SELECT * EXCLUDE (present),
       CASE WHEN old_lines = 0 THEN 'new' WHEN new_lines > 0 THEN 'remaining'
            WHEN present THEN 'cleared' ELSE 'gone' END AS status
FROM items
WHERE old_lines + new_lines > 0
