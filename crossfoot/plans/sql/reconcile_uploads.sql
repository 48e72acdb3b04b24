WITH purchase_register AS (SELECT *, record_no AS row_id FROM ($scan_register_files)),
portal_statement AS (SELECT *, record_no AS row_id FROM ($scan_portal_files)),
lines AS (
    SELECT * REPLACE (request_id::VARCHAR AS scope)
    FROM ($stacked_lines)
    WHERE request_id IN (SELECT request_id FROM ($validate_uploads) WHERE status = 'accepted')
)
SELECT request_id, record_no, $detail_columns FROM ($line_verdicts)
