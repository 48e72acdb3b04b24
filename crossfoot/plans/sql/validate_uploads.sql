SELECT request_id,
       CASE WHEN count(*) FILTER (Datasource = 'Invoice') = 0 THEN 'missing_register'
            WHEN count(*) FILTER (Datasource = 'Portal') = 0 THEN 'missing_portal'
            WHEN bool_or(Datasource = 'Invoice' AND header_fields != 9) THEN 'bad_register_columns'
            WHEN bool_or(Datasource = 'Portal' AND header_fields != 18) THEN 'bad_portal_columns'
            ELSE 'accepted' END AS status,
       count(*) FILTER (Datasource = 'Invoice' AND record_no > 0) AS register_records,
       count(*) FILTER (Datasource = 'Portal' AND record_no > 0) AS portal_records
FROM ledger_uploads LEFT JOIN ($upload_records) USING (request_id)
GROUP BY request_id
