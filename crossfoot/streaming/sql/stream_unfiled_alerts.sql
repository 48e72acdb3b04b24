SELECT *, if(filed_at IS NULL, 'overdue', 'filed_late') AS status
FROM (SELECT gstin, ctinno, FY, invoiceno_New1,
             min(loaded_at) FILTER (Datasource = 'Invoice') AS booked_at,
             min(loaded_at) FILTER (Datasource = 'Portal') AS filed_at
      FROM ($pooled_lines)
      WHERE valid_id AND invoiceno != '0' AND raw_tax > 0
      GROUP BY ALL)
WHERE coalesce(filed_at, (SELECT max(loaded_at) FROM portal_statement))
      > booked_at + INTERVAL 60 DAY
