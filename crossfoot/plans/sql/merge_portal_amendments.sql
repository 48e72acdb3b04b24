WITH deciding AS (
    FROM portal_amendments
    WHERE change_type IN ('insert', 'update', 'delete')
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT * FROM portal_statement WHERE row_id NOT IN (SELECT row_id FROM deciding)
UNION ALL BY NAME
SELECT * EXCLUDE (change_id, change_type, changed_at), changed_at AS loaded_at
FROM deciding WHERE change_type != 'delete'
