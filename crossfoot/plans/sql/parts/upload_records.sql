-- The records of every well-formed upload, split into fields. The header is record 0.
WITH files AS (
    SELECT request_id, unnest(['Invoice', 'Portal']) AS Datasource, unnest([9, 18]) AS width,
           unnest([register_csv, portal_csv]) AS content
    FROM ledger_uploads
), listed AS (
    SELECT * EXCLUDE (content),
           [found FOR found IN regexp_extract_all(regexp_replace(content, '^\x{FEFF}', ''),
                                                  '(?:"[^"]*"|[^"\r\n])+')
                  IF trim(found, ' ') != ''] AS records
    FROM files
), split AS (
    SELECT *, [nullif(if(field[1] = '"', replace(field[2:-2], '""', '"'), field), '')
               FOR field IN regexp_extract_all(raw_record || ',', '((?:"[^"]*"|[^",])*),', 1)]
                  AS fields
    FROM (SELECT * EXCLUDE (records), unnest(records) AS raw_record,
                 unnest(range(len(records))) AS record_no
          FROM listed)
)
SELECT *,
       first(len(fields)) OVER (PARTITION BY request_id, Datasource ORDER BY record_no)
           AS header_fields,
       [TRY_CAST(regexp_extract(field, '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *\z', 1)
                 AS DECIMAL(18, 2)) FOR field IN fields] AS amounts,
       TRY_CAST(regexp_extract(fields[12], '^ *([+-]?\d+) *\z', 1) AS INT) AS num,
       if(abs(amounts[13]) < 1000, amounts[13], NULL)::DECIMAL(5, 2) AS rate
FROM split
