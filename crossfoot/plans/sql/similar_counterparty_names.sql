WITH pieces AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY Datasource, name_key, ctinno) AS size
    FROM (SELECT DISTINCT *,
                 unnest([name_key[place:place + 2] FOR place IN range(1, length(name_key) - 1)])
                     AS piece
          FROM (SELECT DISTINCT Datasource, if(Datasource = 'Portal', ctinno, '') AS ctinno,
                       upper(regexp_replace(customer_name, '[^A-Za-z0-9]', '', 'g')) AS name_key
                FROM ($stacked_lines) l
                WHERE (length(l.ctinno) = 15) = (Datasource = 'Portal')))
)
SELECT a.name_key AS register_name, b.name_key AS portal_name, b.ctinno,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM pieces a JOIN pieces b USING (piece)
WHERE a.Datasource = 'Invoice' AND b.Datasource = 'Portal'
GROUP BY a.name_key, b.name_key, b.ctinno, a.size, b.size
HAVING 10 * count(*) >= 7 * (a.size + b.size - count(*))
