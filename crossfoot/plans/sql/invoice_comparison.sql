SELECT *, register_tax - portal_tax AS difference,
       CASE WHEN register_tax = 0 AND portal_tax = 0 THEN 'no_tax'
            WHEN portal_tax = 0 THEN 'register_only'
            WHEN register_tax = 0 THEN 'portal_only'
            WHEN abs(difference) <= 10 THEN 'agreed'
            WHEN difference > 0 THEN 'register_higher'
            ELSE 'portal_higher' END AS status
FROM (SELECT ctinno, invoiceno,
             count(*) FILTER (Datasource = 'Invoice') AS register_lines,
             count(*) FILTER (Datasource = 'Portal') AS portal_lines,
             sum(if(Datasource = 'Invoice', first_tax, 0))::BIGINT AS register_tax,
             sum(if(Datasource = 'Portal', first_tax, 0))::BIGINT AS portal_tax
      FROM ($pooled_lines)
      GROUP BY ALL)
