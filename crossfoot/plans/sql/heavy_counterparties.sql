SELECT Datasource, ctinno, count(*) AS lines,
       (sum(count(*)) OVER (PARTITION BY Datasource))::BIGINT AS side_lines
FROM ($stacked_lines)
GROUP BY Datasource, ctinno
QUALIFY count(*) * 200 >= side_lines
