WITH lines AS (SELECT * REPLACE (true AS corrected) FROM ($stacked_lines)),
-- The other side's total is that of both sides less one's own.
by_number AS (
    SELECT *,
           sum(first_tax) OVER (PARTITION BY ctinno, invoiceno, Datasource) AS own1,
           sum(first_tax) OVER (PARTITION BY ctinno, invoiceno) - own1 AS other1,
           sum(totaltax) OVER (PARTITION BY ctinno, invoiceno_New1, FY, Datasource) AS own2,
           sum(totaltax) OVER (PARTITION BY ctinno, invoiceno_New1, FY) - own2 AS other2,
           sum(totaltax) OVER (PARTITION BY ctinno, FY, Datasource) AS own4,
           sum(totaltax) OVER (PARTITION BY ctinno, FY) - own4 AS other4,
           abs(own1 - other1) <= 10 AND other1 != 0 AND dup_rank = 1 AS hit1,
           abs(own2 - other2) <= 10 AND other2 != 0 AND norm_rank = 1 AS hit2,
           abs(own4 - other4) <= 10 AND other4 != 0 AS hit4,
           if(hit1 OR hit2, 0, totaltax) AS tax3
    FROM ($ranked_lines)
), by_value AS (
    SELECT *,
           sum(tax3) OVER (PARTITION BY ctinno, taxablevalue, FY, Datasource) AS own3,
           sum(tax3) OVER (PARTITION BY ctinno, taxablevalue, FY) - own3 AS other3,
           NOT (hit1 OR hit2) AND abs(own3 - other3) <= 10 AND other3 != 0 AS hit3,
           if(hit3, 0, tax3) AS tax5
    FROM by_number
), by_total AS (
    SELECT *,
           sum(tax5) OVER (PARTITION BY ctinno, own1, FY, Datasource) AS own5,
           sum(tax5) OVER (PARTITION BY ctinno, own1, FY) - own5 AS other5,
           abs(own5 - other5) <= 10 AND other5 != 0 AS hit5
    FROM by_value
)
SELECT row_id, $detail_columns FROM (SELECT *, ($verdict_of_line) AS Final_Remarks FROM by_total)
