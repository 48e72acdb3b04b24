-- The five stages on the table "lines". Unlike the Spark code, this joins each line to its partner.
WITH numbered AS MATERIALIZED (
    SELECT *,
           row_number() OVER (PARTITION BY Datasource, key1 ORDER BY row_id) AS ordinal1,
           row_number() OVER (PARTITION BY Datasource, key2 ORDER BY row_id) AS ordinal2,
           row_number() OVER (PARTITION BY Datasource, key3 ORDER BY row_id) AS ordinal3,
           row_number() OVER (PARTITION BY Datasource, key4 ORDER BY row_id) AS ordinal4,
           (sum(first_tax) OVER (PARTITION BY Datasource, key1))::BIGINT AS own1,
           (sum(totaltax) OVER (PARTITION BY Datasource, key2))::BIGINT AS own2,
           (sum(totaltax) OVER (PARTITION BY Datasource, key3))::BIGINT AS sum3,
           (sum(totaltax) OVER (PARTITION BY Datasource, key4))::BIGINT AS own4
    FROM (SELECT *, [scope, ctinno, invoiceno] AS key1,
                    [scope, ctinno, invoiceno_New1, FY] AS key2,
                    [scope, ctinno, taxablevalue::VARCHAR, FY] AS key3,
                    [scope, ctinno, FY] AS key4
          FROM ($ranked_lines))
), faced AS (
    SELECT a.*, b1.row_id AS partner1, b2.row_id AS partner2, b4.row_id AS partner4,
           [a.scope, a.ctinno, a.own1::VARCHAR, a.FY] AS key5,
           coalesce(b1.own1, sum(b1.own1) OVER (PARTITION BY a.Datasource, a.key1), 0)::BIGINT
               AS other1,
           coalesce(b2.own2, sum(b2.own2) OVER (PARTITION BY a.Datasource, a.key2), 0)::BIGINT
               AS other2,
           coalesce(b4.own4, sum(b4.own4) OVER party / nullif(count(b4.own4) OVER party, 0))
               AS other4
    FROM numbered a
    LEFT JOIN numbered b1
        ON b1.Datasource = a.other_side AND b1.key1 = a.key1 AND b1.ordinal1 = a.ordinal1
    LEFT JOIN numbered b2
        ON b2.Datasource = a.other_side AND b2.key2 = a.key2 AND b2.ordinal2 = a.ordinal2
    LEFT JOIN numbered b4
        ON b4.Datasource = a.other_side AND b4.key4 = a.key4 AND b4.ordinal4 = a.ordinal4
    WINDOW party AS (PARTITION BY a.scope, a.Datasource, a.ctinno)
), before3 AS MATERIALIZED (
    SELECT *,
           abs(own1 - other1) <= tolerance AND other1 != 0 AND dup_rank = 1 AS hit1,
           abs(own2 - other2) <= tolerance AND other2 != 0 AND norm_rank = 1 AS hit2,
           coalesce(abs(own4 - other4) <= tolerance AND other4 != 0, false) AS hit4,
           if(hit1 OR hit2, NULL, sum3) AS own3
    FROM faced
), faced3 AS (
    SELECT a.*, b.row_id AS partner3, max(b.own3) OVER (PARTITION BY a.Datasource, a.key3) AS other3
    FROM before3 a
    LEFT JOIN before3 b
        ON b.Datasource = a.other_side AND b.key3 = a.key3 AND b.ordinal3 = a.ordinal3
), before5 AS MATERIALIZED (
    SELECT *,
           coalesce(abs(own3 - other3) <= tolerance AND other3 != 0, false) AS hit3,
           row_number() OVER (PARTITION BY Datasource, key5 ORDER BY row_id) AS ordinal5,
           if(hit1 OR hit2 OR hit3, NULL,
              sum(totaltax) OVER (PARTITION BY Datasource, key5))::BIGINT AS own5
    FROM faced3
), faced5 AS (
    SELECT a.*, b.row_id AS partner5, b.own5 AS partner_own5,
           max(b.own5) OVER (PARTITION BY a.Datasource, a.key5) AS other5
    FROM before5 a
    LEFT JOIN before5 b
        ON b.Datasource = a.other_side AND b.key5 = a.key5 AND b.ordinal5 = a.ordinal5
)
SELECT *,
       coalesce(abs(own5 - other5) <= tolerance AND other5 != 0, false) AS hit5,
       ($verdict_of_line) AS Final_Remarks,
       Final_Remarks[1] BETWEEN '1' AND '5' AS is_matched
FROM faced5
