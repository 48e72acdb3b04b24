WITH repaired AS MATERIALIZED (
    SELECT r.* REPLACE (coalesce(s.suggested_ctinno, r.ctinno) AS ctinno)
    FROM purchase_register r
    LEFT JOIN (FROM ($tax_id_repairs) WHERE candidates = 1 OR edits = 0) s ON s.ctinno = r.ctinno
), afterwards AS (WITH purchase_register AS (FROM repaired) FROM ($pooled_verdicts))
SELECT Datasource, row_id, b.ctinno,
       a.Final_Remarks AS old_remarks, b.Final_Remarks AS new_remarks,
       a.totaltax AS old_tax, b.totaltax AS new_tax
FROM ($pooled_verdicts) a JOIN afterwards b USING (Datasource, row_id)
WHERE old_remarks != new_remarks OR old_tax != new_tax
