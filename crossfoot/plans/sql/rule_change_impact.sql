SELECT Datasource, a.Final_Remarks AS old_remarks, b.Final_Remarks AS new_remarks,
       count(*) AS lines, sum(a.totaltax)::BIGINT AS old_tax, sum(b.totaltax)::BIGINT AS new_tax
FROM ($reconcile_detail) a JOIN ($reconcile_corrected) b USING (Datasource, row_id)
GROUP BY ALL
