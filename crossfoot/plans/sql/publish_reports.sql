SELECT report, row_no, Final_Remarks, ctinno, invoiceno, FY, Datasource, row_id, totaltax,
       Invoice, Portal
FROM (SELECT 'Main_Output' AS report, *,
             row_number() OVER (ORDER BY Datasource DESC, row_id) AS row_no
      FROM ($reconcile_detail)
      UNION ALL BY NAME
      SELECT 'Aggregation' AS report, *,
             row_number() OVER (ORDER BY Final_Remarks = 'GrandTotal', Final_Remarks, ctinno,
                                         invoiceno) AS row_no
      FROM ($report_by_invoice)
      UNION ALL BY NAME
      SELECT 'Summary' AS report, *,
             row_number() OVER (ORDER BY Final_Remarks = 'GrandTotal', Final_Remarks, FY) AS row_no
      FROM ($report_by_year))
