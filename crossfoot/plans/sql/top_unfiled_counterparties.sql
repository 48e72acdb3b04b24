SELECT gstin, FY,
       (row_number() OVER (PARTITION BY gstin, FY ORDER BY unfiled_tax DESC, ctinno))::INT AS place,
       ctinno, unfiled_tax, invoices,
       unfiled_tax / sum(unfiled_tax) OVER (PARTITION BY gstin, FY) AS share
FROM (SELECT gstin, FY, ctinno, sum(totaltax)::BIGINT AS unfiled_tax,
             count(DISTINCT invoiceno) AS invoices
      FROM ($company_verdicts)
      WHERE Final_Remarks = 'Available_in_Purchse_register_Not_in_Portal'
      GROUP BY ALL)
QUALIFY place <= 10
