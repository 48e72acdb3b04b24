-- The verdict that a line's faults, hits and totals give.
CASE WHEN NOT valid_id THEN 'GSTIN_Number_Error'
     WHEN is_duplicate THEN 'Duplicate_Invoice'
     WHEN corrected AND invoiceno = '0' THEN 'Invoice_number_Wrong'
     WHEN corrected AND raw_tax < 0 THEN 'Total_Tax_is_Negative'
     WHEN totaltax = 0 THEN 'Total_Tax_Value_is_Zero'
     WHEN hit1 THEN '1_Completely_Matched'
     WHEN hit2 THEN '2_Conditionally_Matched'
     WHEN hit3 THEN '3_Taxablevalue_Tax_Matched'
     WHEN hit5 THEN '4_GSTIN+TotalTaxSum_Tax_Matched'
     WHEN hit4 THEN '5_GSTIN_Only_Tax_Matched'
     WHEN other1 NOT IN (0, own1) THEN 'Excess_Tax_in_' || if(own1 > other1, Datasource, other_side)
     WHEN other2 NOT IN (0, own2) THEN 'Excess_Tax_in_' || if(own2 > other2, Datasource, other_side)
     WHEN Datasource = 'Invoice' THEN 'Available_in_Purchse_register_Not_in_Portal'
     ELSE 'Available_in_Portal_Not_In_Purchse_register'
END
