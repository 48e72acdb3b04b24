WITH placed AS (
    SELECT *,
           invoicetype IS NOT DISTINCT FROM 'SEWP'
           OR CASE WHEN regexp_full_match(placeofsupply, '\d\d?') THEN lpad(placeofsupply, 2, '0')
                   WHEN regexp_full_match(gstin, '(?s)\d\d.{13}') THEN gstin[:2] END
              != if(regexp_full_match(ctinno, '(?s)\d\d.{13}'), ctinno[:2], NULL) AS across_states
    FROM ($pooled_lines)
)
SELECT Datasource, row_id, gstin, ctinno, invoiceno, FY,
       CASE WHEN across_states THEN 'local_tax_across_states'
            WHEN igst != 0 THEN 'integrated_tax_within_state'
            ELSE 'unequal_halves' END AS problem,
       (CASE WHEN across_states THEN abs(cgst::DECIMAL(20, 2)) + abs(sgst)
             WHEN igst != 0 THEN abs(igst)
             ELSE abs(cgst::DECIMAL(20, 2) - sgst) END)::DECIMAL(20, 2) AS misplaced_tax
FROM placed
WHERE across_states IS NOT NULL AND misplaced_tax > 10
