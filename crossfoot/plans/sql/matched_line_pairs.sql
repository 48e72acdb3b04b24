WITH verdicts AS MATERIALIZED (
    SELECT *, TRY_CAST(Final_Remarks[1] AS INT) AS tier FROM ($pooled_verdicts)
)
SELECT a.Datasource, a.row_id, a.Final_Remarks,
       ['match_exact', 'match_normalized', 'match_taxable_value', 'match_invoice_total',
        'match_counterparty_year'][a.tier] AS stage,
       [a.ordinal1, a.ordinal2, a.ordinal3, a.ordinal5, a.ordinal4][a.tier] AS ordinal,
       [a.own1, a.own2, a.own3, a.own5, a.own4][a.tier] AS own_tax,
       b.row_id AS partner_row_id, b.Final_Remarks AS partner_remarks
FROM verdicts a
LEFT JOIN verdicts b
    ON b.Datasource = a.other_side
    AND b.row_id = [a.partner1, a.partner2, a.partner3, a.partner5, a.partner4][a.tier]
WHERE a.is_matched
