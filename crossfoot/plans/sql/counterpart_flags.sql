SELECT Datasource, row_id, partner1 IS NOT NULL AS Flag, partner2 IS NOT NULL AS Flag2,
       partner3 IS NOT NULL AS Flag3, partner4 IS NOT NULL AS Flag4,
       coalesce(partner_own5 > 0, false) AS Flag5
FROM ($pooled_verdicts)
