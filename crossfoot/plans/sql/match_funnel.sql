WITH pool AS (
    SELECT Datasource, totaltax, coalesce(TRY_CAST(Final_Remarks[1] AS INT), 6) AS own_tier
    FROM ($pooled_verdicts)
    WHERE Final_Remarks
          NOT IN ('GSTIN_Number_Error', 'Duplicate_Invoice', 'Total_Tax_Value_is_Zero')
), tiers AS (
    SELECT Datasource, unnest([1, 2, 3, 4, 5]) AS tier
    FROM (SELECT unnest(['Invoice', 'Portal']) AS Datasource)
)
SELECT Datasource, tier,
       count(*) FILTER (own_tier = tier) AS lines_settled,
       coalesce(sum(totaltax) FILTER (own_tier = tier), 0)::BIGINT AS tax_settled,
       count(*) FILTER (own_tier > tier) AS lines_left,
       coalesce(sum(totaltax) FILTER (own_tier > tier), 0)::BIGINT AS tax_left,
       count(*) FILTER (own_tier <= tier) / nullif(count(own_tier), 0) AS settled_share
FROM tiers LEFT JOIN pool USING (Datasource)
GROUP BY Datasource, tier
