WITH verdicts AS MATERIALIZED (
    SELECT *, TRY_CAST(Final_Remarks[1] AS INT) AS tier FROM ($company_verdicts)
), portal AS (
    FROM verdicts WHERE Datasource = 'Portal'
), last_lines AS (
    SELECT tier, stage_key, max(row_id) AS last_id
    FROM (SELECT row_id, unnest([1, 2, 3, 4, 5]) AS tier,
                 unnest([key1, key2, key3, key5, key4]) AS stage_key
          FROM portal)
    GROUP BY ALL
), claims AS (
    SELECT gstin, totaltax, tier, [key1, key2, key3, key5, key4][tier] AS stage_key,
           [partner1, partner2, partner3, partner5, partner4][tier] AS partner
    FROM verdicts WHERE Datasource = 'Invoice' AND is_matched
), entries AS (
    SELECT gstin, totaltax AS matched, 0 AS credited, coalesce(partner, last_id) AS filing_id
    FROM claims LEFT JOIN last_lines USING (tier, stage_key)
    UNION ALL
    SELECT gstin, 0, -rounded[2], row_id
    FROM portal WHERE valid_id AND NOT is_duplicate AND raw_tax < 0
), flagged AS (
    SELECT e.*,
           coalesce(if(regexp_full_match(period, '\d{5}'), '0' || period, period), '0') AS period,
           coalesce(counter_filing_status IN ('Y', 'y'), false) AS filed,
           coalesce(reversecharge IN ('Y', 'y'), false) AS reversed
    FROM entries e LEFT JOIN portal ON row_id = filing_id
)
SELECT gstin, period, sum(matched)::BIGINT AS matched_tax,
       sum(if(reversed, matched, 0))::BIGINT AS reverse_charge_tax,
       sum(if(reversed OR filed, 0, matched))::BIGINT AS pending_tax,
       sum(if(filed AND NOT reversed, credited, 0))::BIGINT AS credit_note_tax,
       sum(if(filed AND NOT reversed, matched - credited, 0))::BIGINT AS claimable_tax
FROM flagged
GROUP BY gstin, period
