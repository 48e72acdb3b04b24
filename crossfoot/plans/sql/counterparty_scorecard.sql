WITH verdicts AS MATERIALIZED (FROM ($pooled_verdicts) WHERE valid_id),
usual_names AS (
    SELECT ctinno, customer_name AS counterparty_name
    FROM verdicts WHERE customer_name IS NOT NULL GROUP BY ctinno, customer_name
    QUALIFY row_number() OVER (PARTITION BY ctinno ORDER BY count(*) DESC, customer_name) = 1
)
SELECT ctinno, counterparty_name, count(*) AS lines, count(*) FILTER (is_matched) AS matched_lines,
       count(*) FILTER (Final_Remarks LIKE 'Excess%') AS excess_lines,
       count(*) FILTER (Final_Remarks LIKE 'Available_in_Purchse%') AS register_only_lines,
       count(*) FILTER (Final_Remarks LIKE 'Available_in_Portal%') AS portal_only_lines,
       $booked_tax AS register_tax, $filed_tax AS portal_tax,
       matched_lines / count(*) AS matched_share
FROM verdicts LEFT JOIN usual_names USING (ctinno)
GROUP BY ctinno, counterparty_name
