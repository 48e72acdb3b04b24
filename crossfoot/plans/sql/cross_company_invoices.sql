WITH known AS MATERIALIZED (
    FROM ($pooled_lines) WHERE valid_id AND gstin != '0' AND invoiceno != '0'
), bookings AS (
    SELECT ctinno, invoiceno, FY, gstin, sum(raw_tax)::DECIMAL(30, 2) AS booked_tax,
           count(*) OVER (PARTITION BY ctinno, invoiceno, FY) AS booking_companies
    FROM known WHERE Datasource = 'Invoice' GROUP BY ctinno, invoiceno, FY, gstin
), filings AS (
    SELECT ctinno, invoiceno, FY, list(gstin) AS filed_for, min(gstin) AS portal_gstin
    FROM known WHERE Datasource = 'Portal' GROUP BY ALL
)
SELECT ctinno, invoiceno, FY, gstin, booking_companies,
       coalesce(NOT list_contains(filed_for, gstin), false) AS filed_for_other,
       portal_gstin, booked_tax
FROM bookings LEFT JOIN filings USING (ctinno, invoiceno, FY)
WHERE booking_companies > 1 OR filed_for_other
