-- The two ledgers reconciled for each company on its own.
WITH lines AS (SELECT * REPLACE (gstin AS scope) FROM ($stacked_lines))
FROM ($line_verdicts)
