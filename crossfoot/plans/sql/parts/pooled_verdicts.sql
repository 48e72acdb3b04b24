-- The two ledgers reconciled as a whole.
WITH lines AS ($stacked_lines)
FROM ($line_verdicts)
