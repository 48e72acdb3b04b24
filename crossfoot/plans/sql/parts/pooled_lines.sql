-- The cleaned and ranked lines of the two ledgers as a whole.
WITH lines AS ($stacked_lines)
FROM ($ranked_lines)
