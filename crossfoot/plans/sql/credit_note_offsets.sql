WITH numbered AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY Datasource, gstin, ctinno, abs(taxablevalue), raw_tax
                                 ORDER BY row_id) AS turn
    FROM ($pooled_lines)
    WHERE valid_id AND dup_rank = 1
)
SELECT a.Datasource, a.row_id, a.gstin, a.ctinno, a.invoiceno, a.raw_tax,
       b.row_id AS offset_row_id, b.invoiceno AS offset_invoiceno
FROM numbered a
LEFT JOIN numbered b
    ON a.Datasource = b.Datasource AND a.gstin = b.gstin AND a.ctinno = b.ctinno
    AND abs(a.taxablevalue) = abs(b.taxablevalue) AND a.raw_tax = -b.raw_tax AND a.turn = b.turn
WHERE a.raw_tax < 0
