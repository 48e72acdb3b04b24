WITH known AS (
    SELECT ctinno AS two, count(*) AS portal_lines
    FROM portal_statement WHERE length(ctinno) = 15 GROUP BY ALL
), strangers AS (
    SELECT ctinno, count(*) AS register_lines,
           upper(regexp_replace(ctinno, '[^A-Za-z0-9]', '', 'g')) AS one
    FROM purchase_register
    WHERE ctinno IS NOT NULL AND ctinno NOT IN (SELECT two FROM known)
    GROUP BY ctinno
), near AS MATERIALIZED (
    -- One character takes at most four bytes.
    FROM strangers JOIN known ON levenshtein(one, two) <= 4
)
SELECT s.ctinno, s.register_lines, count(two) AS candidates,
       first(two ORDER BY n.one != two, portal_lines DESC, two) AS suggested_ctinno,
       min((n.one != two)::INT) AS edits
FROM strangers s LEFT JOIN (FROM near WHERE ($one_edit_apart)) n ON n.ctinno = s.ctinno
GROUP BY ALL
