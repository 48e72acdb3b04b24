WITH texts AS (
    SELECT doc_id, $alphanumeric_words AS words FROM documents
), items AS (
    SELECT item_id, words, least(len(words), 10) AS width
    FROM (SELECT item_id, $alphanumeric_words AS words FROM benchmark) WHERE len(words) > 0
), windows AS (
    SELECT item_id, width, array_to_string(words[place:place + width - 1], ' ') AS passage
    FROM (SELECT *, unnest(range(1, len(words) - width + 2)) AS place FROM items)
), passages AS (
    SELECT doc_id, place, array_to_string(words[place:place + width - 1], ' ') AS passage
    FROM (SELECT *, unnest(range(1, len(words) - width + 2)) AS place
          FROM texts JOIN (SELECT DISTINCT width FROM items) ON width <= len(words))
), hit_words AS (
    SELECT doc_id, item_id, unnest(range(place, place + width)) AS word
    FROM passages JOIN windows USING (passage)
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
           array_to_string(list_sort(list(DISTINCT item_id::VARCHAR)), ',') AS listed
    FROM hit_words GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(listed, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
