SELECT account_id, bday, tcount FROM count_log
UNION ALL
SELECT account_id, fetched_at, wish_boxes FROM ($page_element_count) WHERE wish_boxes > 0
