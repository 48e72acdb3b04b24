WITH boxes AS (
    SELECT *, regexp_extract_all(
        html,
        '(?is)<!--.*?(?:-->|\z)'
        || '|<script(?:\s(?:"[^"]*"|''[^'']*''|[^>"''])*)?>.*?(?:</script\s*>|\z)'
        || '|<textarea(\s(?:"[^"]*"|''[^'']*''|[^>"''])*)?>.*?(?:</textarea\s*>|\z)'
        || '|</?[a-z](?:"[^"]*"?|''[^'']*''?|[^>"''])*',
        1) AS tags
    FROM birthday_pages
)
SELECT page_id, account_id, fetched_at, coalesce(len([
    tag FOR tag IN tags
    IF contains([pair
                 FOR pair IN regexp_extract_all(tag, '[^\s=]+(\s*=\s*("[^"]*"|''[^'']*''|\S*))?')
                 IF regexp_matches(pair, '(?i)^title\s*(=|\z)')][1],
                'Write a birthday wish on')]), 0) AS wish_boxes
FROM boxes
