SELECT account_id, day, coalesce(p.pages, 0) AS pages, coalesce(p.offered, 0) AS offered,
       coalesce(g.greetings, 0) AS greetings,
       coalesce(p.offered, 0) - coalesce(g.greetings, 0) AS shortfall
FROM (SELECT account_id, fetched_at::DATE AS day, count(*) AS pages, max(wish_boxes) AS offered
      FROM ($page_element_count) GROUP BY ALL) p
FULL JOIN ($daily_greeting_count) g USING (account_id, day)
WHERE shortfall != 0
