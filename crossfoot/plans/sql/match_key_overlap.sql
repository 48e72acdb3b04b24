WITH sizes AS (
    SELECT stage, count(*) FILTER (Datasource = 'Invoice') AS booked,
           count(*) FILTER (Datasource = 'Portal') AS filed
    FROM (SELECT Datasource, unnest([1, 2, 3, 4, 5]) AS stage,
                 unnest([key1, key2, key3, key4, key5]) AS match_key
          FROM ($pooled_verdicts))
    GROUP BY stage, match_key
)
SELECT stage,
       count(*) FILTER (booked > 0 AND filed > 0) AS shared_keys,
       count(*) FILTER (filed = 0) AS register_only_keys,
       count(*) FILTER (booked = 0) AS portal_only_keys,
       count(*) FILTER (booked > 0 AND filed > 0 AND booked != filed) AS uneven_keys,
       coalesce(max(greatest(booked, filed)), 0) AS largest_group
FROM (SELECT unnest([1, 2, 3, 4, 5]) AS stage) LEFT JOIN sizes USING (stage)
GROUP BY stage
