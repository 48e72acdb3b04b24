coalesce(sum(totaltax) FILTER (Datasource = 'Invoice'), 0)::BIGINT
