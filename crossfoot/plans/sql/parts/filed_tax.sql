coalesce(sum(totaltax) FILTER (Datasource = 'Portal'), 0)::BIGINT
