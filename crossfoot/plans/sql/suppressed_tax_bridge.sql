SELECT Datasource, FY, sum(raw_tax)::DECIMAL(30, 2) AS ledger_tax,
       sum(if(reason = 1, raw_tax, 0))::DECIMAL(30, 2) AS exact_duplicate_tax,
       sum(if(reason = 2, raw_tax, 0))::DECIMAL(30, 2) AS negative_tax,
       sum(if(reason = 3, raw_tax, 0))::DECIMAL(30, 2) AS missing_number_tax,
       sum(if(reason = 4, raw_tax, 0))::DECIMAL(30, 2) AS normalized_duplicate_tax,
       sum(if(reason IS NULL, raw_tax - totaltax, 0))::DECIMAL(30, 2) AS rounding,
       sum(totaltax)::BIGINT AS reported_tax
FROM (SELECT *, list_position([dup_rank > 1, raw_tax < 0, invoiceno = '0', norm_rank > 1], true)
                    AS reason
      FROM ($pooled_lines))
GROUP BY ALL
