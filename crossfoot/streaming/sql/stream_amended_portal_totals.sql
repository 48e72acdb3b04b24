SELECT coalesce(gstin, '0') AS gstin, coalesce(period, '0') AS period, count(*) AS lines,
       coalesce(sum(taxablevalue), 0)::DECIMAL(30, 2) AS taxable_total,
       (coalesce(sum(cgst), 0) + coalesce(sum(sgst), 0) + coalesce(sum(igst), 0))::DECIMAL(30, 2)
           AS tax_total
FROM ($merge_portal_amendments)
GROUP BY ALL
