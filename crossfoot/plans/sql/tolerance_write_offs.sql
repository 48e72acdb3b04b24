SELECT ctinno, count(*) AS agreed_invoices, count(*) FILTER (difference != 0) AS differing_invoices,
       sum(greatest(difference, 0))::BIGINT AS register_surplus,
       sum(greatest(-difference, 0))::BIGINT AS portal_surplus,
       register_surplus - portal_surplus AS net_difference,
       abs(net_difference) > 10 AS beyond_tolerance
FROM ($invoice_comparison)
WHERE status = 'agreed'
GROUP BY ctinno
HAVING differing_invoices > 0
