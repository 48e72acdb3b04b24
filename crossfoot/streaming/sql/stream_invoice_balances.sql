SELECT * FROM ($invoice_comparison) WHERE status NOT IN ('agreed', 'no_tax')
