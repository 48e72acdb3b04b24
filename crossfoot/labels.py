"""Labels used in reports. Downstream consumers filter on them, so spellings must not change."""

# Values of the Datasource column: the two sides of a reconciliation.
REGISTER = "Invoice"
PORTAL = "Portal"

# Values of the Final_Remarks column: the match statuses, in order of precedence.
INVALID_TAX_ID = "GSTIN_Number_Error"
DUPLICATE = "Duplicate_Invoice"
MISSING_NUMBER = "Invoice_number_Wrong"
NEGATIVE_TAX = "Total_Tax_is_Negative"
ZERO_TAX = "Total_Tax_Value_is_Zero"
MATCHED_EXACT = "1_Completely_Matched"
MATCHED_NORMALIZED = "2_Conditionally_Matched"
MATCHED_TAXABLE_VALUE = "3_Taxablevalue_Tax_Matched"
MATCHED_INVOICE_TOTAL = "4_GSTIN+TotalTaxSum_Tax_Matched"
MATCHED_COUNTERPARTY_YEAR = "5_GSTIN_Only_Tax_Matched"
EXCESS_IN_PORTAL = "Excess_Tax_in_Portal"
EXCESS_IN_REGISTER = "Excess_Tax_in_Invoice"
REGISTER_ONLY = "Available_in_Purchse_register_Not_in_Portal"
PORTAL_ONLY = "Available_in_Portal_Not_In_Purchse_register"

MATCHED = (
    MATCHED_EXACT,
    MATCHED_NORMALIZED,
    MATCHED_TAXABLE_VALUE,
    MATCHED_INVOICE_TOTAL,
    MATCHED_COUNTERPARTY_YEAR,
)
EXCESS = (EXCESS_IN_PORTAL, EXCESS_IN_REGISTER)
ONE_SIDED = (REGISTER_ONLY, PORTAL_ONLY)
UNRECONCILED = EXCESS + ONE_SIDED

# The names of the three reports, and the label of their total row.
MAIN_OUTPUT = "Main_Output"
AGGREGATION = "Aggregation"
SUMMARY = "Summary"
GRAND_TOTAL = "GrandTotal"
