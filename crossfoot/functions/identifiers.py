"""Column expressions that normalize invoice numbers, tax ids and names for matching."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    contains,
    length,
    lit,
    ltrim,
    nullif,
    regexp_replace,
    replace,
    substring,
    translate,
    when,
)

from crossfoot.rules import MISSING_PLACEHOLDER, STANDARD, Rules


def strip_leading_zeros(text: Column) -> Column:
    """Remove leading zeros from a string."""
    return ltrim(text, lit("0"))


def normalize_invoice_number(number: Column, rules: Rules = STANDARD) -> Column:
    """Reduce a free-form number to its core: ``INV/007/2018-19`` gives ``7``.

    Spaces and ASCII letters go first, then year tokens, separators and leading zeros. A token is
    removed only if the raw number holds it too, so ``45/FY1718`` keeps its year.
    """
    empty = lit("")
    normalized = regexp_replace(number, "[ A-Za-z]+", empty)
    for token in map(lit, rules.year_tokens):
        # Branch on the search string, not the result, so the expression grows linearly with tokens.
        normalized = replace(
            normalized, when(contains(number, token), token).otherwise(empty)
        )
    normalized = strip_leading_zeros(regexp_replace(normalized, "[-/&]+", empty))
    if rules.keep_emptied_numbers:
        return coalesce(nullif(normalized, empty), number)
    return when(number == MISSING_PLACEHOLDER, MISSING_PLACEHOLDER).otherwise(
        normalized
    )


def is_valid_tax_id(tax_id: Column, rules: Rules = STANDARD) -> Column:
    """Check whether a tax id has the expected length, without trimming or checksum validation."""
    return length(tax_id).eqNullSafe(rules.tax_id_length)


def ascii_upper(text: Column) -> Column:
    """Convert ASCII letters to uppercase, leaving all other characters unchanged.

    Unlike ``upper``, this avoids loading Unicode tables, which takes seconds on each executor.
    """
    return translate(text, string.ascii_lowercase, string.ascii_uppercase)


def alphanumeric_key(text: Column) -> Column:
    """Keep only ASCII letters and digits, converted to uppercase."""
    return ascii_upper(regexp_replace(text, "[^A-Za-z0-9]+", ""))


def firm_code(tax_id: Column) -> Column:
    """Extract characters 3 to 12 of a tax id, which are shared by all branches of a firm."""
    return ascii_upper(substring(tax_id, 3, 10))


def state_code(tax_id: Column) -> Column:
    """Extract the leading two-digit state code of a valid tax id; otherwise null."""
    return when(
        is_valid_tax_id(tax_id) & tax_id.rlike(r"^\d\d"), substring(tax_id, 1, 2)
    )


def invoice_number_format(number: Column) -> Column:
    """Collapse runs of the same character class into a format mask: ``Inv/0042`` gives ``Aa/9``."""
    for pattern, symbol in (("[A-Z]+", "A"), ("[a-z]+", "a"), ("[0-9]+", "9")):
        number = regexp_replace(number, pattern, symbol)
    return number
