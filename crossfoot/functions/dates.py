"""Column expressions for manually entered invoice dates, fiscal years and return periods."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    concat_ws,
    find_in_set,
    lit,
    lpad,
    regexp_replace,
    substring,
    substring_index,
    translate,
    trim,
    when,
)

from crossfoot.functions.identifiers import ascii_upper
from crossfoot.rules import MISSING_PLACEHOLDER, STANDARD, Rules

_MONTH_NAMES = "JAN,FEB,MAR,APR,MAY,JUN,JUL,AUG,SEP,OCT,NOV,DEC"
_YEAR = r"(?!0000)\d{4}"
_TIME = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_ISO_DATE_PATTERN = rf"^{_YEAR}-\d\d-\d\d(?:[ T]{_TIME})?\z"
_SLASH_DATE_PATTERN = rf"^\d\d?/\d\d?/{_YEAR}\z"
_NAMED_MONTH_PATTERN = rf"^\d\d?-[A-Za-z]{{3}}-{_YEAR}\z"
_YEAR_FIRST_PATTERN = rf"^{_YEAR}/\d\d?/\d\d?\z"
_NUMERIC_DATE_PATTERN = rf"^(\d\d?)([-./])(\d\d?)\2({_YEAR})\z"
_SHORT_YEAR_PATTERN = r"^(\d\d?-[A-Za-z]{3})-(\d\d)\z"
_RETURN_PERIOD_PATTERN = r"^(?:0[1-9]|1[0-2])\d{4}\z"


def parse_invoice_date(typed: Column, rules: Rules = STANDARD) -> Column:
    """Parse ``2018-06-15`` (time optional), ``6/15/2018``, ``15/06/2018`` or ``15-Jun-2018``.

    Slash-separated dates are parsed month-first where possible. Unrecognized formats and invalid
    dates return null. Every format is rewritten as an ISO date and cast once, which keeps the
    result independent of the session's time zone and parser policy.
    """
    text = trim(typed)
    if not rules.further_date_forms:
        return _parse_standard_date(text)
    return coalesce(
        _parse_standard_date(regexp_replace(text, _SHORT_YEAR_PATTERN, "$1-20$2")),
        when(text.rlike(_YEAR_FIRST_PATTERN), translate(text, "/", "-")).try_cast(
            "date"
        ),
        *parse_ambiguous_date(text),
    )


def parse_ambiguous_date(typed: Column) -> tuple[Column, Column]:
    """Parse a date like ``4.5.2018``, ``4-5-2018`` or ``4/5/2018`` as (month-first, day-first)."""
    text = trim(typed)

    def parse_as(iso_template: str) -> Column:
        iso_date = regexp_replace(text, _NUMERIC_DATE_PATTERN, iso_template)
        return when(text.rlike(_NUMERIC_DATE_PATTERN), iso_date).try_cast("date")

    return parse_as("$4-$1-$3"), parse_as("$4-$3-$1")


def fiscal_start_year(date: Column, rules: Rules = STANDARD) -> Column:
    """Return the calendar year in which the date's fiscal year begins."""
    return F.year(add_months(date, 1 - rules.year_start_month))


def fiscal_year(date: Column, rules: Rules = STANDARD) -> Column:
    """Return a label like ``2018-19``; ``MISSING_PLACEHOLDER`` if null or outside known years."""
    start_year = fiscal_start_year(date, rules)
    label = concat_ws(
        "-", lpad(start_year, 4, "0"), lpad((start_year + 1) % 100, 2, "0")
    )
    is_known = (
        start_year.between(*rules.known_years)
        if rules.known_years
        else date.isNotNull()
    )
    return when(is_known, label).otherwise(MISSING_PLACEHOLDER)


def month_index(date: Column) -> Column:
    """Return a sequential month number for computing differences in calendar months."""
    return F.year(date) * 12 + F.month(date)


def period_month_index(period: Column) -> Column:
    """Convert an ``MMyyyy`` return period to a ``month_index``; null for any other format."""
    year = substring(period, 3, 4)
    month = substring(period, 1, 2)
    return when(
        period.rlike(_RETURN_PERIOD_PATTERN),
        year.try_cast("int") * 12 + month.try_cast("int"),
    )


def _parse_standard_date(text: Column) -> Column:
    year = substring(text, -4, 4)

    first = substring_index(text, "/", 1)
    second = substring_index(substring_index(text, "/", 2), "/", -1)
    slash_iso = when(
        first.try_cast("int") <= 12, concat_ws("-", year, first, second)
    ).otherwise(concat_ws("-", year, second, first))

    month = find_in_set(ascii_upper(substring(text, -8, 3)), lit(_MONTH_NAMES))
    named_month_iso = concat_ws("-", year, month, substring_index(text, "-", 1))

    return (
        when(text.rlike(_ISO_DATE_PATTERN), substring(text, 1, 10))
        .when(text.rlike(_SLASH_DATE_PATTERN), slash_iso)
        .when(text.rlike(_NAMED_MONTH_PATTERN), named_month_iso)
        .try_cast("date")
    )
