"""Configuration for cleaning and matching ledgers."""

from dataclasses import dataclass

TOLERANCE = 10
TAX_ID_LENGTH = 15

# Maximum number of days between the dates of two unmatched invoices for a suggested match.
DATE_WINDOW_DAYS = 30

# Placeholder for a missing tax id, invoice number or fiscal year in keys and reports.
MISSING_PLACEHOLDER = "0"

# Fiscal year formats that suppliers embed in invoice numbers, in the order they are removed.
YEAR_TOKENS = (
    "2017-18",
    "2017-2018",
    "2018-19",
    "2018-2019",
    "/1718",
    "/1819",
    "/17-18",
    "17-18/",
    "17-18",
    "18-19",
    "/2017",
    "/2018",
    "/2019",
)


@dataclass(frozen=True)
class Rules:
    """The rule set for a reconciliation.

    Attributes:
        tolerance: The maximum difference between two tax totals that still counts as a match.
        tax_id_length: The number of characters in a valid counterparty id.
        year_start_month: The month in which a fiscal year begins.
        known_years: The calendar years in which the first and the last labelled fiscal year
            begin. Dates outside this range are grouped under ``MISSING_PLACEHOLDER``. ``None``
            labels every year.
        year_tokens: Substrings to remove when invoice numbers are normalised.
        keep_emptied_numbers: Fall back to the raw invoice number when normalisation yields an
            empty string, so that letter-only invoice numbers do not all match each other.
        pair_by_position: Pair the k-th line of a group with the k-th line of the other side,
            using a placeholder total for surplus lines. Otherwise every line is compared with
            the plain total of the other side's eligible lines.
        explain_zeroed_tax: Assign separate verdicts to missing numbers and negative tax instead
            of reporting them as zero tax.
        further_date_forms: Also parse dates like ``2018/6/15``, ``15-06-2018``, ``15.06.2018`` and
            ``15-Jun-18``, which are otherwise treated as missing.
    """

    tolerance: int = TOLERANCE
    tax_id_length: int = TAX_ID_LENGTH
    year_start_month: int = 4
    known_years: tuple[int, int] | None = (2017, 2020)
    year_tokens: tuple[str, ...] = YEAR_TOKENS
    keep_emptied_numbers: bool = False
    pair_by_position: bool = True
    explain_zeroed_tax: bool = False
    further_date_forms: bool = False

    def __post_init__(self) -> None:
        if self.tolerance < 0:
            raise ValueError(f"tolerance must not be negative, got {self.tolerance}")
        if not 1 <= self.year_start_month <= 12:
            raise ValueError(
                f"year_start_month must be 1 to 12, got {self.year_start_month}"
            )


STANDARD = Rules()
CORRECTED = Rules(
    known_years=None,
    keep_emptied_numbers=True,
    pair_by_position=False,
    explain_zeroed_tax=True,
)
