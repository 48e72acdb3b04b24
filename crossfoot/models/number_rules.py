"""Learn per-counterparty rules for extracting the serial from an invoice number.

A rule is an uppercase prefix and suffix, with ``#`` matching any digit. For example, ``ACME/`` and
``/####-##`` extract ``42`` from ``acme/042/2023-24``. Rules do not hardcode a year, so they
generalize to years with no confirmed pairs. Most counterparties have no confirmed pairs at all,
so evidence is also pooled under ``ANY_COUNTERPARTY``, with ``@`` matching any word.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_intersect,
    array_join,
    array_sort,
    avg,
    coalesce,
    col,
    concat_ws,
    count_distinct,
    explode,
    get,
    lit,
    max_by,
    posexplode,
    regexp_replace,
    regexp_substr,
    size,
    split,
    struct,
    trim,
    when,
)

from crossfoot.functions.dates import fiscal_start_year
from crossfoot.functions.identifiers import ascii_upper, strip_leading_zeros
from crossfoot.models.pair_matcher import join_ledger_lines
from crossfoot.operators.groups import annotate
from crossfoot.sources.scratch import checkpoint, materialize

ANY_COUNTERPARTY = "*"

_PAIR_KEY = ["register_row_id", "portal_row_id"]
_RULE_KEY = ["applies_to", "prefix", "suffix"]
_YEAR_TOKEN_PATTERN = "((?:FY)?#{2,4}(?:[-/]#{2,4})?)"


def learn_rules(
    reviews_df: DataFrame, register_df: DataFrame, portal_df: DataFrame
) -> DataFrame:
    """Derive rules from confirmed pairs, each with its support count and an example.

    A pair is confirmed by a majority vote of its reviews. Its serial is the longest digit sequence
    common to both invoice numbers, excluding variants of the fiscal year. The prefix and suffix
    around the serial in each number form a rule. ``share`` is the rule's fraction of the total
    support for its counterparty.
    """
    confirmed_df = (
        reviews_df.groupBy(*_PAIR_KEY)
        .agg(avg(col("same_invoice").cast("int")).alias("approval"))
        .filter(col("approval") > 0.5)
    )
    year_variants = _fiscal_year_variants(
        coalesce("filed.invoice_date", "booked.invoice_date")
    )
    shared_digits = array_except(
        array_intersect("booked.digits", "filed.digits"), year_variants
    )
    longest_first = array_sort(shared_digits, lambda a, b: F.length(b) - F.length(a))
    numbers_df = (
        join_ledger_lines(confirmed_df, register_df, portal_df)
        .filter("filed.valid_id")
        .select(
            *_PAIR_KEY,
            "filed.ctinno",
            get(longest_first, 0).alias("shared_serial"),
            explode(array("booked.invoiceno", "filed.invoiceno")).alias("invoiceno"),
        )
    )
    example = F.min(struct("invoiceno", "serial"))
    rules = (
        _extract_serial_candidates(numbers_df)
        .filter(col("serial") == col("shared_serial"))
        .groupBy(*_RULE_KEY)
        .agg(
            count_distinct(*_PAIR_KEY).alias("confirmed_pairs"),
            example["invoiceno"].alias("example_number"),
            example["serial"].alias("example_serial"),
        )
    )
    year_token = regexp_substr(
        concat_ws(" ", "suffix", "prefix"), lit(_YEAR_TOKEN_PATTERN)
    )
    return annotate(
        checkpoint(rules), ["applies_to"], evidence="sum(confirmed_pairs)"
    ).select(
        col("applies_to").alias("ctinno"),
        "prefix",
        "suffix",
        year_token.alias("year_token"),
        "confirmed_pairs",
        (col("confirmed_pairs") / col("evidence")).alias("share"),
        "example_number",
        "example_serial",
    )


def apply_rules(cleaned_df: DataFrame, rules: DataFrame) -> DataFrame:
    """Replace ``invoiceno_New1`` with the serial from the best matching rule, if there is one.

    Counterparty-specific rules take precedence over pooled ones, then higher support wins. Numbers
    that were already equal map to the same serial, so duplicates are not counted again.
    """
    number_key = ["ctinno", "invoiceno_New1"]
    priority = struct(
        col("applies_to") != ANY_COUNTERPARTY, "confirmed_pairs", "prefix", "serial"
    )
    serials_df = materialize(
        _extract_serial_candidates(
            cleaned_df.select(*number_key, "invoiceno").distinct()
        )
        .join(materialize(rules.withColumnRenamed("ctinno", "applies_to")), _RULE_KEY)
        .groupBy(*number_key)
        .agg(max_by("serial", priority).alias("serial"))
    )
    joined_df = cleaned_df.join(serials_df, number_key, "left")
    normalized_number = coalesce("serial", "invoiceno_New1")
    return joined_df.withColumn("invoiceno_New1", normalized_number).select(
        cleaned_df.columns
    )


def _extract_serial_candidates(numbers_df: DataFrame) -> DataFrame:
    """Explode ``invoiceno`` into candidate serials, each with its counterparty and pooled rule."""
    tokens = split(ascii_upper(trim("invoiceno")), r"(?<=\d)(?=\D)|(?<=\D)(?=\d)")

    def mask_tokens(start: Column | int, length: Column) -> Column:
        counterparty_pattern = regexp_replace(
            array_join(F.slice("pieces", start, length), ""), r"\d", "#"
        )
        pooled_pattern = regexp_replace(counterparty_pattern, "[A-Z]+", "@")
        return when(col("applies_to") == ANY_COUNTERPARTY, pooled_pattern).otherwise(
            counterparty_pattern
        )

    return (
        numbers_df.withColumn("pieces", tokens)
        .select("*", posexplode("pieces").alias("index", "piece"))
        .filter(col("piece").rlike("[1-9]"))
        .withColumn("applies_to", explode(array("ctinno", lit(ANY_COUNTERPARTY))))
        .select(
            *numbers_df.columns,
            strip_leading_zeros(col("piece")).alias("serial"),
            "applies_to",
            mask_tokens(1, col("index")).alias("prefix"),
            mask_tokens(col("index") + 2, size("pieces")).alias("suffix"),
        )
    )


def _fiscal_year_variants(date: Column) -> Column:
    """Return the numeric forms of the date's fiscal year, or an empty array if the date is null.

    For 2018-19 these are 2018, 2019, 18, 19 and 1819.
    """
    start_year = fiscal_start_year(date)
    end_year = start_year + 1
    variants = array(
        start_year,
        end_year,
        start_year % 100,
        end_year % 100,
        start_year % 100 * 100 + end_year % 100,
    )
    return array_compact(variants.cast("array<string>"))
