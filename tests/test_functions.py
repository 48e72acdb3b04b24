"""Unit tests for the column expressions. All malformed inputs are synthetic."""

import csv
import io
import random
from datetime import date
from decimal import Decimal

from pyspark.sql.functions import col, transform
from pyspark.sql.types import DecimalType

from crossfoot.functions import amounts, csv_text, dates, identifiers
from crossfoot.functions.html import count_elements
from crossfoot.operators.greetings import WISH_BOX_SELECTOR
from crossfoot.rules import CORRECTED
from tests.brute_force import extract_textarea_titles
from tests.made_up import BIRTHDAY_WISH_PROMPT
from tests.support import create_df


def assert_column_function_output(spark, function, expected, input_type="string"):
    input_df = create_df(spark, f"value {input_type}", [(value,) for value in expected])
    assert dict(input_df.select("value", function(col("value"))).collect()) == expected


def test_parse_invoice_date_supports_four_formats(spark):
    valid = {
        "2018-06-15": date(2018, 6, 15),
        " 2018-03-31T23:59:59 ": date(2018, 3, 31),
        "04/05/2018": date(2018, 4, 5),
        "13/05/2018": date(2018, 5, 13),
        "2/29/2020": date(2020, 2, 29),
        "5-jUN-2018": date(2018, 6, 5),
        "0001-01-01": date(1, 1, 1),
        "1582-10-10": date(1582, 10, 10),
        "31-Dec-9999": date(9999, 12, 31),
    }
    out_of_range = [
        "2/29/2019",
        "13/13/2018",
        "00/00/0000",
        "0000-01-01",
        "2018-06-15 24:00:00",
    ]
    malformed = [
        "",
        "2018-6-15",
        "2018-06-15\n",
        "\t2018-06-15",
        "15-June-2018",
        "15-ſep-2018",
    ]
    unsupported = [
        None,
        "6/15/18",
        "٢٠١٨-06-15",
        "2018-06-15 10:00",
        "15-Abc-2018",
        "20180615",
    ]
    invalid = dict.fromkeys(out_of_range + malformed + unsupported)
    assert_column_function_output(spark, dates.parse_invoice_date, valid | invalid)


def test_fiscal_years_run_from_april_to_march(spark):
    days = [
        date(2000, 3, 31),
        date(2017, 4, 1),
        date(2021, 3, 31),
        date(2021, 4, 1),
        None,
    ]
    assert_column_function_output(
        spark,
        dates.fiscal_year,
        dict(zip(days, ["0", "2017-18", "2020-21", "0", "0"])),
        "date",
    )
    expected_corrected = dict(
        zip(days, ["1999-00", "2017-18", "2020-21", "2021-22", "0"])
    )
    assert_column_function_output(
        spark, lambda day: dates.fiscal_year(day, CORRECTED), expected_corrected, "date"
    )


def test_normalize_invoice_number_strips_letters_years_separators_and_padding(spark):
    expected = {
        "INV/007/2018-19": "7",
        "45/1718": "45",
        "17-18/0045": "45",
        "45/2017-2018": "45",
        "A&B 100": "100",
        "45/FY1718": "451718",
        "45/17 A": "4517",
        "45/2019-20": "4520",
        "117-185": "15",
        "INV_01.5": "_01.5",
        "É–07": "É–07",
        "ABC": "",
        "000": "",
        "0": "0",
    }
    assert_column_function_output(spark, identifiers.normalize_invoice_number, expected)


def test_tax_id_length_is_measured_in_code_points(spark):
    expected = {
        "x" * 15: True,
        "😀" * 15: True,
        "x" * 14: False,
        "x" * 15 + " ": False,
        None: False,
    }
    assert_column_function_output(spark, identifiers.is_valid_tax_id, expected)


def test_amounts_round_half_to_even(spark):
    expected = {"180.50": 180, "181.50": 182, "-2.50": -2, "0.51": 1}
    decimal_cases = {Decimal(amount): rounded for amount, rounded in expected.items()}
    assert_column_function_output(
        spark, amounts.round_to_unit, decimal_cases, "decimal(18,2)"
    )


def test_parse_decimal_supports_plain_and_scientific_notation(spark):
    valid = {
        " +.5 ": "0.50",
        "5.": "5",
        "-1.005": "-1.01",
        "1.2E+05": "120000",
        "1e-99999": "0",
        "7e-9999999999": "0",
        "0e9999999999": "0",
        "0" * 50 + "1." + "4" * 50: "1.44",
        "9999999999999999.994": "9999999999999999.99",
    }
    overflowing = ["9999999999999999.995", "1e16", "1e99999", "1e9999999999"]
    malformed = [
        "",
        " ",
        "-",
        ".",
        "1,200.00",
        "#REF!",
        "1e",
        "NaN",
        "1d",
        "\t1",
        "1\n",
        "१२",
    ]
    expected = {text: Decimal(amount) for text, amount in valid.items()}
    expected |= dict.fromkeys(overflowing + malformed)
    assert_column_function_output(
        spark, lambda text: amounts.parse_decimal(text, DecimalType(18, 2)), expected
    )


def test_parse_integer_rejects_decimals_exponents_and_overflow(spark):
    expected = {
        " -07 ": -7,
        "2147483647": 2**31 - 1,
        "2147483648": None,
        "1.0": None,
        "1e1": None,
    }
    assert_column_function_output(spark, amounts.parse_integer, expected)


def test_csv_records_split_on_unquoted_newlines(spark):
    expected = {
        "": [],
        "\ufeff \r\n\n  ": [],
        '\ufeff"a\n\n",b\r\n \nc, ': ['"a\n\n",b', "c, "],
        'a\n""\n,\n': ["a", '""', ","],
        '12" pipe\nb': ['12" pipe', "b"],
        'a\n"never closed\nb': ["a", '"never closed', "b"],
    }
    assert_column_function_output(spark, csv_text.split_records, expected)


def test_csv_round_trip(spark):
    rng, expected = random.Random(3), {}
    tokens = ['"', ",", "\n", "\r\n", " ", "é"]
    for _ in range(200):
        fields = ["".join(rng.choices(tokens, k=rng.randrange(4))) for _ in range(9)]
        rows = [fields[:3], fields[3:6], fields[6:]]
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        ).writerows(rows)
        expected[buffer.getvalue()] = rows
    long_field = '"\n' * 200_000
    expected['a,"' + long_field.replace('"', '""') + '"'] = [["a", long_field]]

    def parse_csv(text):
        return transform(csv_text.split_records(text), csv_text.split_fields)

    assert_column_function_output(spark, parse_csv, expected)


def test_count_elements_counts_only_matching_textareas(spark):
    textarea = f'<textarea title="{BIRTHDAY_WISH_PROMPT} a wall"></textarea>'
    expected = {
        None: 0,
        "": 0,
        textarea * 20_000: 20_000,
        f"<TEXTAREA hidden data-a='>' TITLE \n= 'Go > {BIRTHDAY_WISH_PROMPT}'></TextArea >{textarea}": 2,
        f'<textarea title="{BIRTHDAY_WISH_PROMPT} {BIRTHDAY_WISH_PROMPT}"/></textarea>': 1,
        f'<textarea class="a"title="{BIRTHDAY_WISH_PROMPT}">': 1,
        f'<textarea title="{BIRTHDAY_WISH_PROMPT.lower()}">': 0,
        f'<textarea title="no" title="{BIRTHDAY_WISH_PROMPT}">': 0,
        f'<textarea title title="{BIRTHDAY_WISH_PROMPT}">': 0,
        f'<textarea data-title="{BIRTHDAY_WISH_PROMPT}" placeholder="{BIRTHDAY_WISH_PROMPT}">{BIRTHDAY_WISH_PROMPT}': 0,
        f"<textarea alt='title=\"{BIRTHDAY_WISH_PROMPT}\"'>": 0,
        f"<textarea title={BIRTHDAY_WISH_PROMPT}>": 0,
        f'<textarea title="{BIRTHDAY_WISH_PROMPT}"': 0,
        f'<textarea title="{BIRTHDAY_WISH_PROMPT}>': 0,
        f'<textareas title="{BIRTHDAY_WISH_PROMPT}"><input title="{BIRTHDAY_WISH_PROMPT}">': 0,
        f"<a alt='{textarea}'>1 < 2, it's {textarea}": 1,
        f"<a href=it's>{textarea}": 1,
        f"<!-- {textarea} -->{textarea}<!-- {textarea}": 1,
        f"<script>'</scripts>{textarea}'</SCRIPT>{textarea}<script>{textarea}": 1,
        f"<textarea><!--</textarea>{textarea}<textarea>{textarea}": 1,
        "<p " + "a=b " * 100_000 + ">" + textarea: 1,
    }
    assert_column_function_output(
        spark, lambda html: count_elements(html, **WISH_BOX_SELECTOR), expected
    )


def test_count_elements_matches_reference_on_fuzzed_html(spark):
    rng = random.Random(4)
    # Synthetic HTML fragments, combined at random into pages.
    tag_tokens = [
        "<textarea",
        "</TEXTAREA>",
        "<script",
        "</script",
        "<!--",
        "-->",
        "<a",
        "</a",
        "<",
    ]
    attribute_tokens = [
        " title",
        " TITLE=",
        "=",
        '"',
        "'",
        ">",
        ">",
        " ",
        "/",
        BIRTHDAY_WISH_PROMPT,
        f' title="{BIRTHDAY_WISH_PROMPT}"',
    ]
    tokens = [
        *tag_tokens,
        *attribute_tokens,
        f"<textarea title='{BIRTHDAY_WISH_PROMPT}'></textarea>",
    ]
    pages = ["".join(rng.choices(tokens, k=rng.randrange(25))) for _ in range(5000)]
    expected = {
        page: sum(
            BIRTHDAY_WISH_PROMPT in title for title in extract_textarea_titles(page)
        )
        for page in pages
    }
    assert_column_function_output(
        spark, lambda html: count_elements(html, **WISH_BOX_SELECTOR), expected
    )
