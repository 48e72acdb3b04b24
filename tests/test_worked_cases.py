"""Boundary-case tests that run jobs on small inputs and compare against hand-computed results."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from crossfoot.jobs import JOBS
from crossfoot.labels import (
    DUPLICATE,
    EXCESS_IN_PORTAL,
    MATCHED_EXACT,
    MATCHED_NORMALIZED,
    MATCHED_TAXABLE_VALUE,
    MISSING_NUMBER,
    NEGATIVE_TAX,
    PORTAL,
    PORTAL_ONLY,
    REGISTER,
    REGISTER_ONLY,
    ZERO_TAX,
)
from tests.made_up import (
    BUYER_GSTIN,
    SUPPLIER_GSTIN,
    BIRTHDAY_WISH_PROMPT,
    make_upload_request,
)
from tests.made_up import make_ledger_line as line
from tests.support import append_input_files, assert_same_rows, run_checks_concurrently

# These GSTINs are synthetic test values.
OTHER_BUYER_GSTIN = "07BUYER0002A1Z5"
LOCAL_SUPPLIER_GSTIN = "29SELLR0002A1Z5"
THIRD_SUPPLIER_GSTIN = "27SELLR0003A1Z5"
FINANCIAL_YEAR = "2018-19"
SIDES = (REGISTER, PORTAL)
CASES = {}


def case(build):
    """Register a test case builder, named after its job, that returns input tables and expected rows."""
    CASES[build.__name__] = build
    return build


def make_ledger_tables(register, portal):
    return {"purchase_register": register, "portal_statement": portal}


@case
def verdict_history():
    at_cutoff = datetime(2019, 4, 1)
    at_last_cutoff = datetime(2022, 4, 1)
    register = [
        line(1, "A1", 1000, 180),
        line(2, "A1", 500, 90, loaded_at=datetime(2021, 5, 1)),
    ]
    portal = [
        line(1, "A1", 1000, 180, loaded_at=at_cutoff),
        line(2, "A1", 500, 90, loaded_at=datetime(2021, 3, 31, 23, 59, 59)),
        line(3, "B2", 1, 50, loaded_at=at_last_cutoff),
    ]
    cutoffs = {year: date(year, 4, 1) for year in range(2019, 2023)}
    return make_ledger_tables(register, portal), [
        (REGISTER, 1, cutoffs[2019], cutoffs[2020], REGISTER_ONLY),
        (REGISTER, 1, cutoffs[2020], cutoffs[2021], MATCHED_EXACT),
        (REGISTER, 1, cutoffs[2021], cutoffs[2022], MATCHED_TAXABLE_VALUE),
        (REGISTER, 1, cutoffs[2022], None, MATCHED_EXACT),
        (REGISTER, 2, cutoffs[2022], None, MATCHED_EXACT),
        (PORTAL, 1, cutoffs[2020], cutoffs[2021], MATCHED_EXACT),
        (PORTAL, 1, cutoffs[2021], cutoffs[2022], MATCHED_TAXABLE_VALUE),
        (PORTAL, 1, cutoffs[2022], None, MATCHED_EXACT),
        (PORTAL, 2, cutoffs[2021], cutoffs[2022], EXCESS_IN_PORTAL),
        (PORTAL, 2, cutoffs[2022], None, MATCHED_EXACT),
    ]


@case
def tolerance_sweep():
    register = [
        line(1, "A1", 1000, 100),
        line(2, "B2", 2000, 500),
        line(3, "C3", 3000, 900),
    ]
    portal = [
        line(1, "A1", 1000, 101),
        line(2, "B2", 2000, 510),
        line(3, "C3", 3000, 1001),
    ]
    return make_ledger_tables(register, portal), [
        (0, REGISTER, EXCESS_IN_PORTAL, 3, 1500),
        (0, PORTAL, EXCESS_IN_PORTAL, 3, 1612),
        (1, REGISTER, MATCHED_EXACT, 1, 100),
        (1, PORTAL, MATCHED_EXACT, 1, 101),
        (1, REGISTER, EXCESS_IN_PORTAL, 2, 1400),
        (1, PORTAL, EXCESS_IN_PORTAL, 2, 1511),
        *((tolerance, REGISTER, MATCHED_EXACT, 2, 600) for tolerance in (10, 100)),
        *((tolerance, PORTAL, MATCHED_EXACT, 2, 611) for tolerance in (10, 100)),
        *((tolerance, REGISTER, EXCESS_IN_PORTAL, 1, 900) for tolerance in (10, 100)),
        *((tolerance, PORTAL, EXCESS_IN_PORTAL, 1, 1001) for tolerance in (10, 100)),
    ]


@case
def rule_change_impact():
    register = [
        line(1, "ABC", 1000, 180),
        line(2, "XYZ", 1000, 180),
        line(3, None, 50, 9),
    ]
    return make_ledger_tables(register, [line(1, "C3", -100, -18)]), [
        (REGISTER, REGISTER_ONLY, REGISTER_ONLY, 1, 180, 180),
        (REGISTER, DUPLICATE, REGISTER_ONLY, 1, 0, 180),
        (REGISTER, ZERO_TAX, MISSING_NUMBER, 1, 0, 0),
        (PORTAL, ZERO_TAX, NEGATIVE_TAX, 1, 0, 0),
    ]


@case
def suppressed_tax_bridge():
    register = [
        line(1, "A1", 1000, "180.50"),
        line(2, "A1", 1000, "180.50"),
        line(3, "INV-1", 1000, "180.25"),
        line(4, None, 10, -7),
        line(5, None, 10, -7),
        line(6, None, 20, 30),
        line(7, "B2", 30, "1.50", ctinno="short"),
    ]
    bridge_amounts = map(Decimal, ("558.75", "173.50", "-7", "30", "180.25", "0"))
    return make_ledger_tables(register, []), [
        (REGISTER, FINANCIAL_YEAR, *bridge_amounts, 182)
    ]


@case
def portal_invoice_checks():
    portal = [
        line(1, "edge", 1000, 190, invoice_value=Decimal(1205), cess=Decimal(5)),
        line(2, "edge", 1000, 190, invoice_value=Decimal(1)),
        line(3, "rate", 1000, "190.01", invoice_value=Decimal("1190.01")),
        line(4, "gap", 1000, 180, invoice_value=Decimal("1169.99")),
        line(5, "unstated", 1000, 999, rate=None),
        line(6, "two", 1000, 180, invoice_value=Decimal(1180)),
        line(7, "two", 500, 90, invoice_value=Decimal(1770)),
        line(8, None, 1000, 999),
    ]
    return make_ledger_tables([], portal), [
        (BUYER_GSTIN, SUPPLIER_GSTIN, "rate", FINANCIAL_YEAR, 1, 1, 1, 0),
        (
            BUYER_GSTIN,
            SUPPLIER_GSTIN,
            "gap",
            FINANCIAL_YEAR,
            1,
            0,
            1,
            Decimal("-10.01"),
        ),
        (BUYER_GSTIN, SUPPLIER_GSTIN, "unstated", FINANCIAL_YEAR, 1, 0, 0, None),
        (BUYER_GSTIN, SUPPLIER_GSTIN, "two", FINANCIAL_YEAR, 2, 0, 2, 0),
    ]


@case
def filing_delays():
    portal = [
        line(1, "A1", 1, 1, period="062018", counter_filing_status="n"),
        line(2, "B2", 1, 1, period="032019"),
        line(3, "B2", 1, 1, period="012019", invoice_date="2018-08-01"),
        line(4, "C3", 1, 1, period="052018"),
        line(5, "D4", 1, 1, period="72018", counter_filing_status="No"),
        line(6, "E5", 1, 1, period="132018"),
        line(7, None, 1, 1, period="122018"),
        line(8, "F6", 1, 1, period="122018", ctinno="short"),
        line(
            9,
            "G7",
            1,
            1,
            period="122018",
            ctinno=LOCAL_SUPPLIER_GSTIN,
            invoice_date="soon",
        ),
    ]
    expected = [
        (SUPPLIER_GSTIN, 5, 3, 1, 2.0, 7, 1),
        (LOCAL_SUPPLIER_GSTIN, 1, 0, 0, None, None, 0),
    ]
    return make_ledger_tables([], portal), expected


@case
def monthly_tax_position():
    register = [
        line(1, "A1", 1000, 180),
        line(2, "B2", 2000, 400, invoice_date="2019-04-01"),
        line(3, "C3", 3000, 70, invoice_date=None),
    ]
    return make_ledger_tables(
        register, [line(1, "A1", 1000, 185, invoice_date="2018-08-31")]
    ), [
        (BUYER_GSTIN, "2018-06", 180, 0, 180, 0, 180),
        (BUYER_GSTIN, "2018-08", 0, 185, 0, 0, -5),
        (BUYER_GSTIN, "2019-04", 400, 0, 0, 400, 395),
        (BUYER_GSTIN, "unknown", 70, 0, 0, 70, None),
    ]


@case
def cross_year_invoices():
    march = {"invoice_date": "2019-03-31"}
    april = {"invoice_date": "2019-04-01"}
    reused_number_lines = [line(3, "C3", 1, 50, **march), line(4, "C3", 1, 50, **april)]
    register = [
        line(1, "A1", 1, 180, **march),
        line(2, "B2", 1, 100),
        *reused_number_lines,
    ]
    portal = [
        line(1, "A1", 1, 190, **april),
        line(2, "B2", 1, 100),
        *reused_number_lines,
    ]
    portal += [
        line(5, "B2", 1, 11, invoice_date=None),
        line(6, "C3", 1, 0, invoice_date=None),
    ]
    return make_ledger_tables(register, portal), [
        (SUPPLIER_GSTIN, "A1", FINANCIAL_YEAR, "2019-20", 180, 190, True),
        (SUPPLIER_GSTIN, "B2", FINANCIAL_YEAR, f"0,{FINANCIAL_YEAR}", 100, 111, False),
    ]


@case
def cross_company_invoices():
    register = [
        line(1, "A1", 1, 180),
        line(2, "A1", 1, -30),
        line(3, "A1", 1, 180, gstin=OTHER_BUYER_GSTIN),
        line(4, "B2", 1, 50),
        line(5, "C3", 1, 70),
        line(6, "C3", 1, 70, gstin=None),
    ]
    portal = [
        line(1, "B2", 1, 50, gstin=OTHER_BUYER_GSTIN),
        line(2, "C3", 1, 70, gstin=None),
    ]
    return make_ledger_tables(register, portal), [
        (SUPPLIER_GSTIN, "A1", FINANCIAL_YEAR, BUYER_GSTIN, 2, False, None, 150),
        (SUPPLIER_GSTIN, "A1", FINANCIAL_YEAR, OTHER_BUYER_GSTIN, 2, False, None, 180),
        (
            SUPPLIER_GSTIN,
            "B2",
            FINANCIAL_YEAR,
            BUYER_GSTIN,
            1,
            True,
            OTHER_BUYER_GSTIN,
            50,
        ),
    ]


@case
def count_moving_trend():
    runs = [
        (1, 2019, 12, 30, 3),
        (1, 2019, 12, 30, 3),
        (1, 2020, 1, 6, 14),
        (2, 2020, 1, 1, 0),
    ]
    log = [
        {"account_id": account_id, "bday": datetime(*ymd), "tcount": count}
        for account_id, *ymd, count in runs
    ]
    return {"count_log": log}, [
        (1, date(2019, 12, 30), True, 6, 6.0, 6, None),
        (1, date(2019, 12, 31), False, 0, 3.0, 6, None),
        *(
            (1, date(2020, 1, day), False, 0, 6 / (day + 2), 0, None)
            for day in range(1, 6)
        ),
        (1, date(2020, 1, 6), True, 14, 2.0, 14, None),
        (2, date(2020, 1, 1), True, 0, 0.0, 0, None),
    ]


@case
def missed_greetings():
    textarea = f'<textarea title="{BIRTHDAY_WISH_PROMPT} a wall"></textarea>'
    before_midnight = datetime(2021, 1, 1, 23, 59)
    after_midnight = datetime(2021, 1, 2, 0, 1)
    pages = [
        {
            "page_id": page_id,
            "account_id": account_id,
            "fetched_at": before_midnight,
            "html": html,
        }
        for page_id, (account_id, html) in enumerate(
            [(1, textarea * 2), (1, textarea), (1, None), (2, textarea)]
        )
    ]
    posts = [
        {
            "post_id": post_id,
            "account_id": account_id,
            "friend_id": post_id,
            "outcome": "posted",
        }
        | {"posted_at": timestamp, "received_at": timestamp}
        for post_id, (account_id, timestamp) in enumerate(
            [(1, before_midnight), (1, after_midnight), (2, before_midnight)]
        )
    ]
    expected = [(1, date(2021, 1, 1), 3, 2, 1, 1), (1, date(2021, 1, 2), 0, 0, 1, -1)]
    return {"birthday_pages": pages, "greeting_posts": posts}, expected


@case
def wrong_tax_heads():
    intrastate = {"ctinno": LOCAL_SUPPLIER_GSTIN}
    split_tax = {"cgst": Decimal(9), "sgst": Decimal(9)}
    register = [line(1, "A1", 1, 11, **intrastate), line(2, "B2", 1, 10, **intrastate)]
    register += [
        line(3, "C3", 1, 0, **split_tax),
        line(4, "D4", 1, 0, cgst=Decimal(18), **intrastate),
    ]
    portal = [
        line(1, "A1", 1, 180, invoicetype="SEWP", **intrastate),
        line(2, "B2", 1, 180, placeofsupply="7", **intrastate),
        line(3, "C3", 1, 0, placeofsupply="27", **split_tax),
        line(4, "D4", 1, 180, placeofsupply="27"),
    ]
    return make_ledger_tables(register, portal), [
        (
            REGISTER,
            1,
            BUYER_GSTIN,
            LOCAL_SUPPLIER_GSTIN,
            "A1",
            FINANCIAL_YEAR,
            "integrated_tax_within_state",
            11,
        ),
        (
            REGISTER,
            3,
            BUYER_GSTIN,
            SUPPLIER_GSTIN,
            "C3",
            FINANCIAL_YEAR,
            "local_tax_across_states",
            18,
        ),
        (
            REGISTER,
            4,
            BUYER_GSTIN,
            LOCAL_SUPPLIER_GSTIN,
            "D4",
            FINANCIAL_YEAR,
            "unequal_halves",
            18,
        ),
        (
            PORTAL,
            4,
            BUYER_GSTIN,
            SUPPLIER_GSTIN,
            "D4",
            FINANCIAL_YEAR,
            "integrated_tax_within_state",
            180,
        ),
    ]


@case
def tax_id_repair_impact():
    register = [
        line(1, "A1", 1000, 180, ctinno=SUPPLIER_GSTIN[:-1]),
        line(2, "B2", 50, 900),
    ]
    return make_ledger_tables(register, [line(1, "A1", 1000, 180)]), [
        (REGISTER, 1, SUPPLIER_GSTIN, "GSTIN_Number_Error", MATCHED_EXACT, 180, 180),
        (PORTAL, 1, SUPPLIER_GSTIN, PORTAL_ONLY, MATCHED_EXACT, 180, 180),
    ]


@case
def claimable_credit():
    june_filing = {"period": "62018", "counter_filing_status": "y"}
    register = [line(1, "A1", 600, 100), line(2, "A1", 400, 80), line(3, "B2", 1, 50)]
    register += [line(4, "C3", 2, 70), line(5, "open", 3, 5000)]
    portal = [
        line(1, "A1", 1000, 185, **june_filing),
        line(2, "B2", 1, 50, period="062018", counter_filing_status="N"),
        line(3, "C3", 2, 70, reversecharge="Y"),
        line(4, "CN4", -9, "-20.50", **june_filing),
        line(5, "CN4", -9, "-20.50", **june_filing),
        line(6, "CN6", -8, -7, period="soon"),
    ]
    return make_ledger_tables(register, portal), [
        (BUYER_GSTIN, "062018", 230, 0, 50, 20, 160),
        (BUYER_GSTIN, "0", 70, 70, 0, 0, 0),
        (BUYER_GSTIN, "soon", 0, 0, 0, 0, 0),
    ]


@case
def repair_invoice_dates():
    register = [
        line(1, "INV-1", 1000, 180, invoice_date="03/04/2018"),
        line(2, "B2", 5, 900, invoice_date=" 15.6.2019", ctinno=THIRD_SUPPLIER_GSTIN),
        line(3, "C3", 6, 800, invoice_date="15.6-2019", ctinno=THIRD_SUPPLIER_GSTIN),
    ]
    portal = [
        line(1, "1", 1000, 180, invoice_date="2018-04-03"),
        line(2, "D4", 7, 50, invoice_date="04-05-2020", ctinno=LOCAL_SUPPLIER_GSTIN),
        line(3, "E5", 8, 60, invoice_date="2020/6/1", ctinno=LOCAL_SUPPLIER_GSTIN),
        line(4, "F6", 9, 70, invoice_date="7-aug-20", ctinno=LOCAL_SUPPLIER_GSTIN),
    ]
    swapped_date = date(2018, 3, 4)
    correct_date = date(2018, 4, 3)
    return make_ledger_tables(register, portal), [
        (
            REGISTER,
            1,
            swapped_date,
            swapped_date,
            correct_date,
            FINANCIAL_YEAR,
            REGISTER_ONLY,
            MATCHED_NORMALIZED,
        ),
        (
            REGISTER,
            2,
            None,
            *[date(2019, 6, 15)] * 2,
            "2019-20",
            REGISTER_ONLY,
            REGISTER_ONLY,
        ),
        (
            PORTAL,
            1,
            correct_date,
            correct_date,
            correct_date,
            FINANCIAL_YEAR,
            PORTAL_ONLY,
            MATCHED_NORMALIZED,
        ),
        (PORTAL, 2, None, *[date(2020, 4, 5)] * 2, "2020-21", PORTAL_ONLY, PORTAL_ONLY),
        (PORTAL, 3, None, *[date(2020, 6, 1)] * 2, "2020-21", PORTAL_ONLY, PORTAL_ONLY),
        (PORTAL, 4, None, *[date(2020, 8, 7)] * 2, "2020-21", PORTAL_ONLY, PORTAL_ONLY),
    ]


@case
def apply_match_reviews():
    register = [line(1, "A1", 1, 180), line(2, "B2", 2, 50), line(3, "C3", 3, 300)]
    register += [line(4, "D4", 4, 700), line(5, "E5", 5, 4000), line(6, "C3", 6, 10)]
    portal = [line(1, "A1", 1, 180), line(2, "B2", 2, 50), line(3, "F6", 7, 1000)]
    portal += [
        line(4, "G7", 8, 3989, ctinno=LOCAL_SUPPLIER_GSTIN),
        line(5, "H8", 9, 5, gstin="other"),
    ]
    decisions = [(1, 1, False), (1, 1, True), (1, 1, None), (2, 2, False), (3, 3, True)]
    decisions += [(4, 3, True), (5, 4, True), (5, 5, True), (5, 1, True), (99, 3, True)]
    reviews = [
        {
            "review_id": review_id,
            "register_row_id": register_row_id,
            "portal_row_id": portal_row_id,
        }
        | {"same_invoice": same_invoice, "reviewed_at": datetime(2021, 1, 1)}
        for review_id, (register_row_id, portal_row_id, same_invoice) in enumerate(
            decisions
        )
    ]
    return make_ledger_tables(register, portal) | {"match_reviews": reviews}, [
        *(
            (side, 1, BUYER_GSTIN, MATCHED_EXACT, 180, "confirmed", None, None)
            for side in SIDES
        ),
        *(
            (side, 2, BUYER_GSTIN, MATCHED_EXACT, 50, "disputed", None, None)
            for side in SIDES
        ),
        (REGISTER, 3, BUYER_GSTIN, REGISTER_ONLY, 300, "cleared", 3, 10),
        (REGISTER, 4, BUYER_GSTIN, REGISTER_ONLY, 700, "cleared", 3, 10),
        (REGISTER, 6, BUYER_GSTIN, REGISTER_ONLY, 10, "cleared", 3, 10),
        (PORTAL, 3, BUYER_GSTIN, PORTAL_ONLY, 1000, "cleared", 3, 10),
        (REGISTER, 5, BUYER_GSTIN, REGISTER_ONLY, 4000, "tax_differs", 5, 11),
        (PORTAL, 4, BUYER_GSTIN, PORTAL_ONLY, 3989, "tax_differs", 5, 11),
        (PORTAL, 5, "other", PORTAL_ONLY, 5, "unchanged", None, None),
    ]


@case
def resubmission_progress():
    unmatched_line = line(1, "A1", 1, 100)
    late_filed_line = line(2, "B2", 2, 300)
    requests = [
        make_upload_request(
            1, [unmatched_line, late_filed_line, line(3, "C3", 3, 700)], [], case_id=7
        ),
        make_upload_request(2, [], [], case_id=7, portal_csv=None),
        make_upload_request(
            3,
            [unmatched_line, late_filed_line, line(3, "D4", 4, 900)],
            [late_filed_line],
            case_id=7,
        ),
        make_upload_request(4, [unmatched_line], [], case_id=8),
    ]
    return {"ledger_uploads": requests}, [
        (
            7,
            3,
            1,
            REGISTER,
            SUPPLIER_GSTIN,
            "A1",
            FINANCIAL_YEAR,
            1,
            1,
            100,
            100,
            "remaining",
        ),
        (
            7,
            3,
            1,
            REGISTER,
            SUPPLIER_GSTIN,
            "B2",
            FINANCIAL_YEAR,
            1,
            0,
            300,
            0,
            "cleared",
        ),
        (7, 3, 1, REGISTER, SUPPLIER_GSTIN, "C3", FINANCIAL_YEAR, 1, 0, 700, 0, "gone"),
        (7, 3, 1, REGISTER, SUPPLIER_GSTIN, "D4", FINANCIAL_YEAR, 0, 1, 0, 900, "new"),
    ]


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    input_dirs = {name: tmp_path_factory.mktemp(name) for name in CASES}

    def run_job(name):
        return JOBS[name](
            spark, append_input_files(input_dirs[name], **CASES[name]()[0])
        ).collect()

    return run_checks_concurrently(request, run_job)


@pytest.mark.parametrize("name", CASES)
def test_job_returns_expected_rows(results, name):
    assert_same_rows(results[name].result(), CASES[name]()[1])


def test_year_ago_lookup_maps_leap_day_to_february_28(spark, tmp_path):
    runs = [
        (datetime(2019, 2, 28), 5),
        (datetime(2019, 3, 1), 7),
        (datetime(2020, 3, 1), 1),
    ]
    log = [
        {"account_id": 1, "bday": timestamp, "tcount": count}
        for timestamp, count in runs
    ]
    trend_df = JOBS["count_moving_trend"](
        spark, append_input_files(tmp_path, count_log=log)
    )
    last_days = trend_df.filter("day >= '2020-02-27'").orderBy("day").collect()
    assert [row.year_ago for row in last_days] == [None, 5, 5, 7]
