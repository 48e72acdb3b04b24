"""Test data generators. All IDs, names, addresses and corrupted values are synthetic."""

import csv
import io
import random
from datetime import datetime, timedelta
from decimal import Decimal

from crossfoot.sources.schemas import PORTAL_COLUMNS, REGISTER_COLUMNS

BUYER_GSTIN = "29BUYER0001A1Z5"
SUPPLIER_GSTIN = "27SELLR0001A1Z5"
BIRTHDAY_WISH_PROMPT = "Write a birthday wish on"

_COMPANY_GSTINS = [BUYER_GSTIN] * 8 + [
    "07BUYER0002A1Z5",
    "007",
    BUYER_GSTIN.lower(),
    "",
    "a/b=%2F..",
    None,
]
_SUPPLIER_GSTINS = [SUPPLIER_GSTIN] * 8 + [
    *(f"27SELLR{number:04d}A1Z5" for number in (2, 3, 45, 45, 678, 678)),
    *(
        "29SELLR0001A2Z5",
        SUPPLIER_GSTIN.lower(),
        SUPPLIER_GSTIN[1:],
        SUPPLIER_GSTIN + " ",
        "27SELLR0001A1Z😀",
        None,
    ),
]
_CUSTOMER_NAMES = [
    "Acme Tools Ltd",
    "ACME  TOOLS LTD.",
    "Acme Tool Ltd",
    "Birch Mills",
    'B "&" M,\nCo',
    "a",
]
_INVOICE_NUMBER_TEMPLATES = [
    "{}",
    "INV-{}",
    "inv/00{}",
    "{}/17-18",
    "A/{}/2018-19",
    "{}/2019-20",
    "{}é",
    "PV-9{}",
]
_EDGE_CASE_INVOICE_NUMBERS = [
    None,
    "0",
    "",
    "ABC",
    "XYZ",
    "000",
    " 7",
    "7\x00a",
    "7\x00b",
    "1" * 300,
]
_DATES = [
    "2018-06-15",
    "6/20/2018",
    "15/07/2018",
    "16-jul-2018",
    "2018-03-31 23:59:59",
    "5/1/2019",
]
_EDGE_CASE_DATES = [
    None,
    "",
    "soon",
    "2015-06-15",
    "2022-06-15",
    "2020-04-01",
    "2018-02-30",
    "1/1/1500",
]
_TAX_AMOUNTS = [
    "90",
    "100",
    "180",
    "180",
    "180.50",
    "181.50",
    "185",
    "190",
    "191",
    "270",
    "360",
]
_EDGE_CASE_TAX_AMOUNTS = [None, "0", "0.40", "5", "-180", "-0.01", "999999999999.99"]


def make_ledger_line(
    row_id: int, number: str | None, value: object, tax: object, **overrides: object
) -> dict:
    """Build a line valid for both the purchase register and the portal statement."""
    return {
        "row_id": row_id,
        "gstin": BUYER_GSTIN,
        "ctinno": SUPPLIER_GSTIN,
        "invoiceno": number,
        "invoice_date": "2018-06-15",
        "taxablevalue": _to_decimal(value),
        "igst": _to_decimal(tax),
        "rate": Decimal(18),
        "loaded_at": datetime(2018, 7, 1),
        **overrides,
    }


def to_ledger_csv(lines: list[dict], columns: dict, line_terminator: str = "\n") -> str:
    """Serialize ledger lines to CSV with a header row."""
    buffer = io.StringIO()
    writer = csv.DictWriter(
        buffer, list(columns), extrasaction="ignore", lineterminator=line_terminator
    )
    writer.writeheader()
    writer.writerows(lines)
    return buffer.getvalue()


def make_upload_request(
    request_id: int, register: list[dict], portal: list[dict], **overrides: object
) -> dict:
    """Build an upload request with well-formed register and portal CSV files."""
    return {
        "request_id": request_id,
        "case_id": request_id,
        "submitted_at": datetime(2021, 1, 1),
        "register_csv": to_ledger_csv(register, REGISTER_COLUMNS),
        "portal_csv": to_ledger_csv(portal, PORTAL_COLUMNS, "\r\n"),
        **overrides,
    }


def generate_input_tables(seed: int, num_invoices: int = 260) -> dict[str, list[dict]]:
    """Generate all input tables, using low-cardinality values to force varied key collisions."""
    rng = random.Random(seed)
    register, portal = _generate_ledgers(rng, num_invoices)
    return {
        "purchase_register": register,
        "portal_statement": portal,
        "portal_amendments": _generate_amendments(rng, portal),
        "ledger_uploads": _generate_uploads(rng),
        "match_reviews": _generate_reviews(rng, register, portal),
        # The names and email addresses are synthetic test data.
        "companies": [
            {
                "gstin": BUYER_GSTIN,
                "company_name": "First Buyer",
                "report_email": " Tax@example.test ",
            },
            {"gstin": "007", "company_name": None, "report_email": "Tax@example.test"},
            {"gstin": "", "company_name": "Nameless", "report_email": "  "},
        ],
        "birthday_pages": _generate_pages(rng),
        "greeting_posts": _generate_posts(rng),
        "count_log": _generate_count_log(rng),
    }


def _to_decimal(amount: object) -> Decimal | None:
    return None if amount is None else Decimal(str(amount))


def _sample_with_edge_cases(
    rng: random.Random, typical_values: list, edge_cases: list
) -> object:
    return rng.choice(typical_values if rng.random() < 0.85 else edge_cases)


def _generate_timestamp(rng: random.Random, start: datetime, days: int) -> datetime:
    return start + timedelta(
        days=rng.randrange(days), seconds=rng.choice([0, 43_200, 86_399])
    )


def _generate_ledger_line(rng: random.Random) -> dict:
    number = _sample_with_edge_cases(
        rng,
        [rng.choice(_INVOICE_NUMBER_TEMPLATES).format(rng.randrange(1, 60))],
        _EDGE_CASE_INVOICE_NUMBERS,
    )
    edge_case_values = [None, "1000.50", -1000, "1.50"]
    value = _sample_with_edge_cases(
        rng, [1000, 1000, 1500, rng.randrange(9000)], edge_case_values
    )
    tax = _sample_with_edge_cases(
        rng, [rng.choice(_TAX_AMOUNTS), rng.randrange(20, 500)], _EDGE_CASE_TAX_AMOUNTS
    )
    line = make_ledger_line(0, number, value, None)
    return line | {
        rng.choice(["cgst", "sgst", "igst", "igst"]): _to_decimal(tax),
        "gstin": rng.choice(_COMPANY_GSTINS),
        "ctinno": rng.choice(_SUPPLIER_GSTINS),
        "customer_name": _sample_with_edge_cases(
            rng, _CUSTOMER_NAMES, [None, "", "धागा मिल"]
        ),
        "invoice_date": _sample_with_edge_cases(rng, _DATES, _EDGE_CASE_DATES),
        "rate": _to_decimal(_sample_with_edge_cases(rng, [18], [None, 0, 12])),
        "period": _sample_with_edge_cases(
            rng, ["062018", "082018", "012019"], [None, "62018", "132018"]
        ),
        "counter_filing_status": _sample_with_edge_cases(rng, ["Y"], [None, "N", "n"]),
        "invoice_value": _to_decimal(
            _sample_with_edge_cases(rng, [1180], [None, 1191])
        ),
        "cess": _to_decimal(_sample_with_edge_cases(rng, [None], [11])),
        "loaded_at": _generate_timestamp(rng, datetime(2018, 3, 1), 1550),
    }


def _generate_ledgers(
    rng: random.Random, num_invoices: int
) -> tuple[list[dict], list[dict]]:
    """Generate both ledgers, each with 0-3 copies of every line, some with resampled fields."""
    ledgers: tuple[list[dict], list[dict]] = ([], [])
    for _ in range(num_invoices):
        line = _generate_ledger_line(rng)
        for ledger in ledgers:
            for _ in range(rng.choice([0, 0, 1, 1, 1, 1, 2, 3])):
                resampled_line = _generate_ledger_line(rng)
                changed_fields = [
                    *rng.sample(sorted(resampled_line), rng.choice([0, 1, 3])),
                    "loaded_at",
                ]
                ledger.append(
                    line | {name: resampled_line[name] for name in changed_fields}
                )
    for ledger in ledgers:
        ledger.extend(
            make_ledger_line(0, "RENT-1", 1000, 180) for _ in range(num_invoices // 10)
        )
        for i in range(num_invoices // 20):
            near_match_tax = {
                rng.choice(["cgst", "igst"]): _to_decimal(rng.randrange(700, 714))
            }
            ledger.append(
                make_ledger_line(0, f"FEE-80{i}", 4000 + i, None) | near_match_tax
            )
        for line, row_id in zip(
            ledger, rng.sample(range(-50, 6 * num_invoices), len(ledger))
        ):
            line["row_id"] = row_id
    return ledgers


def _generate_amendments(rng: random.Random, portal: list[dict]) -> list[dict]:
    row_ids = [line["row_id"] for line in portal[:20]] + [90_001, 90_002, 90_003]
    changes = [
        _generate_ledger_line(rng)
        | {
            "change_id": change_id,
            "row_id": rng.choice(row_ids),
            "change_type": rng.choice(
                ["insert", "update", "update", "delete", "DELETE"]
            ),
            "changed_at": _generate_timestamp(rng, datetime(2019, 1, 1), 2),
        }
        for change_id in range(60)
    ]
    return changes + changes[:10]


def _generate_uploads(rng: random.Random) -> list[dict]:
    requests = [
        make_upload_request(
            request_id,
            *_generate_ledgers(rng, 12),
            case_id=request_id % 5,
            submitted_at=_generate_timestamp(rng, datetime(2021, 1, 1), 1),
        )
        for request_id in range(-1, 11)
    ]
    register = requests[0]["register_csv"]
    portal = requests[0]["portal_csv"]
    # Synthetic records and files, deliberately corrupted for the tests.
    bad_records = f'\n  \na,b\n{"," * 9}\na,soon,,7,{SUPPLIER_GSTIN},"1,200.00",#REF!, 1.2E+02 ,.5\n""'
    corruptions = [
        {"register_csv": "\ufeff" + register + bad_records},
        {
            "portal_csv": portal
            + ",,,,,,,,,,,1.0,999.995,,,,,\r\n,,,,,,,   ,,,, +7 ,5.,,,,,"
        },
        {"register_csv": None},
        {"portal_csv": " \r\n"},
        {"register_csv": portal, "portal_csv": register},
        {"portal_csv": "extra," + portal},
    ]
    for request, corruption in zip(requests, corruptions):
        request.update(corruption)
    return [
        *requests,
        make_upload_request(20, [], []),
        make_upload_request(21, [], [], register_csv="", portal_csv=None),
    ]


def _generate_reviews(
    rng: random.Random, register: list[dict], portal: list[dict]
) -> list[dict]:
    return [
        {
            "review_id": review_id,
            "register_row_id": _sample_with_edge_cases(
                rng, register[:40], [{"row_id": 99_995}]
            )["row_id"],
            "portal_row_id": rng.choice(portal[:40])["row_id"],
            "reviewed_at": datetime(2021, 1, 1),
            "same_invoice": rng.choice([True, False, None]),
        }
        for review_id in range(150)
    ]


def _generate_pages(rng: random.Random) -> list[dict]:
    textarea = f'<textarea title="{BIRTHDAY_WISH_PROMPT} a wall"></textarea>'
    fragments = [
        textarea,
        textarea,
        f"<!-- {textarea} -->",
        f"<script>{textarea}</script>",
        f'<input title="{BIRTHDAY_WISH_PROMPT}">',
    ]
    return [
        {
            "page_id": page_id,
            "account_id": rng.randrange(3),
            "fetched_at": _generate_timestamp(rng, datetime(2020, 12, 29), 6),
            "html": _sample_with_edge_cases(
                rng, ["".join(rng.choices(fragments, k=rng.randrange(9)))], [None]
            ),
        }
        for page_id in range(30)
    ]


def _generate_posts(rng: random.Random) -> list[dict]:
    posts = [
        {
            "post_id": post_id,
            "account_id": rng.randrange(4),
            "friend_id": _sample_with_edge_cases(rng, [1, 2, 3], [None]),
            "posted_at": _sample_with_edge_cases(
                rng, [_generate_timestamp(rng, datetime(2020, 12, 29), 6)], [None]
            ),
            "received_at": _generate_timestamp(rng, datetime(2020, 12, 29), 8),
            "outcome": _sample_with_edge_cases(
                rng, ["posted"], ["failed", "Posted", None]
            ),
        }
        for post_id in range(70)
    ]
    return posts + posts[:20]


def _generate_count_log(rng: random.Random) -> list[dict]:
    start_dates = [datetime(year, 2, 26) for year in (2019, 2020, 2021)] + [
        datetime(2020, 12, 27)
    ]
    runs = [
        {
            "account_id": rng.randrange(3),
            "bday": _generate_timestamp(rng, rng.choice(start_dates), 5),
            "tcount": rng.randrange(6),
        }
        for _ in range(80)
    ]
    return runs + runs[:10]
