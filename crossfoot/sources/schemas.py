"""Schemas of all input tables and files."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TEXT = StringType()
_ID = LongType()
_MONEY = DecimalType(18, 2)
_TIME = TimestampNTZType()

# Columns of the two ledger files, in file order. Note that their tax columns differ in order.
REGISTER_COLUMNS: dict[str, DataType] = {
    "gstin": _TEXT,
    "invoice_date": _TEXT,
    "customer_name": _TEXT,
    "invoiceno": _TEXT,
    "ctinno": _TEXT,
    "taxablevalue": _MONEY,
    "cgst": _MONEY,
    "sgst": _MONEY,
    "igst": _MONEY,
}
PORTAL_COLUMNS: dict[str, DataType] = {
    "gstin": _TEXT,
    "period": _TEXT,
    "ctinno": _TEXT,
    "customer_name": _TEXT,
    "counter_filing_status": _TEXT,
    "invoiceno": _TEXT,
    "invoice_value": _MONEY,
    "invoice_date": _TEXT,
    "placeofsupply": _TEXT,
    "invoicetype": _TEXT,
    "reversecharge": _TEXT,
    "num": IntegerType(),
    "rate": DecimalType(5, 2),
    "taxablevalue": _MONEY,
    "igst": _MONEY,
    "cgst": _MONEY,
    "sgst": _MONEY,
    "cess": _MONEY,
}


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


TABLES: dict[str, StructType] = {
    "purchase_register": _schema(row_id=_ID, **REGISTER_COLUMNS, loaded_at=_TIME),
    "portal_statement": _schema(row_id=_ID, **PORTAL_COLUMNS, loaded_at=_TIME),
    "portal_amendments": _schema(
        change_id=_ID, row_id=_ID, change_type=_TEXT, changed_at=_TIME, **PORTAL_COLUMNS
    ),
    "ledger_uploads": _schema(
        request_id=_ID,
        case_id=_ID,
        gstin=_TEXT,
        submitted_at=_TIME,
        register_csv=_TEXT,
        portal_csv=_TEXT,
    ),
    "match_reviews": _schema(
        review_id=_ID,
        register_row_id=_ID,
        portal_row_id=_ID,
        reviewed_at=_TIME,
        same_invoice=BooleanType(),
    ),
    "companies": _schema(gstin=_TEXT, company_name=_TEXT, report_email=_TEXT),
    "birthday_pages": _schema(
        page_id=_ID, account_id=_ID, fetched_at=_TIME, html=_TEXT
    ),
    "greeting_posts": _schema(
        post_id=_ID,
        account_id=_ID,
        friend_id=_ID,
        posted_at=_TIME,
        received_at=_TIME,
        outcome=_TEXT,
        wish_text=_TEXT,
    ),
    "count_log": _schema(account_id=_ID, bday=_TIME, tcount=LongType()),
}
