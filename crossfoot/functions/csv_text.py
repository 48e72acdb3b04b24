"""Column expressions for parsing the CSV dialect of uploaded ledgers.

Fields are comma-delimited and records end in LF or CRLF. A field that starts with a double quote
may contain commas, line breaks and doubled quotes; a quote anywhere else, or an unterminated one,
is treated as literal text. Lines that are empty or contain only spaces are ignored.

Spark's CSV source is unsuitable here: it provides no record numbers, cannot detect an extra field
that is empty, and cannot split a file that has line breaks inside quotes.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_size,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}")?+(?:[^,\r\n]++|\r(?!\n|\z))*+'
_BOM_AND_BLANK_LINES = r"(?:\A\uFEFF)?+(?: *+\r?\n)*+"
_RECORD = rf"\G{_BOM_AND_BLANK_LINES}(?! *+\r?\z)({_FIELD}(?:,{_FIELD})*+)\r?(?:\n|\z)"
_ENDS_IN_OPEN_QUOTE = rf'^(?:(?:"{_QUOTED_TEXT}"|(?!"))[^,]*+,)*+"{_QUOTED_TEXT}\z'


def split_records(file_text: Column) -> Column:
    """Split a file into an array of records, header first, without line endings or BOM."""
    return regexp_extract_all(file_text, lit(_RECORD))


def extract_header(file_text: Column) -> Column:
    """Extract the header without scanning the rest of the file; empty if there are no records."""
    return regexp_extract(file_text, _RECORD, 1)


def split_fields(record: Column) -> Column:
    """Split a record into an array of fields, unquoted but otherwise unchanged."""
    raw_fields = regexp_extract_all(concat(record, lit(",")), lit(f"({_FIELD}),"))
    unquoted = transform(raw_fields, _unquote)
    return when(record.contains('"'), unquoted).otherwise(split(record, ","))


def count_fields(record: Column) -> Column:
    """Count the fields in a record; null for null input."""
    return array_size(split_fields(record))


def ends_inside_quotes(line: Column, starts_in_quotes: bool) -> Column:
    """Check whether a quoted field is still open at the end of a physical line."""
    text = concat(lit('"'), line) if starts_in_quotes else line
    return when(line.contains('"'), text.rlike(_ENDS_IN_OPEN_QUOTE)).otherwise(
        starts_in_quotes
    )


def closes_quote(line: Column) -> Column:
    """Check whether a physical line would close a quoted field that was open at its start."""
    return replace(line, lit('""')).contains('"')


def is_blank(line: Column) -> Column:
    """Check whether a physical line is blank, and therefore ignored outside quotes."""
    return line.rlike(r"^ *\r?\z")


def _unquote(field: Column) -> Column:
    inner = regexp_replace(field, rf'^"({_QUOTED_TEXT})"', "$1")
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )
