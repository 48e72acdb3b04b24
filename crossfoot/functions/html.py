"""Column expressions for counting elements in stored HTML pages, which may be malformed."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    array_size,
    coalesce,
    lit,
    regexp_extract,
    regexp_extract_all,
)

_SPACE = r" \t\n\f\r"
_NAME_END = rf"(?=[{_SPACE}/>])"
_EQUALS = rf"[{_SPACE}]*+=[{_SPACE}]*+"
_ATTRIBUTE = (
    rf"[^{_SPACE}/>][^{_SPACE}/>=]*+"
    rf"""(?:{_EQUALS}(?:"[^"]*+"?|'[^']*+'?|[^{_SPACE}>]*+))?+"""
)
_ATTRIBUTES = rf"(?:[{_SPACE}/]++|{_ATTRIBUTE})*+"

# Elements whose content is raw text, so markup inside them is not parsed.
_RAW_TEXT_ELEMENTS = ("script", "textarea")


def count_elements(html: Column, tag: str, attribute: str, phrase: str) -> Column:
    """Count the ``tag`` elements whose first ``attribute`` contains ``phrase``; 0 for null.

    Tag and attribute names are ASCII case-insensitive; the phrase is matched literally. Truncated
    start tags and markup inside comments, scripts, text areas and attribute values are ignored.
    """
    start_tags = regexp_extract_all(html, lit(_markup_pattern(tag.lower())))
    value_pattern = _attribute_value_pattern(attribute)
    matching_tags = F.filter(
        array_remove(start_tags, ""),
        lambda attributes: regexp_extract(attributes, value_pattern, 1).contains(
            phrase
        ),
    )
    return coalesce(array_size(matching_tags), lit(0)).cast("long")


def _raw_text_pattern(tag: str) -> str:
    return (
        rf".*?(?:</{tag}{_NAME_END}{_ATTRIBUTES}|\z)"
        if tag in _RAW_TEXT_ELEMENTS
        else ""
    )


def _markup_pattern(tag: str) -> str:
    """Build a regex that matches whole markup tokens and captures the attributes of ``tag``."""
    comment = r"!--.*?(?:-->|\z)"
    target_tag = rf"{re.escape(tag)}{_NAME_END}({_ATTRIBUTES})>{_raw_text_pattern(tag)}"
    raw_text_tags = [
        rf"{name}{_NAME_END}{_ATTRIBUTES}>{_raw_text_pattern(name)}"
        for name in _RAW_TEXT_ELEMENTS
    ]
    any_tag = rf"/?[a-z][^{_SPACE}/>]*+{_ATTRIBUTES}"
    return f"(?is)<(?:{'|'.join([comment, target_tag, *raw_text_tags, any_tag])})"


def _attribute_value_pattern(attribute: str) -> str:
    """Build a regex that captures the unquoted value of the first attribute with this name."""
    name = rf"{re.escape(attribute)}(?![^{_SPACE}/=])"
    preceding_attributes = rf"(?:[{_SPACE}/]++|(?!{name}){_ATTRIBUTE})*+"
    value = rf"""["']?+((?<=")[^"]*+|(?<=')[^']*+|[^{_SPACE}]*+)"""
    return f"(?i)^{preceding_attributes}{name}{_EQUALS}{value}"
