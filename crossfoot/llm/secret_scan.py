"""Finding secrets by known patterns and by the entropy of sliding windows.

Everything is one expression of built-in functions over the text, so a scan needs no shuffle.
"""

import math
import re
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    coalesce,
    col,
    concat,
    flatten,
    get,
    instr,
    length,
    lit,
    log2,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from crossfoot.llm.frames import select_texts

# Entropy is summed in whole multiples of this fraction of a bit, so that errors cannot pile up.
_FIXED_POINT_SCALE = 1 << 32


@dataclass(frozen=True)
class SecretPattern:
    """A kind of secret. Matches whose ``group`` is shorter than ``min_length`` are dropped."""

    kind: str
    regex: str
    group: int = 0
    min_length: int = 1


@dataclass(frozen=True)
class CharacterClass:
    """A kind of secret: ``window`` characters of an alphabet, with ``min_bits`` per character."""

    kind: str
    alphabet: str
    window: int
    min_bits: float


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"(?i)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{14,}"),
    SecretPattern("hex", "[0-9a-f]{16,}"),
)
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, 32, 3.0),
    CharacterClass("entropy_upper", string.ascii_uppercase + string.digits, 20, 3.5),
    CharacterClass("entropy_lower", string.ascii_lowercase + string.digits, 20, 3.5),
    CharacterClass(
        "entropy_mixed", string.ascii_letters + string.digits + "+/_-", 20, 3.7
    ),
)
# Strings that look random and are harmless.
ALLOW_LIST = (
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",  # a UUID
    r"^[0-9+/_-]*$",  # numbers and dates
    r"^[A-Z]?[a-z+/_-]*$|^[A-Z+/_-]*$",  # words and paths
    r"^(?!.*[A-Z](?![a-z]{2}))[A-Za-z+/_-]*$",  # words joined in camel case
    r"(?i)example|placeholder|abcdefgh|0123456789",  # stand-ins and alphabets
)


def find_secret_spans(
    text: Column,
    patterns: Sequence[SecretPattern] = SECRET_PATTERNS,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> Column:
    """The ``kind``, ``start`` and ``end`` of each secret in a text that is not null.

    Each pattern gives its leftmost non-overlapping matches. For each class, the candidates are the
    longest runs of its alphabet in which no regex of the allow-list is found; their windows of high
    entropy are merged where they touch. Kinds may overlap, and the allow-list never suppresses a
    pattern. Spans count code points from 0, end exclusive, in order of start and then of kind.
    """
    found = [
        *(_find_pattern_spans(text, pattern) for pattern in patterns),
        *(_find_entropy_spans(text, of_class, allow_list) for of_class in classes),
    ]
    kinds = lit([source.kind for source in (*patterns, *classes)])

    def ranked(rank: int, spans: Column) -> Column:
        return transform(
            spans,
            lambda span: _named_struct(
                start=span["start"], rank=lit(rank), end=span["end"]
            ),
        )

    in_order = sort_array(concat(*(ranked(*pair) for pair in enumerate(found))))
    return transform(
        in_order,
        lambda span: _named_struct(
            kind=kinds[span["rank"]], start=span["start"], end=span["end"]
        ),
    )


def scan_secrets(docs: DataFrame, allow_list: Sequence[str] = ALLOW_LIST) -> DataFrame:
    """``doc_id``, ``text_hash`` and the ``spans`` of every row; a null or empty text has none."""
    spans = find_secret_spans(col("text"), allow_list=allow_list)
    return select_texts(docs).select("doc_id", "text_hash", spans.alias("spans"))


def _find_pattern_spans(text: Column, pattern: SecretPattern) -> Column:
    def long_enough(match: Column) -> Column:
        group = regexp_extract(match["value"], pattern.regex, pattern.group)
        return length(group if pattern.group else match["value"]) >= pattern.min_length

    return F.filter(_find_regex_matches(text, pattern.regex), long_enough)


def _find_entropy_spans(
    text: Column, of_class: CharacterClass, allow_list: Sequence[str]
) -> Column:
    letter = f"[{re.escape(of_class.alphabet)}]"
    candidates = _find_regex_matches(
        text, f"(?<!{letter}){letter}{{{of_class.window},}}+"
    )
    if allow_list:
        allowed = "|".join(f"(?:{regex})" for regex in allow_list)
        candidates = F.filter(
            candidates, lambda candidate: ~candidate["value"].rlike(allowed)
        )

    def spans_of(candidate: Column) -> Column:
        characters = split(candidate["value"], "")
        symbols = transform(
            characters, lambda one: instr(lit(of_class.alphabet), one) - 1
        )
        return _let(
            symbols,
            lambda bound: _scan_entropy_windows(bound, candidate["start"], of_class),
        )

    return flatten(transform(candidates, spans_of))


def _scan_entropy_windows(
    symbols: Column, origin: Column, of_class: CharacterClass
) -> Column:
    """Move a window over the symbols, and merge those positions where its entropy is high.

    The entropy is ``log2(window) - mass / window``, where the mass sums ``n * log2(n)`` over the
    symbols' counts. A step changes two counts, and so two terms of the mass.
    """
    window = of_class.window
    terms = [
        round(n * math.log2(n or 1) * _FIXED_POINT_SCALE) for n in range(window + 2)
    ]
    gains = lit([after - before for before, after in pairwise(terms)]).cast(
        "array<long>"
    )
    max_mass = (
        round(window * (math.log2(window) - of_class.min_bits) * _FIXED_POINT_SCALE)
        + window
    )
    spans_type = "array<struct<start: int, end: int>>"

    def step(state: Column, at: Column) -> Column:
        counts, latest = state["counts"], state["latest"]
        entering = symbols[at]
        leaving = coalesce(get(symbols, at - window), lit(-1))
        lost = coalesce(get(gains, get(counts, leaving) - 1), lit(0))
        change = when(entering == leaving, 0).otherwise(gains[counts[entering]] - lost)
        end = origin + at + 1

        def recount(count: Column, symbol: Column) -> Column:
            return (
                count
                + (symbol == entering).cast("int")
                - (symbol == leaving).cast("int")
            )

        def advance(mass: Column) -> Column:
            high = (at >= window - 1) & (mass <= max_mass)
            apart = coalesce(get(latest, 0)["end"] < end - window, lit(True))
            start = when(apart, end - window).otherwise(get(latest, 0)["start"])
            earlier = state["earlier"]
            return _named_struct(
                counts=transform(counts, recount),
                mass=mass,
                earlier=when(high & apart, concat(earlier, latest)).otherwise(earlier),
                latest=when(high, array(_named_struct(start=start, end=end))).otherwise(
                    latest
                ),
            )

        return _let(state["mass"] + change, advance)

    empty = _named_struct(
        counts=array_repeat(lit(0), len(of_class.alphabet)),
        mass=lit(0).cast("long"),
        earlier=array().cast(spans_type),
        latest=array().cast(spans_type),
    )
    places = sequence(lit(0), size(symbols) - 1)
    return aggregate(
        places, empty, step, lambda last: concat(last["earlier"], last["latest"])
    )


def _find_regex_matches(text: Column, regex: str) -> Column:
    """``start``, ``end`` and ``value`` of each match, placed by the lengths of the gaps between."""

    def locate(values: Column) -> Column:
        gaps = F.slice(split(text, regex), 1, size(values))
        strides = zip_with(gaps, values, lambda gap, value: length(gap) + length(value))
        located = zip_with(
            values,
            _let(strides, _prefix_sums),
            lambda value, end: _named_struct(
                start=end - length(value), end=end, value=value
            ),
        )
        return when(size(values) > 0, located).otherwise(array())

    return _let(regexp_extract_all(text, lit(regex), 0), locate)


def _prefix_sums(values: Column) -> Column:
    """By doubling the distance, since appending to an array would take quadratic time."""

    def add_earlier(sums: Column, doubling: Column) -> Column:
        distance = F.pow(2, doubling).cast("int")
        return transform(
            sums, lambda own, at: own + coalesce(get(sums, at - distance), lit(0))
        )

    doublings = sequence(lit(0), log2(size(values) + 1).cast("int"))
    return aggregate(doublings, values, add_earlier)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Compute a value once, however often the body uses it."""
    return transform(array(value), body)[0]


def _named_struct(**fields: Column) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))
