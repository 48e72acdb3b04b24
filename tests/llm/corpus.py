"""Helpers for building small synthetic test corpora."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

Document = tuple[int | None, str | None]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row",
    "part",
    "identity",
    "document",
    "text_hash",
    "found",
    "score",
    "spans",
    "size",
    "rank",
    "block",
    "chunks",
    "recipe",
    "shared",
    "set_id",
    "page",
    "item",
    "shard",
    "n_hit",
    "_key",
)
SYLLABLES = (
    "ba",
    "de",
    "fi",
    "go",
    "hu",
    "ka",
    "le",
    "mi",
    "no",
    "pu",
    "ra",
    "se",
    "ti",
    "vo",
)


def random_words(
    rng: random.Random, count: int, syllables: Iterable[str] = SYLLABLES
) -> list[str]:
    syllables = list(syllables)
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def random_text(
    rng: random.Random, count: int, syllables: Iterable[str] = SYLLABLES
) -> str:
    separators = rng.choices([" ", ", ", ". ", ".\n"], [24, 2, 2, 1], k=count)
    return "".join(
        map(str.__add__, random_words(rng, count, syllables), separators)
    ).strip()


def edge_case_documents(first_id: int = 900_000) -> list[Document]:
    """Return null, empty, blank, non-ASCII and very long texts, null ids and duplicate ids/rows."""
    rng = random.Random(7)
    duplicate_text = random_text(rng, 40)
    long_text = random_text(rng, 30_000)
    texts = [
        None,
        None,
        "",
        "",
        " ",
        " \t\r\n\x0b\x0c ",
        "12345 !!!",
        "one",
        "ONE",
        "two words",
        "Ünï İß ΣΑΣ 日本語。😀 e\u0301\u00a0x\u2028y\x85z \x00 \x1c",
        "x" * 70_000,
        long_text,
        long_text + " and more",
        duplicate_text,
    ]
    return [
        *enumerate(texts, first_id),
        (first_id + 14, duplicate_text),
        (first_id + 14, random_text(rng, 30)),
        (None, duplicate_text),
        (None, random_text(rng, 30)),
        (None, None),
    ]


def make_documents_df(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    """Build a documents DataFrame with conflicting extra columns that operators must ignore."""
    df = create_df(spark, "doc_id long, text string", rows)
    return df.withColumns({name: lit(f"my {name}") for name in CONFLICTING_COLUMNS})


def with_extra_columns(rows: Iterable[Document]) -> list[tuple]:
    """Append the extra column values that ``make_documents_df`` adds to each row."""
    return [(*row, *(f"my {name}" for name in CONFLICTING_COLUMNS)) for row in rows]


def smallest_id(ids: Iterable[int | None]) -> int | None:
    return min((doc_id for doc_id in ids if doc_id is not None), default=None)


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
