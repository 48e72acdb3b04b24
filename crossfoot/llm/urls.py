"""URL filtering with host/path allowlists and blocklists, and association rules mined from labels.

Spark's FP-growth finds the URL token itemsets that frequently co-occur with a verdict; URLs with
many frequent tokens use Apriori instead. Each rule is stored in an inverted index under its rarest
token, so a URL is only compared with rules that could match it.
"""

import math
import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_except,
    array_intersect,
    bit_xor,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    explode_outer,
    get,
    length,
    lit,
    lower,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    startswith,
    struct,
    substring_index,
    transform,
    translate,
    when,
    xxhash64,
)

from crossfoot.llm.frames import lookup, add_row_ids
from crossfoot.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_MINED_RULE_SCHEMA = (
    "key string, rule array<string>, verdict string, support long, confidence double"
)
# FP-growth enumerates itemsets of every size, so its cost doubles with each token in a basket.
# Baskets longer than this are mined with Apriori instead; the resulting rules are identical.
_MAX_SHORT_BASKET_SIZE = 10


@dataclass(frozen=True)
class RuleMiningConfig:
    """Thresholds for association rule mining.

    Attributes:
        min_support: Minimum fraction of all examples that have a rule's tokens and its verdict.
        min_examples: Minimum support as an absolute count, which matters for small datasets.
        min_confidence: Minimum fraction of the examples matching a rule that have its verdict.
        rule_tokens: Maximum number of tokens in a rule.
    """

    min_support: float = 0.002
    min_examples: int = 10
    min_confidence: float = 0.9
    rule_tokens: int = 3


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host (first ``://`` to ``/``, ``?`` or ``#``); empty if absent."""
    return translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def url_path(url: Column | str) -> Column:
    """Extract the path, up to ``?`` or ``#``; empty if the URL is null or has no ``://``."""
    return _extract_url_part(url, 2)


def url_tokens(url: Column | str) -> Column:
    """Return a URL's distinct tokens, each prefixed with its component, as in ``host:example``."""

    def tokenize_part(part_name: str, group: int) -> Column:
        words = regexp_extract_all(
            lower(_extract_url_part(url, group)), lit(r"[\p{L}\p{N}]+"), 0
        )
        return transform(words, lambda word: concat(lit(f"{part_name}:"), word))

    return array_distinct(
        concat(
            tokenize_part("host", 1),
            tokenize_part("path", 2),
            tokenize_part("query", 3),
        )
    )


def build_listed_rules(
    spark: SparkSession, rules: Iterable[tuple[str, str]]
) -> DataFrame:
    """Build a ``host``, ``path``, ``verdict`` DataFrame from pairs like ``("block", "net/ads/")``."""
    rows = []
    for verdict, rule in rules:
        if verdict not in (ALLOW, BLOCK):
            raise ValueError(f"the verdict of {rule!r} must be {ALLOW!r} or {BLOCK!r}")
        host, slash, path = rule.partition("/")
        rows.append({"host": host, "path": slash + path, "verdict": verdict})
    schema = pa.schema(dict.fromkeys(("host", "path", "verdict"), pa.string()))
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))


def apply_listed_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Find the longest listed rule that matches each page, preferring block rules on ties.

    A rule matches its host and all subdomains when the page's path starts with the rule's path.

    Returns:
        One row per input row, including duplicates: ``page_id``, ``url``, ``host``, ``path``, and
        the ``rule`` and its ``listed_verdict``, which are null if no rule matches.
    """
    url_columns = url_host("url").alias("host"), url_path("url").alias("path")
    pages_df = add_row_ids(pages.select("page_id", "url", *url_columns))
    rules_df = materialize(
        rules.selectExpr("host AS domain", "path AS prefix", "verdict").dropna()
    )
    max_depth = rules_df.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1
    host_suffixes = array(
        *(substring_index("host", ".", -n) for n in range(1, max_depth + 1))
    )
    matches_df = (
        pages_df.select(
            "row", "path", explode(array_distinct(host_suffixes)).alias("domain")
        )
        .join(rules_df, "domain")
        .filter(startswith("path", "prefix"))
    )
    rule = concat("domain", "prefix")
    best_match = F.max(struct(length(rule), "verdict", rule.alias("rule"))).alias(
        "best"
    )
    return lookup(
        pages_df, matches_df.groupBy("row").agg(best_match), "row", "left"
    ).select(
        "page_id",
        "url",
        "host",
        "path",
        "best.rule",
        col("best.verdict").alias("listed_verdict"),
    )


def mine_url_rules(
    examples: DataFrame, config: RuleMiningConfig = RuleMiningConfig()
) -> DataFrame:
    """Mine association rules from all distinct, non-null pairs of ``url`` and ``verdict``.

    A rule is pruned if a proper subset of its tokens predicts the same verdict with equal or
    higher confidence.

    Returns:
        Each rule's rarest token as ``key``, its sorted tokens as ``rule``, and its ``verdict``,
        ``support`` and ``confidence``.
    """
    labelled_df = (
        examples.select("url", col("verdict").alias("label")).dropna().distinct()
    )
    tokenized_df = add_row_ids(
        labelled_df.select("label", url_tokens("url").alias("tokens"))
    )
    total_count, blocked_count = tokenized_df.agg(
        count("*"), count_if(col("label") == BLOCK)
    ).first()
    min_count = max(config.min_examples, math.ceil(config.min_support * total_count), 1)
    if total_count < min_count:
        return examples.sparkSession.createDataFrame([], _MINED_RULE_SCHEMA)

    occurrences_df = tokenized_df.select(
        "row", "label", explode("tokens").alias("token")
    )
    frequent_df = _find_frequent_tokens(occurrences_df, min_count)
    canonical_tokens = sort_array(collect_set("leader")).alias("tokens")
    transactions_df = (
        occurrences_df.join(frequent_df, "token")
        .groupBy("row", "label")
        .agg(canonical_tokens)
    )
    baskets_df = materialize(
        transactions_df.groupBy("label", "tokens").agg(count("*").alias("examples"))
    )
    candidates_df = _add_join_key(
        _generate_candidate_rules(
            transactions_df, baskets_df, min_count, config.rule_tokens
        ),
        frequent_df,
    )

    support = F.sum(when(col("label") == col("verdict"), col("examples")))
    confidence = (support / F.sum("examples")).alias("confidence")
    scored_df = (
        _join_matching_rules(baskets_df, candidates_df)
        # Grouping by the key too would reuse the join's partitioning and prevent splitting skewed keys.
        .groupBy("rule", "verdict")
        .agg(any_value("key").alias("key"), support.alias("support"), confidence)
        .filter(
            (col("support") >= min_count) & (col("confidence") >= config.min_confidence)
        )
    )
    pruned_df = _prune_redundant_rules(materialize(scored_df)).drop("key")
    return materialize(
        _add_join_key(
            _expand_equivalent_tokens(pruned_df, frequent_df, config.rule_tokens),
            frequent_df,
        )
    )


def apply_mined_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Apply the mined rules to the output of ``apply_listed_rules``.

    Returns:
        Those columns, the highest-confidence matching ``mined_rule`` and its ``confidence``, and
        the ``verdict``, taken from the listed rule, then the mined rule, then the default. Ties
        are broken by higher support, then in favour of block rules. A null URL has no tokens.
    """
    pages_df = add_row_ids(
        pages.select("page_id", "url", "host", "path", "rule", "listed_verdict")
    )
    matches_df = _join_matching_rules(
        pages_df.select("row", url_tokens("url").alias("tokens")), rules
    )
    best_match = F.max(struct("confidence", "support", "verdict", "rule")).alias("best")
    return lookup(
        pages_df, matches_df.groupBy("row").agg(best_match), "row", "left"
    ).select(
        *pages_df.drop("row").columns,
        col("best.rule").alias("mined_rule"),
        "best.confidence",
        coalesce("listed_verdict", "best.verdict", lit(default)).alias("verdict"),
    )


def _extract_url_part(url: Column | str, group: int) -> Column:
    return coalesce(regexp_extract(url, _URL_PARTS_PATTERN, group), lit(""))


def _find_frequent_tokens(occurrences_df: DataFrame, min_count: int) -> DataFrame:
    """Return each frequent ``token``, its count as ``uses``, and its canonical token as ``leader``.

    The canonical token is the smallest one that occurs in exactly the same rows. Such tokens are
    interchangeable, and a second one adds nothing to a rule, so only canonical tokens are mined.
    Row sets are compared by their size and a 128-bit digest.
    """
    digest = array(*(bit_xor(xxhash64(lit(seed), "row")) for seed in range(2)))
    counts_df = occurrences_df.groupBy("token").agg(
        count("*").alias("uses"), digest.alias("rows")
    )
    canonical_token = (
        F.min("token").over(Window.partitionBy("uses", "rows")).alias("leader")
    )
    return materialize(
        counts_df.filter(col("uses") >= min_count).select(
            "token", "uses", canonical_token
        )
    )


def _generate_candidate_rules(
    transactions_df: DataFrame, baskets_df: DataFrame, min_count: int, max_tokens: int
) -> DataFrame:
    """Return a superset of the ``rule`` and ``verdict`` pairs with at least ``min_count`` support.

    Such a rule has either more than ``long_allowance`` examples in the long baskets, or at least
    ``min_count - long_allowance`` in the short ones, so either Apriori or FP-growth finds it.
    """
    has_verdict = col("label").isin(ALLOW, BLOCK)
    is_short = size("tokens") <= _MAX_SHORT_BASKET_SIZE
    totals = dict(
        baskets_df.filter(has_verdict).groupBy(is_short).sum("examples").collect()
    )
    short_count = totals.get(True, 0)
    long_count = totals.get(False, 0)
    long_allowance = min(long_count, min_count // 2)
    candidate_dfs = [
        baskets_df.selectExpr("tokens AS rule", "label AS verdict").limit(0)
    ]
    if short_count >= min_count - long_allowance:
        min_support = (min_count - long_allowance - 0.5) / short_count
        candidate_dfs.append(
            _mine_with_fp_growth(
                transactions_df.filter(has_verdict & is_short), min_support, max_tokens
            )
        )
    if long_count > long_allowance:
        candidate_dfs.extend(
            _mine_with_apriori(
                baskets_df.filter(has_verdict & ~is_short),
                long_allowance + 1,
                max_tokens,
            )
        )
    return reduce(DataFrame.unionByName, candidate_dfs).distinct()


def _mine_with_fp_growth(
    transactions_df: DataFrame, min_support: float, max_tokens: int
) -> DataFrame:
    """Use FP-growth to find rules that occur with their verdict in at least ``min_support`` of rows."""
    items_df = materialize(
        transactions_df.select(array_append("tokens", col("label")).alias("items"))
    )
    num_partitions = transactions_df.sparkSession.sparkContext.defaultParallelism
    verdicts = lit([ALLOW, BLOCK])
    itemsets_df = (
        FPGrowth(minSupport=min_support, numPartitions=num_partitions)
        .fit(items_df)
        .freqItemsets
    )
    rules = itemsets_df.select(
        sort_array(array_except("items", verdicts)).alias("rule"),
        explode(array_intersect("items", verdicts)).alias("verdict"),
    )
    return rules.filter(size("rule").between(1, max_tokens))


def _mine_with_apriori(
    baskets_df: DataFrame, min_count: int, max_tokens: int
) -> Iterator[DataFrame]:
    """Yield the rules of each size with at least ``min_count`` support, extending only those."""
    itemsets_df = baskets_df.selectExpr(
        "label AS verdict",
        "examples",
        "tokens",
        "CAST(array() AS array<string>) AS rule",
    )
    for _ in range(max_tokens):
        extended_df = itemsets_df.select(
            "*", posexplode("tokens").alias("at", "token")
        ).select(
            "verdict",
            "examples",
            F.slice("tokens", col("at") + 2, size("tokens")).alias("tokens"),
            array_append("rule", col("token")).alias("rule"),
        )
        counts_df = extended_df.groupBy("rule", "verdict").agg(
            F.sum("examples").alias("support")
        )
        supported_df = materialize(
            counts_df.filter(col("support") >= min_count).drop("support")
        )
        yield supported_df
        itemsets_df = extended_df.join(supported_df, ["rule", "verdict"], "semi")


def _expand_equivalent_tokens(
    rules: DataFrame, frequent_df: DataFrame, max_tokens: int
) -> DataFrame:
    """Expand each rule into every combination of tokens equivalent to its canonical tokens."""
    expanded_df = rules.withColumn("chosen", array().cast("array<string>"))
    for position in range(max_tokens):
        expanded_df = (
            expanded_df.withColumn("leader", get("rule", position))
            .join(frequent_df.select("leader", "token"), "leader", "left")
            .select(
                *rules.columns, array_append("chosen", col("token")).alias("chosen")
            )
        )
    return expanded_df.withColumn("rule", sort_array(array_compact("chosen"))).drop(
        "chosen"
    )


def _add_join_key(rules: DataFrame, frequent_df: DataFrame) -> DataFrame:
    """Prepend a ``key`` column containing each rule's rarest token."""
    exploded_df = rules.withColumn("token", explode("rule")).join(frequent_df, "token")
    rarest_token = F.min(struct("uses", "token"))["token"].alias("key")
    return (
        exploded_df.groupBy(*rules.columns)
        .agg(rarest_token)
        .select("key", *rules.columns)
    )


def _join_matching_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to the rules that are a subset of its ``tokens``."""
    postings_df = df.withColumn("key", explode_outer("tokens"))
    return lookup(postings_df, rules, "key").filter(
        size(array_except("rule", "tokens")) == 0
    )


def _prune_redundant_rules(rules: DataFrame) -> DataFrame:
    specific_df = rules.selectExpr(
        "rule AS tokens", "verdict AS own_verdict", "confidence AS own"
    )
    redundant_df = _join_matching_rules(specific_df, rules).filter(
        "size(rule) < size(tokens) AND verdict = own_verdict AND confidence >= own"
    )
    redundant_keys_df = redundant_df.selectExpr("tokens AS rule", "verdict")
    return materialize(
        rules.join(redundant_keys_df, ["rule", "verdict"], "anti").select(
            *rules.columns
        )
    )
