"""Entity resolution for counterparties with a mistyped, missing or other-branch tax id."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, length, lit, struct

from crossfoot.functions.identifiers import alphanumeric_key, firm_code, is_valid_tax_id
from crossfoot.functions.sides import signed_by_side
from crossfoot.operators.cleaning import aggregate_exact_duplicates
from crossfoot.operators.components import connected_components
from crossfoot.operators.groups import annotate
from crossfoot.operators.similarity import join_within_one_edit, find_similar_keys
from crossfoot.rules import TAX_ID_LENGTH
from crossfoot.sources.scratch import checkpoint, materialize


def suggest_tax_ids(register: DataFrame, portal: DataFrame) -> DataFrame:
    """Suggest a valid portal tax id within edit distance 1 for each unmatched register tax id.

    Candidates are ranked by lowest edit distance, then by highest portal line count.
    """
    portal_ids = materialize(
        portal.filter(is_valid_tax_id(col("ctinno")))
        .groupBy(col("ctinno").alias("known_id"))
        .agg(count("*").alias("portal_lines"))
    )
    unmatched_ids = materialize(
        register.filter(col("ctinno").isNotNull())
        .groupBy("ctinno")
        .agg(count("*").alias("register_lines"))
        .join(portal_ids, col("ctinno") == col("known_id"), "left_anti")
        .withColumn("cleaned_id", alphanumeric_key(col("ctinno")))
    )
    correctable_ids = unmatched_ids.filter(
        F.abs(length("cleaned_id") - TAX_ID_LENGTH) <= 1
    )
    best_candidate = F.min(struct("edits", -col("portal_lines"), "known_id"))
    suggestions = (
        join_within_one_edit(correctable_ids, portal_ids, "cleaned_id", "known_id")
        .groupBy("ctinno")
        .agg(count("*").alias("candidates"), best_candidate.alias("best"))
    )
    return unmatched_ids.join(suggestions, "ctinno", "left").select(
        "ctinno",
        "register_lines",
        coalesce("candidates", lit(0)).alias("candidates"),
        col("best.known_id").alias("suggested_ctinno"),
        "best.edits",
    )


def match_by_name(
    register: DataFrame, portal: DataFrame, threshold: Fraction = Fraction(7, 10)
) -> DataFrame:
    """Fuzzy-match the names on register lines without a valid tax id to portal counterparties."""
    has_valid_id = is_valid_tax_id(col("ctinno"))
    register_names = _distinct_name_keys(register.filter(~has_valid_id))
    portal_names = materialize(
        _distinct_name_keys(portal.filter(has_valid_id), "ctinno")
    )
    return (
        find_similar_keys(register_names, portal_names, threshold)
        .join(portal_names, col("right_key") == col("key"))
        .selectExpr(
            "left_key AS register_name", "key AS portal_name", "ctinno", "similarity"
        )
    )


def group_by_firm(cleaned: DataFrame) -> DataFrame:
    """Group valid tax ids linked by firm code or name, and sum each group's tax difference.

    ``cleaned`` must include the ``customer_name`` column.
    """
    valid_lines = cleaned.filter("valid_id")
    firm_node = firm_code(col("ctinno")).alias("node")
    names = materialize(
        _distinct_name_keys(valid_lines, "ctinno").select(firm_node, "key").distinct()
    )
    # Branches already share a node, so only the few names shared by several firm codes add edges.
    shared_names = names.groupBy("key").count().filter(col("count") > 1)
    edges = names.join(materialize(shared_names), "key", "left_semi")
    components = connected_components(
        edges.selectExpr("'' AS region", "node", "key AS link")
    )
    members = (
        aggregate_exact_duplicates(valid_lines)
        .groupBy("ctinno")
        .agg(F.sum(signed_by_side("first_tax")).alias("own_gap"))
        .select("*", firm_node)
        .join(components, "node", "left")
        .withColumn("component", coalesce("component", "node"))
    )
    return annotate(
        checkpoint(members),
        ["component"],
        group_ctinno="min(ctinno)",
        group_size="count(1)",
        group_gap="sum(own_gap)",
    ).select("ctinno", "group_ctinno", "group_size", "own_gap", "group_gap")


def _distinct_name_keys(ledger: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the distinct non-empty normalized name keys.

    Without the checkpoint, Spark would compute the key for every line before deduplicating.
    """
    names = checkpoint(ledger.select("customer_name", *extra_columns).distinct())
    keys = names.select(
        alphanumeric_key(col("customer_name")).alias("key"), *extra_columns
    )
    return keys.filter(col("key") != "").distinct()
