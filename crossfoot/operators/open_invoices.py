"""Invoices left unmatched by reconciliation, and candidate matches for resolving them."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat_ws,
    count,
    datediff,
    explode,
    lit,
    struct,
    to_json,
    unix_date,
    when,
)

from crossfoot import labels
from crossfoot.functions.sides import (
    has_verdict,
    is_portal_line,
    is_register_line,
    signed_by_side,
)
from crossfoot.operators.components import connected_components
from crossfoot.operators.groups import RowNumberSpec, annotate
from crossfoot.operators.joins import fan_out_join
from crossfoot.operators.similarity import join_within_one_edit, range_join
from crossfoot.rules import DATE_WINDOW_DAYS, TOLERANCE
from crossfoot.sources.scratch import checkpoint

# Buyer and supplier tax ids. Open invoices are only matched when both are the same.
PARTY_KEY = ("gstin", "ctinno")

PAIR_KEY = ("register_invoice_id", "portal_invoice_id")


def open_invoices(verdicts: DataFrame) -> DataFrame:
    """Aggregate one-sided lines into invoices, using the minimum row id as ``invoice_id``."""
    return (
        verdicts.filter(has_verdict(*labels.ONE_SIDED))
        .groupBy("Datasource", *PARTY_KEY, "invoiceno", "invoiceno_New1", "FY")
        .agg(
            F.min("row_id").alias("invoice_id"),
            F.min("invoice_date").alias("invoice_date"),
            count("*").alias("lines"),
            F.sum("totaltax").alias("open_tax"),
        )
    )


def age_invoices(invoices: DataFrame, as_of: date | None) -> DataFrame:
    """Return the worklist of open invoices with their age in days as of the given date."""
    return invoices.select(
        "Datasource",
        "invoice_id",
        *PARTY_KEY,
        "invoiceno",
        "FY",
        "invoice_date",
        "lines",
        "open_tax",
        datediff(lit(as_of), "invoice_date").alias("age_days"),
    )


def pair_by_number(invoices: DataFrame) -> DataFrame:
    """Pair open invoices by parties, year and normalized number within edit distance 1."""
    join_key = [*PARTY_KEY, "FY"]
    with_number = invoices.filter(col("invoiceno_New1") != "")
    side_columns = ("invoice_id", "invoiceno", "invoiceno_New1", "open_tax")
    register, portal = (
        with_number.filter(side_filter).selectExpr(
            *join_key, *(f"{name} AS {prefix}_{name}" for name in side_columns)
        )
        for side_filter, prefix in (
            (is_register_line(), "register"),
            (is_portal_line(), "portal"),
        )
    )
    return join_within_one_edit(
        register,
        portal,
        "register_invoiceno_New1",
        "portal_invoiceno_New1",
        on=join_key,
    ).select(
        *PAIR_KEY,
        *PARTY_KEY,
        "register_invoiceno",
        "portal_invoiceno",
        (col("register_open_tax") - col("portal_open_tax")).alias("tax_gap"),
    )


def pair_by_amount(
    invoices: DataFrame, tolerance: int = TOLERANCE, window_days: int = DATE_WINDOW_DAYS
) -> DataFrame:
    """Pair open invoices of the same parties that are within the tax tolerance and date window.

    The range join runs on distinct amounts and dates, so recurring bills do not inflate its cost.
    """
    with_date = invoices.filter(col("invoice_date").isNotNull())
    register, portal = (
        with_date.filter(side_filter).select(
            *PARTY_KEY,
            col("open_tax").alias(f"{prefix}_tax"),
            unix_date("invoice_date").alias(f"{prefix}_day"),
            col("invoice_id").alias(id_column),
        )
        for side_filter, prefix, id_column in zip(
            (is_register_line(), is_portal_line()), ("left", "right"), PAIR_KEY
        )
    )
    register_keys = register.drop(*PAIR_KEY).distinct()
    portal_keys = portal.drop(*PAIR_KEY).distinct()
    key_pairs = range_join(
        register_keys, portal_keys, PARTY_KEY, tax=tolerance, day=window_days
    )
    register_candidates = checkpoint(key_pairs.join(register, register_keys.columns))
    return fan_out_join(register_candidates, portal, portal_keys.columns).selectExpr(
        *PAIR_KEY,
        *PARTY_KEY,
        "left_tax - right_tax AS tax_gap",
        "left_day - right_day AS day_gap",
    )


def rank_by_closeness(pairs: DataFrame) -> DataFrame:
    """Rank the ``pair_by_amount`` pairs of each register invoice, closest first, as ``place``."""
    rank_spec = RowNumberSpec(
        "place", ["abs(tax_gap)", "abs(day_gap)", "portal_invoice_id"]
    )
    ranked = annotate(checkpoint(pairs), ["register_invoice_id"], rank_spec)
    return ranked.withColumn("place", col("place").cast("int"))


def cluster_deviations(verdicts: DataFrame) -> DataFrame:
    """Cluster unreconciled lines transitively linked by invoice number, taxable value or tax.

    Each line is annotated with its cluster's first line, line count and tax difference (register
    minus portal).
    """

    def build_link_key(*columns: str) -> Column:
        return to_json(struct(*PARTY_KEY, *columns))

    link_keys = array(
        build_link_key("invoiceno"),
        when(col("invoiceno_New1") != "", build_link_key("FY", "invoiceno_New1")),
        build_link_key("FY", "taxablevalue"),
        build_link_key("FY", "totaltax"),
    )
    lines = checkpoint(
        verdicts.filter(has_verdict(*labels.UNRECONCILED)).select(
            "Datasource",
            "row_id",
            signed_by_side("totaltax").alias("signed_tax"),
            build_link_key().alias("region"),
            concat_ws(" ", "Datasource", "row_id").alias("node"),
            array_compact(link_keys).alias("links"),
        )
    )
    edges = lines.select("region", "node", explode("links").alias("link"))
    components = connected_components(edges)
    return annotate(
        checkpoint(lines.drop("region", "links").join(components, "node")),
        ["component"],
        first_line="min(struct(Datasource, row_id))",
        cluster_lines="count(1)",
        cluster_gap="sum(signed_tax)",
    ).selectExpr(
        "Datasource",
        "row_id",
        "first_line.Datasource AS cluster_source",
        "first_line.row_id AS cluster_row_id",
        "cluster_lines",
        "cluster_gap",
    )
