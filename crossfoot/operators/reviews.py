"""Apply accountants' review decisions on line pairs to the reconciliation results."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, concat_ws, explode, max_by, struct, when

from crossfoot import labels
from crossfoot.functions.amounts import within_tolerance
from crossfoot.functions.sides import (
    has_verdict,
    is_portal_line,
    is_register_line,
    signed_by_side,
)
from crossfoot.operators.components import connected_components
from crossfoot.operators.diagnostics import explain_matches
from crossfoot.operators.groups import annotate
from crossfoot.sources.scratch import materialize

_LINE_KEY = ["Datasource", "row_id"]
_PAIR_KEY = ["register_row_id", "portal_row_id"]
_INVOICE_KEY = ["Datasource", "gstin", "ctinno", "invoiceno", "FY"]


def apply_reviews(lines: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return each line's verdict, reconciled per company, with its review ``outcome``.

    The latest non-null decision for each pair is used. Open invoices linked directly or
    transitively by positive decisions form a set, which is ``cleared`` if it balances and
    ``tax_differs`` otherwise. A match is ``confirmed`` or ``disputed`` according to the decision
    on the line and its partner.
    """
    row_id = col("row_id")
    partner_id = col("partner_row_id")
    verdicts = materialize(
        explain_matches(lines, scope=["gstin"]).select(
            *_INVOICE_KEY,
            *("row_id", "Final_Remarks", "totaltax"),
            when(is_register_line(), row_id).otherwise(partner_id).alias(_PAIR_KEY[0]),
            when(is_portal_line(), row_id).otherwise(partner_id).alias(_PAIR_KEY[1]),
        )
    )
    latest = max_by("same_invoice", struct("reviewed_at", "review_id")).alias(
        "same_invoice"
    )
    decisions = materialize(
        reviews.dropna(subset="same_invoice").groupBy(*_PAIR_KEY).agg(latest)
    )
    linked_sets = _find_linked_sets(
        verdicts.filter(has_verdict(*labels.ONE_SIDED)), decisions
    )
    outcome = (
        when(within_tolerance(col("tax_gap")), "cleared")
        .when(col("tax_gap").isNotNull(), "tax_differs")
        .when(col("same_invoice"), "confirmed")
        .when(~col("same_invoice"), "disputed")
        .otherwise("unchanged")
    )
    reviewed = verdicts.join(decisions, _PAIR_KEY, "left").join(
        linked_sets, _LINE_KEY, "left"
    )
    return reviewed.select(
        *_LINE_KEY,
        "gstin",
        "Final_Remarks",
        "totaltax",
        outcome.alias("outcome"),
        "set_id",
        "tax_gap",
    )


def _find_linked_sets(one_sided_lines: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return ``set_id`` and ``tax_gap`` for lines of invoices linked by a positive decision."""
    with_invoice_id = annotate(one_sided_lines, _INVOICE_KEY, invoice_id="min(row_id)")
    node = concat_ws(" ", "Datasource", "invoice_id").alias("node")
    signed_tax = signed_by_side("totaltax").alias("signed_tax")
    lines = materialize(
        with_invoice_id.select(*_LINE_KEY, "gstin", "invoice_id", node, signed_tax)
    )
    register = lines.filter(is_register_line()).selectExpr(
        f"row_id AS {_PAIR_KEY[0]}", "gstin", "node AS own"
    )
    portal = lines.filter(is_portal_line()).selectExpr(
        f"row_id AS {_PAIR_KEY[1]}", "gstin", "node AS link"
    )
    edges = (
        decisions.filter("same_invoice")
        .join(register, _PAIR_KEY[0])
        .join(portal, [_PAIR_KEY[1], "gstin"])
    )
    endpoints = explode(array("own", "link")).alias("node")
    components = connected_components(
        edges.select(col("gstin").alias("region"), endpoints, "link")
    )
    return annotate(
        materialize(lines.join(components, "node")),
        ["component"],
        set_id=f"min(IF(Datasource = '{labels.REGISTER}', invoice_id, NULL))",
        tax_gap="sum(signed_tax)",
    ).select(*_LINE_KEY, "set_id", "tax_gap")
