"""Detect invoices whose amount, tax rate or timing is anomalous for their counterparty."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    broadcast,
    coalesce,
    col,
    datediff,
    expr,
    greatest,
    lit,
    log1p,
    struct,
    try_divide,
    var_pop,
)

from crossfoot.functions.sides import is_matched
from crossfoot.operators.groups import (
    Groups,
    RowNumberSpec,
    number_rows,
    apply_within_groups,
)
from crossfoot.rules import MISSING_PLACEHOLDER
from crossfoot.sources.scratch import checkpoint

_INVOICE_KEY = ["Datasource", "gstin", "ctinno", "invoiceno", "FY"]

# Both measures are compared on a log scale. An amount of 0 is a null that was filled in cleaning.
_MEASURES = {
    "amount": "ln(nullif(abs(taxablevalue), 0))",
    "timing": "sign(days_to_arrive) * log1p(abs(days_to_arrive))",
}
# Prior weight, in invoices, that shrinks counterparty statistics toward the ledger-wide ones.
_PRIOR_INVOICES = 5
# Variance floor, so a small change does not get a huge score when a counterparty never varies.
_MIN_VARIANCE = 0.01
# Amounts and delays are heavy-tailed, so use a t-distribution with few degrees of freedom.
_DEGREES_OF_FREEDOM = 5


def score_unusual_invoices(verdicts_df: DataFrame) -> DataFrame:
    """Return every invoice with an anomaly ``score``, a ``reason`` and its rank in ``place``.

    Each invoice is compared with the counterparty's other invoices in the same ledger
    (leave-one-out), so an outlier cannot skew its own baseline. The score is the sum of three
    negative log-likelihoods: for the amount, the arrival delay in days and the highest tax rate.
    ``verdicts_df`` must include ``loaded_at``.
    """
    invoices_df = checkpoint(_aggregate_invoices(verdicts_df))
    moment_exprs = {}
    for name in _MEASURES:
        moment_exprs |= {
            f"{name}_count": f"count({name})",
            f"{name}_sum": f"sum({name})",
            f"{name}_squares": f"sum({name} * {name})",
        }

    def add_rate_count(df: DataFrame, rate_groups: Groups) -> DataFrame:
        return rate_groups.annotate(df, at_rate="count(1)")

    def add_counterparty_stats(df: DataFrame, counterparty_groups: Groups) -> DataFrame:
        counted_df = counterparty_groups.subdivide(df, ["top_rate"], add_rate_count)
        return counterparty_groups.annotate(
            counted_df, at_usual_rate="max(at_rate)", **moment_exprs
        )

    ledger_stats_df = invoices_df.groupBy("Datasource").agg(
        *(avg(name).alias(f"{name}_mean") for name in _MEASURES),
        *(var_pop(name).alias(f"{name}_variance") for name in _MEASURES),
    )
    component_scores = {name: _anomaly_score(name) for name in _MEASURES}
    component_scores["rate"] = expr(
        "IF(top_rate IS NULL, 0, ln(at_usual_rate / at_rate))"
    )
    top_component = greatest(
        *(
            struct(score.alias("size"), lit(name).alias("name"))
            for name, score in component_scores.items()
        )
    )
    scored_df = (
        apply_within_groups(
            invoices_df, ["ctinno", "Datasource"], add_counterparty_stats
        )
        .join(broadcast(ledger_stats_df), "Datasource")
        .select(
            *invoices_df.drop(*_MEASURES).columns,
            *(
                F.round(score, 6).alias(f"{name}_surprise")
                for name, score in component_scores.items()
            ),
            F.round(sum(component_scores.values()), 6).alias("score"),
            top_component["name"].alias("reason"),
        )
    )
    return number_rows(
        checkpoint(scored_df), RowNumberSpec("place", ["-score", *_INVOICE_KEY])
    )


def _aggregate_invoices(verdicts_df: DataFrame) -> DataFrame:
    tax_rate = F.round(try_divide(col("raw_tax").cast("double") * 100, "taxablevalue"))
    return (
        verdicts_df.filter(
            col("valid_id")
            & ~col("is_duplicate")
            & (col("invoiceno") != MISSING_PLACEHOLDER)
        )
        .groupBy(*_INVOICE_KEY)
        .agg(
            F.sum("taxablevalue").alias("taxablevalue"),
            F.sum("totaltax").alias("totaltax"),
            F.max(tax_rate).alias("top_rate"),
            datediff(F.min("loaded_at"), F.min("invoice_date")).alias("days_to_arrive"),
            bool_or(is_matched()).alias("matched"),
        )
        .withColumns({name: expr(sql) for name, sql in _MEASURES.items()})
    )


def _anomaly_score(measure: str) -> Column:
    """Return the value's negative log-likelihood relative to that of the leave-one-out mean."""
    value = col(measure)
    peer_count = col(f"{measure}_count") - 1
    peer_sum = col(f"{measure}_sum") - value
    peer_sum_squares = col(f"{measure}_squares") - value**2
    total_weight = peer_count + _PRIOR_INVOICES
    mean = (peer_sum + _PRIOR_INVOICES * col(f"{measure}_mean")) / total_weight
    squared_deviations = peer_sum_squares - 2 * mean * peer_sum + peer_count * mean**2
    variance = (
        squared_deviations + _PRIOR_INVOICES * col(f"{measure}_variance")
    ) / total_weight
    z_squared = (value - mean) ** 2 / greatest(variance, lit(_MIN_VARIANCE))
    return coalesce(
        (_DEGREES_OF_FREEDOM + 1) / 2 * log1p(z_squared / _DEGREES_OF_FREEDOM), lit(0.0)
    )
