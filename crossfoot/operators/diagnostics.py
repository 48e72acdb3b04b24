"""Reconciliation diagnostics: per-stage metrics and the evidence behind each line's verdict."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    lag,
    lead,
    least,
    lit,
    posexplode,
    row_number,
    sequence,
    when,
    xxhash64,
)

from crossfoot import labels
from crossfoot.functions.amounts import sum_where
from crossfoot.functions.sides import (
    has_verdict,
    is_matched,
    is_portal_line,
    is_register_line,
)
from crossfoot.operators.cleaning import clean_lines
from crossfoot.operators.groups import Groups, Key, apply_within_groups
from crossfoot.operators.matching import (
    COUNTERPARTY_YEAR,
    EXACT,
    INVOICE_TOTAL,
    NORMALIZED,
    STAGES,
    TAXABLE_VALUE,
    Stage,
    run_stages,
)
from crossfoot.operators.reconcile import classify
from crossfoot.rules import STANDARD, Rules
from crossfoot.sources.scratch import checkpoint

_PARTNER_COLUMNS = {"partner_row_id": "row_id", "partner_remarks": "Final_Remarks"}


def run_stages_through(
    lines: DataFrame, last_stage: Stage, rules: Rules = STANDARD, scope: Key = ()
) -> DataFrame:
    """Clean the unioned lines and add the metrics of all stages through ``last_stage``."""

    def clean_and_match(df: DataFrame, groups: Groups) -> DataFrame:
        cleaned_df = clean_lines(df, rules)
        return run_stages(
            cleaned_df, groups, rules, STAGES[: last_stage.number], evidence=True
        )

    return apply_within_groups(lines, ["ctinno", *scope], clean_and_match)


def compute_stage_metrics(
    lines: DataFrame, stage: Stage, *metrics: str, rules: Rules = STANDARD
) -> DataFrame:
    """Return the requested metrics of one stage for each line, under stage-independent names.

    In addition to the metrics that stages record, three derived ones are available: ``hit``,
    ``difference`` (``own_tax`` minus ``other_tax``) and ``invoice_tax`` (the total of the line's
    invoice, which stage 5 uses).
    """
    derived_metrics = {
        "hit": stage.hit(rules.tolerance),
        "difference": f"{stage['own_tax']} - {stage['other_tax']}",
        "invoice_tax": EXACT["own_tax"],
    }
    select_exprs = (
        f"{derived_metrics.get(name, stage[name])} AS {name}" for name in metrics
    )
    return run_stages_through(lines, stage, rules).selectExpr(
        "Datasource", "row_id", *select_exprs
    )


def flag_counterparts(lines: DataFrame) -> DataFrame:
    """Flag, for each line and stage, whether the other side has a line to pair it with.

    The last flag also requires the other line to be still unmatched and its group to have
    positive tax.
    """
    pair_key = ["ctinno", *INVOICE_TOTAL.key, INVOICE_TOTAL["ordinal"]]
    partner_tax = _partner_value(col(INVOICE_TOTAL["own_tax"]), pair_key)
    return run_stages_through(lines, INVOICE_TOTAL).select(
        "Datasource",
        "row_id",
        col(EXACT["paired"]).alias("Flag"),
        col(NORMALIZED["paired"]).alias("Flag2"),
        col(TAXABLE_VALUE["paired"]).alias("Flag3"),
        col(COUNTERPARTY_YEAR["paired"]).alias("Flag4"),
        coalesce(partner_tax > 0, lit(False)).alias("Flag5"),
    )


def explain_matches(lines: DataFrame, scope: Key = ()) -> DataFrame:
    """Reconcile the unioned lines, keeping all stage metrics, and add match evidence columns.

    The evidence is the deciding ``stage``, the line's ``ordinal`` and ``own_tax`` in that stage,
    and its ``partner_row_id`` and ``partner_remarks``. All are null for unmatched lines.

    Partners are looked up while the lines are still partitioned by counterparty, so only the lines
    of hot counterparties are shuffled again.
    """

    def match_with_evidence(df: DataFrame, groups: Groups) -> DataFrame:
        compared_df = run_stages(clean_lines(df), groups, STANDARD, evidence=True)
        return _with_evidence(classify(compared_df, STANDARD), groups)

    return apply_within_groups(lines, ["ctinno", *scope], match_with_evidence)


def get_match_evidence(lines: DataFrame) -> DataFrame:
    """Return each matched line with its deciding stage and its partner line in that stage."""
    matched_df = explain_matches(lines).filter(is_matched())
    return matched_df.select(
        "Datasource",
        "row_id",
        "Final_Remarks",
        "stage",
        "ordinal",
        "own_tax",
        *_PARTNER_COLUMNS,
    )


def measure_key_overlap(lines: DataFrame) -> DataFrame:
    """Per stage, count the match keys on both sides or only one, and report the largest group."""
    keys = [
        array(*(col(name).cast("string") for name in stage.key)) for stage in STAGES
    ]
    key_counts_df = (
        run_stages_through(lines, EXACT)
        .select("Datasource", "ctinno", posexplode(array(*keys)).alias("index", "key"))
        .groupBy("index", "ctinno", "key")
        .agg(
            count_if(is_register_line()).alias("booked"),
            count_if(is_portal_line()).alias("filed"),
        )
    )
    all_stages_df = lines.sparkSession.range(len(STAGES), numPartitions=1).toDF("index")
    booked, filed = col("booked"), col("filed")
    is_shared = (booked > 0) & (filed > 0)
    return (
        key_counts_df.unionByName(all_stages_df, allowMissingColumns=True)
        .groupBy((col("index") + 1).cast("int").alias("stage"))
        .agg(
            count_if(is_shared).alias("shared_keys"),
            count_if(filed == 0).alias("register_only_keys"),
            count_if(booked == 0).alias("portal_only_keys"),
            count_if(is_shared & (booked != filed)).alias("uneven_keys"),
            F.max(greatest(booked, filed, lit(0))).alias("largest_group"),
        )
    )


def build_tier_funnel(verdicts: DataFrame) -> DataFrame:
    """Per side and matching tier, total the lines and tax settled by it and remaining after it."""
    eligible_df = verdicts.filter(has_verdict(*labels.MATCHED, *labels.UNRECONCILED))
    by_verdict_df = eligible_df.groupBy("Datasource", "Final_Remarks").agg(
        count("*").alias("lines"), F.sum("totaltax").alias("tax")
    )
    sides_df = verdicts.sparkSession.range(1, numPartitions=1).select(
        explode(lit([labels.REGISTER, labels.PORTAL])).alias("Datasource")
    )
    tiers = sequence(lit(1), lit(len(labels.MATCHED)))
    match_tier = array_position(lit(list(labels.MATCHED)), col("Final_Remarks"))
    is_settled = match_tier == col("tier")
    is_remaining = ~match_tier.between(1, col("tier"))
    cumulative_settled = F.sum("lines") - sum_where(is_remaining, "lines")
    return (
        by_verdict_df.unionByName(sides_df, allowMissingColumns=True)
        .withColumn("tier", explode(tiers))
        .groupBy("Datasource", "tier")
        .agg(
            sum_where(is_settled, "lines").alias("lines_settled"),
            sum_where(is_settled, "tax").alias("tax_settled"),
            sum_where(is_remaining, "lines").alias("lines_left"),
            sum_where(is_remaining, "tax").alias("tax_left"),
            (cumulative_settled / F.sum("lines")).alias("settled_share"),
        )
    )


def stratified_sample(
    verdicts: DataFrame, per_stratum: int = 5, seed: int = 0
) -> DataFrame:
    """Sample up to ``per_stratum`` lines per company and verdict, each with a sampling ``weight``.

    Lines are ranked by a hash of their key, so the sample does not depend on storage order. Spark
    applies the per-stratum limit before the shuffle.
    """
    stratum_key = ["gstin", "Final_Remarks"]
    output_columns = [
        "Datasource",
        "row_id",
        *stratum_key,
        "ctinno",
        "invoiceno",
        "totaltax",
    ]
    lines = checkpoint(verdicts.select(*output_columns))
    row_hash = xxhash64(lit(seed), "Datasource", "row_id")
    sample_rank = row_number().over(
        Window.partitionBy(*stratum_key).orderBy(row_hash, "Datasource", "row_id")
    )
    stratum_sizes_df = lines.groupBy(*stratum_key).agg(
        count("*").alias("stratum_lines")
    )
    weight = col("stratum_lines") / least("stratum_lines", lit(per_stratum))
    return (
        lines.withColumn("draw", sample_rank)
        .filter(col("draw") <= per_stratum)
        .join(stratum_sizes_df, stratum_key)
        .select(*output_columns, "stratum_lines", weight.alias("weight"))
    )


def _with_evidence(verdicts: DataFrame, groups: Groups) -> DataFrame:
    """Add the match evidence columns, looking up partners for all stages in a single sort.

    Each line is exploded into one row per relevant stage. Only the row for its deciding stage (or
    the first stage, if it is unmatched) is returned. The other rows exist only so that its
    partners in other stages can look it up.
    """
    deciding_stage = col("_deciding")
    row_stage = col("_entered")
    output_stage = coalesce(deciding_stage, lit(EXACT.number))

    def select_by_stage(get_column: Callable[[Stage], Column]) -> Column:
        return coalesce(
            *(when(row_stage == stage.number, get_column(stage)) for stage in STAGES)
        )

    def mask_key_column(name: str) -> Column:
        stage_numbers = [stage.number for stage in STAGES if name in stage.key]
        return when(row_stage.isin(stage_numbers), col(name))

    deciding_cases = (
        when(has_verdict(stage.verdict), stage.number) for stage in STAGES
    )
    relevant_stages = (
        when((output_stage == stage.number) | _may_match_partner(stage), stage.number)
        for stage in STAGES
    )
    key_columns = {
        f"_{name}": mask_key_column(name) for stage in STAGES for name in stage.key
    }
    key_columns["_ordinal"] = select_by_stage(lambda stage: col(stage["ordinal"]))
    exploded_df = (
        verdicts.withColumn("_deciding", coalesce(*deciding_cases))
        .withColumn("_entered", explode(array(*relevant_stages)))
        .filter(row_stage.isNotNull())
        .withColumns(
            key_columns
            | {"_own_tax": select_by_stage(lambda stage: col(stage["own_tax"]))}
        )
    )
    exploded_df, pairs = groups.gather(exploded_df, ["_entered", *key_columns])
    evidence = {
        "ordinal": col("_ordinal"),
        "own_tax": col("_own_tax"),
        **{
            name: _partner_value(col(source), pairs.key)
            for name, source in _PARTNER_COLUMNS.items()
        },
        "stage": select_by_stage(lambda stage: lit(stage.name)),
    }
    matched_evidence = {
        name: when(deciding_stage.isNotNull(), value)
        for name, value in evidence.items()
    }
    explained_df = exploded_df.withColumns(matched_evidence).filter(
        row_stage == output_stage
    )
    return explained_df.drop("_deciding", "_entered", "_own_tax", *key_columns)


def _may_match_partner(stage: Stage) -> Column:
    """Return a predicate that is true if the stage matched this line's partner.

    False positives are possible. Paired lines compare the same two totals, so both hit unless one
    is a duplicate or ineligible. An ineligible line still gets ``other_tax`` if its partner is
    eligible.
    """
    if stage.after:
        return col(stage["other_tax"]).isNotNull()
    return expr(f"{stage.hit(STANDARD.tolerance)} OR is_duplicate")


def _partner_value(value: Column, pair_key: Key) -> Column:
    """Return ``value`` from the other side's line with the same key (at most two lines per key)."""
    pair_window = Window.partitionBy(*pair_key).orderBy("is_portal")
    return coalesce(lead(value).over(pair_window), lag(value).over(pair_window))
