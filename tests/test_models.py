"""Test that each model beats a simple baseline on held-out data without data leakage."""

import itertools
import math
import random
from datetime import datetime, timedelta
from pathlib import Path
from statistics import fmean

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, struct

from crossfoot import labels
from crossfoot.models.number_rules import ANY_COUNTERPARTY, apply_rules, learn_rules
from crossfoot.models.segments import segment_counterparties
from crossfoot.operators.cleaning import clean_lines
from crossfoot.plans import learning
from crossfoot.plans.inputs import read_ledgers, read_lines
from crossfoot.sources.tables import read_table
from tests.made_up import SUPPLIER_GSTIN, make_ledger_line
from tests.support import (
    append_input_files,
    assert_matches_sql,
    assert_same_rows,
    create_df,
    run_sql,
    fetch_sql_rows,
)

LEDGER_TABLES = ("purchase_register", "portal_statement")
SCORECARD_SCHEMA = (
    "ctinno string, lines long, matched_share double, register_only_lines long, "
    "portal_only_lines long"
)


def compute_mean_squared_error(pairs):
    return fmean((predicted - actual) ** 2 for predicted, actual in pairs)


def standardise_features(rows):
    features = np.array([row[1:5] for row in rows])
    return (features - features.mean(axis=0)) / features.std(axis=0)


def compute_exact_match_accuracy(normalised_numbers, reviews):
    """Return the accuracy of predicting review labels by equality of normalised invoice numbers."""
    return fmean(
        (
            normalised_numbers[labels.REGISTER, row.register_row_id]
            == normalised_numbers[labels.PORTAL, row.portal_row_id]
        )
        == row.same_invoice
        for row in reviews
    )


@pytest.fixture(scope="module")
def fixed_cores(sample_dir):
    lines = fetch_sql_rows(sample_dir, "normalize_invoice_numbers")
    return {
        (line["Datasource"], line["row_id"]): line["invoiceno_New1"] for line in lines
    }


@pytest.mark.parametrize(
    ("job", "column", "most"),
    [
        (learning.unfiled_risk_model, "risk", 1),
        (learning.counterparty_segments, "segment", 4),
        (learning.unusual_invoice_scores, "score", 100),
        (learning.count_forecast, "forecast", 100),
    ],
)
def test_model_outputs_stay_in_range_on_messy_data(spark, messy_dir, job, column, most):
    values = [row[column] for row in job(spark, messy_dir).collect()]
    assert values and all(0 <= value <= most for value in values)


def test_pair_matcher_beats_exact_match_baseline(spark, sample_dir, fixed_cores):
    scored = learning.learned_pair_matcher(spark, sample_dir).dropna().collect()
    accuracy = fmean(row.predicted == row.same_invoice for row in scored)
    assert len(scored) >= 200
    assert accuracy > max(0.93, compute_exact_match_accuracy(fixed_cores, scored))


def test_pair_matcher_does_not_train_on_held_out_labels(
    spark, messy, messy_dir, tmp_path
):
    ledger_row_ids = [
        {line["row_id"] for line in messy[name]} for name in LEDGER_TABLES
    ]
    held_out = [
        row
        for row in messy["match_reviews"]
        if row["register_row_id"] % 5 == 0
        and row["register_row_id"] in ledger_row_ids[0]
        and row["portal_row_id"] in ledger_row_ids[1]
    ]
    flipped_reviews = [
        row | {"same_invoice": not row["same_invoice"]} if row in held_out else row
        for row in messy["match_reviews"]
    ]
    original_scores, flipped_scores = (
        dict(
            learning.learned_pair_matcher(spark, input_dir)[
                "review_id", "probability"
            ].collect()
        )
        for input_dir in (
            messy_dir,
            append_input_files(tmp_path, **messy | {"match_reviews": flipped_reviews}),
        )
    )
    assert original_scores.keys() == {row["review_id"] for row in held_out}
    assert all(0 <= probability <= 1 for probability in original_scores.values())
    assert flipped_scores == pytest.approx(original_scores)


def test_unfiled_risk_model_beats_base_rate(spark, sample_dir):
    filed_keys, register_tax = set(), {}
    for line in fetch_sql_rows(sample_dir, "pooled_lines"):
        invoice_key = line["FY"], line["ctinno"], line["invoiceno_New1"]
        if line["Datasource"] == labels.PORTAL:
            filed_keys.add(invoice_key)
        elif line["valid_id"] and line["totaltax"] and line["FY"] != "0":
            register_tax[invoice_key] = (
                register_tax.get(invoice_key, 0) + line["totaltax"]
            )
    scored = learning.unfiled_risk_model(spark, sample_dir).collect()
    assert_same_rows(
        (row[:-1] for row in scored),
        (
            (*key[1:], tax, key not in filed_keys)
            for key, tax in register_tax.items()
            if key[0] == "2020-21"
        ),
    )
    base_rate = fmean(
        key not in filed_keys for key in register_tax if key[0] != "2020-21"
    )
    baseline_mse = compute_mean_squared_error(
        (base_rate, row.unfiled) for row in scored
    )
    assert (
        compute_mean_squared_error((row.risk, row.unfiled) for row in scored)
        < 0.9 * baseline_mse
    )


def test_unfiled_risk_model_ignores_portal_lines_outside_training_years(
    spark, sample_dir, tmp_path
):
    register, portal = (
        pq.read_table(Path(sample_dir, f"{name}.parquet")).to_pylist()
        for name in LEDGER_TABLES
    )
    training_row_ids = {
        line["row_id"]
        for line in fetch_sql_rows(sample_dir, "parse_invoice_dates")
        if line["Datasource"] == labels.PORTAL and line["FY"] not in ("0", "2020-21")
    }
    training_lines = [line for line in portal if line["row_id"] in training_row_ids]
    filtered_dir = append_input_files(
        tmp_path, purchase_register=register, portal_statement=training_lines
    )
    full_df, filtered_df = (
        learning.unfiled_risk_model(spark, input_dir).drop("unfiled")
        for input_dir in (sample_dir, filtered_dir)
    )
    assert_same_rows(filtered_df, full_df.collect())


def test_counterparties_are_assigned_to_nearest_centroid(spark, sample_dir):
    rows = learning.counterparty_segments(spark, sample_dir).collect()
    assert_same_rows(
        (row[:3] for row in rows),
        (
            (row["ctinno"], math.log(row["lines"]), row["matched_share"])
            for row in fetch_sql_rows(sample_dir, "counterparty_scorecard")
        ),
    )
    scaled = standardise_features(rows)
    segments = np.array([row.segment for row in rows])
    centroids = np.array(
        [scaled[segments == segment].mean(axis=0) for segment in range(5)]
    )
    nearest = np.linalg.norm(scaled[:, None] - centroids, axis=2).argmin(axis=1)
    assert (nearest == segments).mean() > 0.98


def test_segment_inertia_is_at_most_twice_brute_force_optimum(spark):
    rng = random.Random(37)
    scorecard = [
        (
            f"{n}",
            rng.randrange(9, 900),
            rng.random(),
            rng.randrange(5),
            rng.randrange(5),
        )
        for n in range(7)
    ]
    rows = segment_counterparties(
        create_df(spark, SCORECARD_SCHEMA, scorecard)
    ).collect()
    scaled = standardise_features(rows)

    def compute_inertia(segments):
        clusters = (scaled[np.equal(segments, segment)] for segment in set(segments))
        return sum(
            ((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters
        )

    min_inertia = min(
        compute_inertia((0, *others))
        for others in itertools.product(range(5), repeat=6)
    )
    assert compute_inertia([row.segment for row in rows]) <= 2 * min_inertia


@pytest.mark.parametrize("kinds", [1, 3, 5])
def test_few_distinct_feature_vectors_get_one_segment_each(spark, kinds):
    rows = [(f"{n}", 10**n, n / 5, n, 0) for n in range(kinds) for _ in range(3**n)]
    segments_df = segment_counterparties(
        create_df(spark, SCORECARD_SCHEMA, rows)
    ).select("ctinno", "segment")
    assert_same_rows(
        segments_df.distinct(), ((f"{kind}", kinds - 1 - kind) for kind in range(kinds))
    )


def test_injected_anomalies_rank_first_even_when_ledgers_match(spark, tmp_path):
    rng = random.Random(23)
    lines = []
    for counterparty, typical_value, rate in (
        (SUPPLIER_GSTIN, 1000, 18),
        ("27SELLR0002A1Z5", 900_000, 5),
    ):
        for _ in range(300):
            value = round(typical_value * rng.uniform(0.8, 1.25), -2)
            row_id = len(lines) + 1
            lines.append(
                make_ledger_line(
                    row_id, f"{row_id}", value, value * rate / 100, ctinno=counterparty
                )
            )
    lines += [
        make_ledger_line(701, "701 amount", 900_000, 162_000),
        make_ledger_line(702, "702 rate", 1000, 50),
        make_ledger_line(703, "703 timing", 1000, 180, loaded_at=datetime(2020, 1, 1)),
        make_ledger_line(704, "704", 1000, 180, invoice_date=None),
    ]
    data_dir = append_input_files(
        tmp_path, purchase_register=lines, portal_statement=lines
    )
    ranking = (
        learning.unusual_invoice_scores(spark, data_dir).orderBy("place").collect()
    )
    assert [row.place for row in ranking] == list(range(1, 2 * len(lines) + 1))
    assert all(math.isfinite(row.score) for row in ranking)
    assert all(
        row.matched and row.invoiceno.endswith(row.reason) for row in ranking[:6]
    )


def test_learned_rule_generalises_to_later_year(spark, tmp_path):
    later_year = {"invoice_date": "2020-06-15"}
    data_dir = append_input_files(
        tmp_path,
        purchase_register=[
            make_ledger_line(1, "41", 1000, 180),
            make_ledger_line(2, "7", 50, 90, **later_year),
        ],
        portal_statement=[
            make_ledger_line(1, "AC/041/2018-19", 1000, 180),
            make_ledger_line(2, "ac/007/2020-21", 60, 95, **later_year),
        ],
        match_reviews=[
            {
                "review_id": 1,
                "register_row_id": 1,
                "portal_row_id": 1,
                "same_invoice": True,
            }
        ],
    )
    assert_same_rows(
        learning.learn_number_cleanup_rules(spark, data_dir),
        [
            (SUPPLIER_GSTIN, "", "", None, 1, 0.5, "41", "41"),
            (
                SUPPLIER_GSTIN,
                "AC/",
                "/####-##",
                "####-##",
                1,
                0.5,
                "AC/041/2018-19",
                "41",
            ),
            (ANY_COUNTERPARTY, "", "", None, 1, 0.5, "41", "41"),
            (
                ANY_COUNTERPARTY,
                "@/",
                "/####-##",
                "####-##",
                1,
                0.5,
                "AC/041/2018-19",
                "41",
            ),
        ],
    )
    verdicts = learning.reconcile_with_learned_numbers(spark, data_dir).collect()
    assert {(row.invoiceno_New1, row.Final_Remarks) for row in verdicts} == {
        ("41", labels.MATCHED_NORMALIZED),
        ("7", labels.MATCHED_NORMALIZED),
    }


def test_falls_back_to_fixed_tokens_without_confirmed_pairs(spark, messy, tmp_path):
    negative_reviews = [
        review | {"same_invoice": False} for review in messy["match_reviews"]
    ]
    data_dir = append_input_files(
        tmp_path, **messy | {"match_reviews": negative_reviews}
    )
    verdicts_df = learning.reconcile_with_learned_numbers(spark, data_dir)
    assert_matches_sql(verdicts_df, data_dir, "reconcile_detail")


def test_learned_rules_beat_fixed_tokens_on_held_out_pairs(
    spark, sample_dir, fixed_cores
):
    reviews_df = read_table(spark, sample_dir, "match_reviews")
    is_held_out = col("register_row_id") % 3 == 0
    rules = learn_rules(
        reviews_df.filter(~is_held_out), *read_ledgers(spark, sample_dir)
    )
    lines_df = apply_rules(clean_lines(read_lines(spark, sample_dir)), rules)
    normalised_numbers = dict(
        lines_df.select(struct("Datasource", "row_id"), "invoiceno_New1").collect()
    )
    held_out = reviews_df.filter(is_held_out).dropna().collect()
    assert normalised_numbers.keys() == fixed_cores.keys()
    assert compute_exact_match_accuracy(
        normalised_numbers, held_out
    ) > compute_exact_match_accuracy(fixed_cores, held_out)


def test_learned_rules_detect_duplicates_found_by_fixed_tokens(spark, sample_dir):
    verdicts_df = learning.reconcile_with_learned_numbers(spark, sample_dir)
    taxes = dict(
        verdicts_df.select(struct("Datasource", "row_id"), "totaltax").collect()
    )
    lines = fetch_sql_rows(sample_dir, "pooled_lines")
    # Skip invoice numbers that normalise to an empty string: they are false-positive duplicates.
    duplicates = [
        line for line in lines if line["is_duplicate"] and line["invoiceno_New1"]
    ]
    double_counted = [
        line for line in duplicates if taxes[line["Datasource"], line["row_id"]]
    ]
    assert duplicates and [line["invoiceno"] for line in double_counted] == []


def test_forecast_beats_global_mean_baseline(spark, sample_dir):
    query = "SELECT account_id, bday::DATE, sum(tcount) FROM count_log GROUP BY ALL"
    _, daily_counts = run_sql(sample_dir, query)
    holdout_start = max(day for _, day, _ in daily_counts) - timedelta(27)
    training_mean = fmean(
        total for _, day, total in daily_counts if day < holdout_start
    )
    rows = learning.count_forecast(spark, sample_dir).collect()
    assert_same_rows(
        (row[:3] for row in rows),
        (row for row in daily_counts if row[1] >= holdout_start),
    )
    baseline_mse = compute_mean_squared_error(
        (training_mean, row.actual) for row in rows
    )
    assert (
        compute_mean_squared_error((row.forecast, row.actual) for row in rows)
        < 0.8 * baseline_mse
    )


def test_forecast_ignores_held_out_counts_and_covers_new_accounts(spark, tmp_path):
    def collect_forecasts(held_out_count):
        training_day = datetime(2020, 3, 1)
        records = [
            (1, datetime(2019, 12, 5), 9),
            (1, training_day, 2),
            (2, training_day, 0),
        ]
        for account_id in (1, 3):
            records += [
                (account_id, datetime(2020, 12, day), held_out_count) for day in (4, 5)
            ]
        count_log = [
            dict(zip(("account_id", "bday", "tcount"), record)) for record in records
        ]
        data_dir = append_input_files(
            tmp_path / str(held_out_count), count_log=count_log
        )
        return learning.count_forecast(spark, data_dir).drop("actual").collect()

    low_count_forecasts = collect_forecasts(1)
    assert len(low_count_forecasts) == 4 and all(
        0 < row.forecast < 10 for row in low_count_forecasts
    )
    assert_same_rows(collect_forecasts(500), low_count_forecasts)
