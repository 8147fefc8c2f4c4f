"""Test that approximate results stay within their error bounds."""

import math
from datetime import date

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from spendlens.columns import AMOUNT_COL, CARD_COL, CARD_KEYS
from spendlens.operators import sketches
from spendlens.operators.evaluation import model_metrics
from spendlens.operators.ranking import SUMMARY_PERCENTILES
from spendlens.plans import (
    cohorts,
    cohorts_sql,
    evaluation,
    evaluation_sql,
    inputs_sql,
    profiles,
    ranking,
)
from tests.support import assert_same_rows, run_sql, to_pandas


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_rank_within_tolerance(estimate, values, quantile, tolerance):
    sorted_values = np.sort(pd.Series(values).dropna())
    if len(sorted_values) == 0:
        assert pd.isna(estimate)
        return
    ranks = (
        math.floor((quantile - tolerance) * len(sorted_values)),
        math.ceil((quantile + tolerance) * len(sorted_values)) + 1,
    )
    lower_bound, upper_bound = sorted_values[np.clip(ranks, 1, len(sorted_values)) - 1]
    assert lower_bound <= estimate <= upper_bound


def assert_count_within_tolerance(estimates, exact, relative_tolerance):
    assert (abs(estimates - exact) <= np.maximum(relative_tolerance * exact, 2)).all()


def test_approx_card_profiles(spark, data_dir):
    keys = list(CARD_KEYS)
    estimated = (
        to_pandas(profiles.approx_card_profiles(spark, data_dir))
        .set_index(keys)
        .sort_index()
    )
    exact = (
        to_pandas(run_sql(data_dir, inputs_sql.CARD_PROFILES))
        .set_index(keys)
        .sort_index()
    )
    assert estimated["tx_count"].equals(exact["tx_count"])
    for column in ("active_days", "unique_merchants", "unique_mcc"):
        assert_count_within_tolerance(estimated[column], exact[column], 0.05)
    for key, amounts in to_pandas(
        run_sql(data_dir, inputs_sql.ENRICHED_PAYMENTS)
    ).groupby(keys)[AMOUNT_COL]:
        assert_rank_within_tolerance(
            estimated.at[key, "median_amount"], amounts, 0.5, 0.01
        )
        assert_rank_within_tolerance(
            estimated.at[key, "p90_amount"], amounts, 0.9, 0.01
        )


def test_approx_cohort_snapshot(spark, data_dir):
    estimated = (
        cohorts.approx_cohort_snapshot(spark, data_dir).toArrow().sort_by("segment")
    )
    exact = run_sql(data_dir, cohorts_sql.COHORT_SNAPSHOT).sort_by("segment")
    assert_same_rows(
        *(
            table.drop_columns(["cards", "median_amount_kzt"])
            for table in (estimated, exact)
        )
    )
    assert_count_within_tolerance(
        estimated["cards"].to_numpy(), exact["cards"].to_numpy(), 0.03
    )
    for label, amounts in to_pandas(run_sql(data_dir, inputs_sql.PAYMENTS)).groupby(
        "label"
    )[AMOUNT_COL]:
        assert_rank_within_tolerance(
            estimated["median_amount_kzt"][label].as_py(), amounts, 0.5, 0.001
        )


def test_approx_merchant_reach(spark, data_dir):
    keys = ["merchant_id", "label", "period"]
    payments = run_sql(data_dir, inputs_sql.PAYMENTS).select(
        [CARD_COL, "merchant_id", "label", "transaction_date"]
    )
    payments = payments.drop_null().to_pandas()
    by_period = pd.concat(
        [
            payments.assign(period="all"),
            payments.assign(period=payments["transaction_date"].astype(str).str[:7]),
        ]
    )
    exact = by_period.groupby(keys)[CARD_COL].agg(payments="size", cards="nunique")
    estimated = (
        to_pandas(cohorts.approx_merchant_reach(spark, data_dir))
        .set_index(keys)
        .sort_index()
    )
    assert estimated["payments"].equals(exact["payments"])
    assert_count_within_tolerance(estimated["cards"], exact["cards"], 0.05)


def test_approx_score_summary(spark, data_dir):
    estimated = to_pandas(ranking.approx_score_summary(spark, data_dir)).set_index(
        "run_date"
    )
    scores_by_run = to_pandas(run_sql(data_dir, inputs_sql.CLEAN_SCORES)).groupby(
        "run_date"
    )["score"]
    assert len(estimated) == len(scores_by_run)
    for run_date, scores in scores_by_run:
        assert list(estimated.loc[run_date, ["count", "min", "max"]]) == [
            len(scores),
            scores.min(),
            scores.max(),
        ]
        for column, quantile in SUMMARY_PERCENTILES.items():
            assert_rank_within_tolerance(
                estimated.at[run_date, column], scores, quantile, 0.0001
            )


def test_approx_score_summary_beyond_sketch_capacity(spark):
    scores = np.random.default_rng(1).random(600_000) ** 8
    scores_table = pa.table(
        {"run_date": pa.repeat(date(2024, 1, 31), len(scores)), "score": scores}
    )
    summary = sketches.estimate_score_summary(
        spark.createDataFrame(scores_table).repartition(16)
    ).first()
    for column, quantile in SUMMARY_PERCENTILES.items():
        assert_rank_within_tolerance(summary[column], scores, quantile, 0.0001)


def test_approx_model_auc(spark, data_dir):
    estimated = (
        to_pandas(evaluation.approx_model_auc(spark, data_dir))
        .set_index("model")
        .sort_index()
    )
    exact = (
        to_pandas(run_sql(data_dir, evaluation_sql.MODEL_LEADERBOARD))
        .set_index("model")
        .sort_index()
    )
    assert estimated["positives"].equals(exact["tp"] + exact["fn"])
    assert estimated["negatives"].equals(exact["tn"] + exact["fp"])
    np.testing.assert_allclose(
        estimated[["roc_auc", "pr_auc"]], exact[["roc_auc", "pr_auc"]], atol=0.002
    )


def test_approx_model_auc_with_clustered_scores_ties_and_class_imbalance(spark):
    base_df = spark.range(120_000).selectExpr(
        "int(id % 3 = 0) AS common",
        "int(id % 400 = 0) AS rare",
        "pmod(xxhash64(id), 1000003) / 1000003 AS noise",
    )
    predictions_df = base_df.selectExpr("""stack(3,
            'crowded', common, 0.5 + (noise + 0.4 * common) * 1e-9,
            'half tied', common, greatest(noise + 0.3 * common, 0.7) / 2,
            'rare', rare, pow(noise, if(rare = 1, 0.001, 1))
        ) AS (model, label, score)""")
    estimated, exact = (
        to_pandas(metrics_fn(predictions_df)).sort_values("model")[
            ["roc_auc", "pr_auc"]
        ]
        for metrics_fn in (sketches.sketched_areas, model_metrics)
    )
    np.testing.assert_allclose(estimated, exact, atol=0.0005)
