"""Tests for score and contact list exports, and for models trained on outreach outcomes."""

import json
from datetime import date, datetime

import numpy as np
import pytest

from spendlens.columns import CARD_COL
from spendlens.models.storage import load_model
from spendlens.plans import outreach, outreach_sql, ranking
from tests.odd_tables import make_payment, write_tables
from tests.support import roc_auc, run_sql, to_pandas, read_output_text

RUN_DATE = date(2024, 1, 31)


def test_contact_lists_include_only_cards_with_contact_status(spark, tmp_path):
    offers = enumerate([(2, True), (3, True), (3, None), (4, None), (5, False)])
    data_dir = write_tables(
        tmp_path,
        legacy_scores=[(card, RUN_DATE, 1 / card) for card in range(1, 301)],
        outreach_outcomes=[
            (contact_id, card, datetime(2024, 1, 9), "app_offer", converted)
            for contact_id, (card, converted) in offers
        ],
        business_transactions=[make_payment(2)],
    )
    rows = (
        outreach.outreach_worklist(spark, data_dir, str(tmp_path / "out"))
        .orderBy(CARD_COL)
        .collect()
    )
    assert [row.status for row in rows] == [
        "contact",
        "known_business",
        "converted",
        "pending",
        "contact",
        "contact",
    ]
    for tier, cards in {"review": ["1"], "campaign": ["5", "6"]}.items():
        lines = read_output_text(
            tmp_path / "out" / "contact_lists" / f"tier={tier}"
        ).splitlines()
        assert [line.split(",")[0] for line in lines] == [CARD_COL, *cards]


def test_candidates_and_summaries_are_written_per_run(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        legacy_scores=[
            (1, RUN_DATE, 0.25),
            (2, RUN_DATE, 0.5),
            (3, date(2023, 12, 31), 1.0),
        ],
    )
    ranking.top_consumer_candidates(spark, data_dir, str(tmp_path / "out"))
    ranking.consumer_score_summary(spark, data_dir, str(tmp_path / "out"))

    candidates_csv = read_output_text(tmp_path / "out" / ranking.CANDIDATES_FILE)
    assert candidates_csv == "card_number,business_propensity_score\n2,0.5\n1,0.25\n"
    single_score_summary = json.loads(
        read_output_text(
            tmp_path / "out" / ranking.SUMMARY_FILE / "run_date=2023-12-31"
        )
    )
    keys = [
        "count",
        "mean",
        "std",
        "min",
        "50%",
        "90%",
        "95%",
        "99%",
        "99.5%",
        "99.9%",
        "max",
    ]
    assert list(single_score_summary.items()) == [
        (key, None if key == "std" else 1.0) for key in keys
    ]


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_recalibration_matches_isotonic_regression(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    contacts = to_pandas(
        run_sql(data_dir, outreach_sql.CONTACTS_WITH_PRIOR_RUN)
    ).dropna(subset=["score", "converted"])
    expected = (
        contacts.astype({"converted": int})
        .groupby("score")["converted"]
        .agg(contacts="size", conversions="sum")
    )
    fitted = (
        to_pandas(outreach.score_recalibration(spark, data_dir))
        .set_index("score")
        .sort_index()
    )
    assert fitted[["contacts", "conversions"]].equals(expected)

    # Max-min formula: fit[i] = max over start <= i of min over end >= i of the conversion rate on [start, end].
    cum_contacts, cum_conversions = (
        np.r_[0, expected[column].cumsum()] for column in expected
    )
    isotonic = [
        max(
            (
                (cum_conversions[i + 1 :] - cum_conversions[start])
                / (cum_contacts[i + 1 :] - cum_contacts[start])
            ).min()
            for start in range(i + 1)
        )
        for i in range(len(expected))
    ]
    np.testing.assert_allclose(fitted["probability"], isotonic, atol=1e-12)


def test_recalibration_without_outcomes_is_empty(spark, tmp_path):
    fitted = outreach.score_recalibration(spark, write_tables(tmp_path))
    assert (fitted.columns, fitted.count()) == (
        ["score", "contacts", "conversions", "probability"],
        0,
    )


def test_conversion_model_scores_out_of_fold_and_is_saved(
    spark, medium_dir, profiles, tmp_path
):
    scores = to_pandas(outreach.outcome_model_retrain(spark, medium_dir, str(tmp_path)))
    contact_ids = run_sql(medium_dir, outreach_sql.OUTCOME_TRAINING_SET)[
        "contact_id"
    ].to_pylist()
    assert sorted(scores["contact_id"]) == sorted(contact_ids)
    assert set(scores["fold"]) == set(range(5))
    assert (scores.groupby(CARD_COL)["fold"].nunique() == 1).all()
    assert roc_auc(scores["converted"], scores["score"]) > 0.7
    assert scores["score"].mean() == pytest.approx(scores["converted"].mean(), abs=0.03)
    assert (
        to_pandas(
            load_model(spark, str(tmp_path / "conversion_model")).score(profiles)
        )["score"]
        .between(0, 1)
        .all()
    )
