"""Test reports on small inputs against hand-calculated expected values."""

import math
from datetime import date, datetime, timedelta

import pytest

from spendlens.plans import (
    audits,
    cohorts,
    evaluation,
    features,
    outreach,
    profiles,
    ranking,
)
from tests.odd_tables import make_payment, write_tables

JANUARY = date(2024, 1, 31)
FEBRUARY = date(2024, 2, 29)
MARCH = date(2024, 3, 31)
SOFTWARE_MCC = "7372"


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job on the given rows, leaving all other tables empty."""

    def run_job(job, consumers=(), businesses=(), **tables):
        data_dir = write_tables(
            tmp_path,
            consumer_transactions=consumers,
            business_transactions=businesses,
            **tables,
        )
        return job(spark, data_dir)

    return run_job


def assert_rows(df, *expected):
    actual = [tuple(row) for row in df.collect()]
    assert len(actual) == len(expected), actual
    for row in expected:
        assert pytest.approx(row) in actual, (row, actual)


def predictions(model, labels, scores):
    return [
        (card, model, label, score)
        for card, (label, score) in enumerate(zip(labels, scores), 1)
    ]


def test_monthly_activity_counts_refunds_null_amounts_and_duplicate_merchants(run):
    rows = [
        make_payment(amount=100),
        make_payment(amount=-30),
        make_payment(1, "2024-03-01", None),
        make_payment(transaction_date=None),
    ]
    duplicate_merchants = [(2, "Georgia", True)] * 2
    assert_rows(
        run(
            profiles.monthly_card_activity,
            rows,
            [make_payment(None, merchant_id=2)],
            merchants=duplicate_merchants,
        ),
        *[
            (1, 0, "2024-01", 2, 70),
            (1, 0, "2024-03", 1, 0),
            (1, 0, None, 1, 100),
            (None, 1, "2024-01", 2, 200),
        ],
    )


def test_rollup_counts_distinct_cards_and_distinguishes_null_bank_from_subtotal(run):
    rows = [
        make_payment(amount=10, channel="online"),
        make_payment(1, "2024-02-01", 20),
        make_payment(2, amount=90, bank_name=None),
    ]
    assert_rows(
        run(cohorts.cohort_bank_month_rollup, rows).drop(
            "label", "recurring_ratio", "tokenized_ratio"
        ),
        ("cohort", None, None, 2, 3, 40, 20, 1 / 3),
        ("bank", "North Bank", None, 1, 2, 15, 15, 0.5),
        ("bank", None, None, 1, 1, 90, 90, 0),
        ("month", None, "2024-01", 2, 2, 50, 50, 0.5),
        ("month", None, "2024-02", 1, 1, 20, 20, 0),
        ("bank_month", "North Bank", "2024-01", 1, 1, 10, 10, 1),
        ("bank_month", "North Bank", "2024-02", 1, 1, 20, 20, 0),
        ("bank_month", None, "2024-01", 1, 1, 90, 90, 0),
    )


def test_category_lift_compares_mcc_as_string(run):
    consumers = [
        make_payment(mcc=code) for code in (SOFTWARE_MCC, "0742", "0742", "0742", None)
    ]
    assert_rows(
        run(
            cohorts.category_lift,
            consumers,
            [make_payment(mcc=SOFTWARE_MCC), make_payment(mcc="742")],
        ),
        *[
            (SOFTWARE_MCC, 1, 1, 0.25, 0.5, 2, 1),
            ("0742", 3, 0, 0.75, 0, 0, 0),
            ("742", 0, 1, 0, 0.5, None, 0),
        ],
    )


def test_weekly_timing_uses_weekday_from_date_and_hour_from_timestamp(run):
    booked_on_monday = make_payment(
        when="2024-01-07 23:30:00", transaction_date=date(2024, 1, 8)
    )
    rows = [
        booked_on_monday,
        make_payment(when="2024-03-10 02:30:00", amount=None),
        make_payment(transaction_date=None),
    ]
    timing_df = run(cohorts.weekly_timing_pattern, rows)
    assert_rows(
        timing_df.filter("payments > 0"), (0, 1, 23, 1, 100, 0.5), (0, 7, 2, 1, 0, 0.5)
    )
    assert_rows(
        timing_df.filter("payments = 0").groupBy("label", "share").count(),
        (0, 0, 166),
        (1, None, 168),
    )


def test_cross_border_spend_requires_foreign_payment_or_merchant_country(run):
    foreign_payments = [
        make_payment(1, merchant_id=2, mcc=SOFTWARE_MCC, channel="online"),
        make_payment(None, amount=50, merchant_id=2),
    ]
    rows = [
        *foreign_payments,
        make_payment(country="KZ"),
        make_payment(),
        make_payment(country=None),
    ]
    assert_rows(
        run(cohorts.cross_border_spend, rows, merchants=[(2, "Ireland", True)]),
        *[
            (0, "Kazakhstan", "Ireland", 2, 1, 150, 100, 0.5),
            (0, "KZ", None, 1, 1, 100, 0, 0),
        ],
    )


def test_recurring_series_allows_gaps_of_25_to_35_days(run):
    start = datetime(2024, 1, 1)
    day_offsets = {1: (0, 25, 25, 60, 96), 2: (0, 24, 54), 3: (0, 30, 66)}
    rows = [
        make_payment(card, start + timedelta(day), is_recurring=day == 0)
        for card in day_offsets
        for day in day_offsets[card]
    ]
    series_df = run(
        cohorts.recurring_payment_series, [*rows, make_payment(1, "2024-01-10", -100)]
    )
    assert_rows(series_df, (0, 1, 1, date(2024, 1, 1), date(2024, 3, 1), 3, 400, 0.25))


def test_longest_streak_spans_year_boundary_and_breaks_ties_by_earliest_start(run):
    months = ("2023-12", "2024-01", "2024-03", "2024-04")
    rows = [make_payment(1, f"{month}-15", mcc=SOFTWARE_MCC) for month in months]
    rows += [make_payment(1, "2024-02-15", -5, mcc=SOFTWARE_MCC), make_payment(2)]
    assert_rows(
        run(cohorts.commercial_persistence, rows),
        (1, 5, 4, 2, "2023-12"),
        (2, 1, 0, 0, None),
    )


def test_spend_concentration_breaks_ties_by_merchant_id(run):
    merchant_amounts = [
        (9, 40),
        (5, 30),
        (5, 10),
        (7, 10),
        (8, 10),
        (7, -99),
        (None, 500),
    ]
    rows = [
        make_payment(amount=amount, merchant_id=merchant)
        for merchant, amount in merchant_amounts
    ]
    assert_rows(
        run(cohorts.spend_concentration, rows), (1, 0, 100, 4, 5, 0.4, 0.9, 0.34)
    )


def test_merchant_join_audit_reports_each_status(run):
    merchants = [
        (1, "A", True),
        (2, "A", True),
        (2, "A", True),
        (3, "A", True),
        (3, None, True),
        (4, "A", True),
    ]
    rows = [make_payment(merchant_id=merchant) for merchant in (1, 2, 2, 5, None)]
    assert_rows(
        run(
            audits.merchant_join_audit, rows, merchants=[*merchants, (None, "A", True)]
        ),
        *[
            (1, 1, 1, 0, "ok"),
            (2, 2, 2, 2, "repeated"),
            (3, 0, 2, 0, "conflicting"),
            (4, 0, 1, 0, "unused"),
        ],
        *[(5, 1, 0, 0, "unmatched"), (None, 1, 0, 0, "unmatched")],
    )


def test_overlap_audit_counts_days_in_both_cohorts(run):
    consumers = [make_payment(1, "2024-01-05")] * 2 + [
        make_payment(1, "2024-01-31"),
        make_payment(2),
        make_payment(None),
    ]
    businesses = [
        make_payment(1, "2024-01-05"),
        make_payment(1, transaction_date=None),
        make_payment(None),
    ]
    assert_rows(
        run(audits.cohort_overlap_audit, consumers, businesses),
        (1, 3, 2, JANUARY, date(2024, 1, 5), 1),
    )


def test_label_leakage_detected_for_card_tier_but_not_bank(run):
    consumers = [
        make_payment(1),
        make_payment(1),
        make_payment(2),
        make_payment(3, card_tier=None),
        make_payment(None),
    ]
    assert_rows(
        run(
            audits.label_leakage_audit,
            consumers,
            [make_payment(4, card_tier="Business")],
        ),
        ("card_tier", "Standard", 2, 0, 0, 1),
        ("card_tier", None, 1, 0, 0, 1),
        ("card_tier", "Business", 0, 1, 1, 1),
        ("bank_name", "North Bank", 3, 1, 0.25, 0.75),
    )


def test_payment_is_late_when_received_at_or_after_start_of_next_month(run):
    arrival_times = (
        datetime(2024, 1, 31, 23, 59, 59),
        datetime(2024, 2, 1),
        datetime(2024, 2, 10),
    )
    rows = [
        *(make_payment(received_at=timestamp) for timestamp in arrival_times),
        make_payment(when="2024-02-02"),
    ]
    report_df = run(audits.late_arrival_report, rows)
    assert_rows(
        report_df, (0, "2024-01", 3, 2, 200, 1, 36), (0, "2024-02", 1, 0, 0, 0, None)
    )


def test_effect_size_uses_pooled_population_variance(run):
    consumers = [make_payment(1, amount=9), make_payment(2, amount=11)]
    businesses = [make_payment(3, amount=23), make_payment(4, amount=37)]
    assert_rows(
        run(features.cohort_feature_contrast, consumers, businesses).filter(
            "feature IN ('max_amount', 'tx_count')"
        ),
        *[
            ("max_amount", 2, 2, 10, 30, 10, 30, 20 / 5),
            ("tx_count", 2, 2, 1, 1, 1, 1, None),
        ],
    )


def test_correlation_excludes_nulls_pairwise(run):
    payments_by_card = {
        1: (1, "POS"),
        2: (2, "POS"),
        3: (3, "online"),
        4: (None, "online"),
    }
    rows = [
        make_payment(card, amount=amount, channel=channel)
        for card, (amount, channel) in payments_by_card.items()
    ]
    pairs_df = (
        run(features.feature_correlation, rows)
        .filter("feature_a = 'max_amount'")
        .drop("feature_a")
    )
    selected_df = pairs_df.filter("feature_b IN ('online_ratio', 'tx_count')")
    assert_rows(
        selected_df, ("online_ratio", 3, math.sqrt(3) / 2), ("tx_count", 3, None)
    )


def test_empty_input_returns_all_features_and_feature_pairs(run):
    grouped_contrast = run(features.cohort_feature_contrast).groupBy(
        "consumer_values", "business_mean", "effect_size"
    )
    assert_rows(grouped_contrast.count(), (0, None, None, 35))
    assert_rows(
        run(features.feature_correlation).groupBy("profiles", "correlation").count(),
        (0, None, 595),
    )


def test_feature_drift_assigns_boundary_value_to_lower_bin(run):
    baseline_rows = [
        make_payment(card, "2023-12-31", amount) for card, amount in enumerate((10, 20))
    ]
    current_rows = [
        make_payment(card, "2024-01-01", amount)
        for card, amount in enumerate((10, 11, 20, 20))
    ]
    drift_df = run(
        features.feature_drift, baseline_rows + current_rows, [make_payment()]
    ).filter("feature = 'max_amount'")
    assert_rows(drift_df, (0, "max_amount", 15, 15.25, math.log(3) / 4))


def test_explanations_skip_cards_without_profiles_and_break_ties_by_feature_name(run):
    rows = [
        make_payment(1, channel="online", tokenized=True),
        *(make_payment(card) for card in (2, 3, 4, 5)),
    ]
    assert_rows(
        run(
            features.candidate_explanations,
            rows,
            legacy_scores=[(9, MARCH, 0.9), (1, MARCH, 0.8), (2, JANUARY, 1.0)],
        ),
        (1, 1, 0.8, 1, "online_ratio", 1, 0.2, 2),
        (1, 1, 0.8, 2, "pos_ratio", 0, 0.8, -2),
        (1, 1, 0.8, 3, "tokenized_ratio", 1, 0.2, 2),
    )


def test_threshold_selection_handles_exact_targets_and_non_monotonic_precision(run):
    rows = predictions(
        "a", [1, 0, 1, 1, 1, 0, 0, 1], [0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.2]
    )
    assert_rows(
        run(evaluation.threshold_selection, challenger_predictions=rows)
        .filter("target_percent < 95")
        .drop("model"),
        *[("precision", 80, 0.5, 5, 0.8, 0.8), ("precision", 90, 0.9, 1, 1, 0.2)],
        *[("recall", 80, 0.5, 5, 0.8, 0.8), ("recall", 90, 0.2, 8, 5 / 8, 1)],
    )


def test_gains_break_ties_by_card_and_omit_empty_deciles(run):
    rows = predictions("a", [1, 0, 1, 0], [0.9, 0.5, 0.5, 0.1])
    assert_rows(
        run(evaluation.gains_by_decile, challenger_predictions=rows).drop("model"),
        *[
            (1, 1, 1, 0.9, 0.5, 2),
            (3, 1, 0, 0.5, 0.5, 0),
            (6, 1, 1, 0.5, 1, 2),
            (8, 1, 0, 0.1, 1, 0),
        ],
    )


def test_reliability_assigns_boundary_score_to_upper_bin(run):
    rows = predictions("a", [0, 0, 1, 1, 0, 1], [0.29, 0.3, 0.7, 0.9, 1.0, -1.0])
    assert_rows(
        run(evaluation.score_reliability, challenger_predictions=rows + rows).drop(
            "model"
        ),
        *[
            (2, 1, 0.29, 0, 0.0841),
            (3, 1, 0.3, 0, 0.09),
            (7, 1, 0.7, 1, 0.09),
            (9, 2, 0.95, 0.5, 0.505),
        ],
    )


def test_metrics_by_bank_assigns_card_to_most_frequent_bank(run):
    consumers = [
        make_payment(1, bank_name=name) for name in ("B", "B", "A", None, None, None)
    ]
    businesses = [make_payment(2, bank_name=name) for name in ("a", "B")]
    rows = predictions("a", [0, 1, 1], [0.6, 0.6, 0.5])
    assert_rows(
        run(
            evaluation.metrics_by_bank,
            consumers,
            businesses,
            challenger_predictions=rows,
        ).drop("model"),
        *[
            ("B", 0.5, 0.5, 1, 2 / 3, 0.5, 0.5, 0, 1, 0, 1),
            (None, 0, 0, 0, 0, None, 1, 0, 0, 1, 0),
        ],
    )


def test_candidate_overlap_rounds_shortlist_size_up_and_excludes_businesses(run):
    rows = predictions("a", [0] * 21, [0.5] * 21) + predictions(
        "b", [0] * 20, [0.5] * 20
    )
    rows += predictions("c", [1, 1, 0], [0.9, 0.9, 0.1])
    assert_rows(
        run(evaluation.model_candidate_overlap, challenger_predictions=rows),
        *[("a", "b", 2, 1, 1, 0.5), ("a", "c", 2, 1, 0, 0), ("b", "c", 1, 1, 0, 0)],
    )


def test_score_cutoffs_count_excluded_ties(run):
    scores = [
        (card, MARCH, score)
        for card, score in enumerate([0.9, 0.5, 0.5, 0.5] + [0.1] * 196)
    ]
    assert_rows(
        run(ranking.score_cutoffs, legacy_scores=scores).drop("run_date"),
        *[(0.005, 1, 0.9, 0.9, 0), (0.01, 2, 0.5, 0.7, 2), (0.05, 10, 0.1, 0.3, 190)],
    )


def test_score_drift_uses_first_run_as_baseline(run):
    scores_by_run = {JANUARY: (0.1, 0.2), FEBRUARY: (0.1, 0.15, 0.2, 0.2)}
    scores = [
        (card, run_date, score)
        for run_date in scores_by_run
        for card, score in enumerate(scores_by_run[run_date])
    ]
    drift_df = run(ranking.score_drift, legacy_scores=scores)
    assert_rows(
        drift_df, (JANUARY, 2, 0.15, 0, 0), (FEBRUARY, 4, 0.1625, math.log(3) / 4, 0.25)
    )


def test_tier_migration_tracks_new_dropped_and_reassigned_cards(run):
    scores_by_run = {
        JANUARY: {1: 0.9, 2: 0.1, 3: 0.1},
        MARCH: {1: 0.1, 2: 0.9, 3: None, 4: 0.1},
    }
    scores = [
        (card, run_date, score)
        for run_date in scores_by_run
        for card, score in scores_by_run[run_date].items()
    ]
    transitions = [
        ("review", "none", 1),
        ("none", "review", 0.5),
        ("none", "unscored", 0.5),
        ("unscored", "none", 1),
    ]
    expected = [
        (MARCH, JANUARY, from_tier, to_tier, 1, share)
        for from_tier, to_tier, share in transitions
    ]
    assert_rows(run(ranking.tier_migration, legacy_scores=scores), *expected)


def test_campaign_conversion_uses_latest_run_strictly_before_offer_date(run):
    offers = [
        (1, datetime(2024, 1, 31, 23), True),
        (2, datetime(2024, 2, 1), True),
        (3, datetime(2024, 2, 29), False),
    ]
    offers += [(4, datetime(2024, 3, 1), None)] * 2
    outcomes = [
        (contact_id, 1, contacted_at, "app_offer", converted)
        for contact_id, contacted_at, converted in offers
    ]
    scores = [(1, JANUARY, 0.9), (1, FEBRUARY, 0.1), (2, FEBRUARY, 0.9)]
    assert_rows(
        run(
            outreach.campaign_conversion,
            outreach_outcomes=outcomes,
            legacy_scores=scores,
        ).drop("route"),
        *[("unscored", 1, 1, 1, 1), ("review", 2, 2, 1, 0.5), ("none", 1, 0, 0, None)],
    )
