"""Tests for payment enrichment and the 35 profile features, using inputs small enough to verify by hand."""

import logging
from datetime import date
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from spendlens.columns import (
    AMOUNT_COL,
    CARD_COL,
    CARD_KEYS,
    FEATURE_FAMILIES,
    FEATURES,
    RATIO_FEATURES,
    STABILITY_FEATURES,
)
from spendlens.functions.payments import PaymentRules
from spendlens.operators import skew
from spendlens.operators.enrichment import join_merchants, enrich_payments
from spendlens.operators.history import CUTOFF_COL, build_profiles_as_of
from spendlens.operators.periods import build_trailing_profiles
from spendlens.operators.profiles import (
    CardPayments,
    compute_ratio_features,
    build_card_profiles,
)
from spendlens.plans import inputs_sql, profiles_sql
from spendlens.plans.inputs import load_enriched
from spendlens.plans.profiles import (
    PROFILE_TABLE,
    card_feature_table,
    rolling_card_profiles,
)
from spendlens.sources import schemas
from spendlens.sources.tables import Tables
from tests.odd_tables import make_payment, write_tables
from tests.support import assert_same_rows, get_physical_plan, run_sql, table

MERCHANTS = [(1, "Kazakhstan", False), (2, "Ireland", True)]
ONLINE_OVERRIDES = {"merchant_id": 2, "channel": "online", "tokenized": True}

# Covers every hour-band boundary, Friday to Sunday, an inactive February, and a row count where percentile methods differ.
SAMPLE_PAYMENTS = [
    make_payment(1, "2024-01-05 05:59:59", 10),
    make_payment(1, "2024-01-05 06:00:00", 20),
    make_payment(
        1,
        "2024-01-06 09:00:00",
        30,
        **ONLINE_OVERRIDES,
        country="Ireland",
        mcc="7311",
        is_recurring=True,
    ),
    make_payment(
        1, "2024-01-07 17:59:59", 40, **ONLINE_OVERRIDES, country="Ireland", mcc="7372"
    ),
    make_payment(
        1,
        "2024-03-04 18:00:00",
        50,
        merchant_id=9,
        channel="pos",
        country=None,
        mcc="7399",
    ),
    make_payment(
        1, "2024-03-04 21:59:59", 60, channel="ATM", mcc="5968", tokenized=None
    ),
    make_payment(
        1, "2024-03-05 22:00:00", 70, **ONLINE_OVERRIDES, mcc="4816", is_recurring=True
    ),
]
EXPECTED_PROFILE = {
    "tx_count": 7,
    "total_amount": 280,
    "mean_amount": 40,
    "median_amount": 40,
    "std_amount": 21.602469,
    "p90_amount": 60,
    "max_amount": 70,
    "active_days": 5,
    "unique_merchants": 3,
    "unique_mcc": 6,
    "unique_tx_countries": 3,
    "unique_merchant_countries": 3,
    "online_ratio": 3 / 7,
    "pos_ratio": 2 / 7,
    "tokenized_ratio": 3 / 6,
    "recurring_ratio": 2 / 7,
    "recurring_capable_ratio": 3 / 6,
    "foreign_ratio": 2 / 6,
    "business_mcc_ratio": 5 / 7,
    "advertising_ratio": 1 / 7,
    "software_ratio": 1 / 7,
    "subscription_tools_ratio": 1 / 7,
    "cloud_digital_ratio": 1 / 7,
    "weekend_ratio": 2 / 7,
    "workhour_ratio": 2 / 7,
    "night_ratio": 2 / 7,
    "tx_per_active_day": 1.4,
    "amount_cv": 0.526889,
    "active_months": 2,
    "avg_monthly_amount": 140,
    "std_monthly_amount": 56.568542,
    "std_monthly_tx": 0.707107,
    "avg_monthly_tx": 3.5,
    "monthly_amount_cv": 0.401195,
    "monthly_tx_cv": 0.157135,
}

parametrize_skew = pytest.mark.parametrize(
    "busy_rows", [1000, 0], ids=["ordinary cards", "busy cards"]
)


def make_labelled_payments(spark, payments):
    return table(spark, schemas.PAYMENTS, payments).withColumn("label", F.lit(0))


def make_enriched_payments(spark, payments, merchants=MERCHANTS, **options):
    return enrich_payments(
        make_labelled_payments(spark, payments),
        table(spark, schemas.MERCHANTS, merchants),
        **options,
    )


@parametrize_skew
def test_features_match_hand_computed_values(spark, busy_rows):
    negative_mean_payments = [
        make_payment(3, amount=-4),
        make_payment(3, "2024-02-05 12:00:00", amount=2),
    ]
    payments = [
        *SAMPLE_PAYMENTS,
        make_payment(2, amount=None, merchant_id=9),
        *negative_mean_payments,
        make_payment(None),
    ]
    rows = {
        row[CARD_COL]: row
        for row in build_card_profiles(
            make_enriched_payments(spark, payments), busy_rows=busy_rows
        ).collect()
    }

    assert {name: rows[1][name] for name in FEATURES} == pytest.approx(
        EXPECTED_PROFILE, abs=1e-6
    )
    null_amount_row = rows[2]
    assert (
        null_amount_row.total_amount,
        null_amount_row.std_amount,
        null_amount_row.monthly_amount_cv,
    ) == (0, 0, 0)
    null_features = {
        "mean_amount",
        "median_amount",
        "p90_amount",
        "max_amount",
        "amount_cv",
        "recurring_capable_ratio",
    }
    assert {name for name in FEATURES if null_amount_row[name] is None} == null_features
    assert (rows[3].median_amount, rows[3].amount_cv, rows[3].monthly_amount_cv) == (
        -1,
        None,
        None,
    )
    assert {name for name in FEATURES if rows[None][name] is None} == set(
        STABILITY_FEATURES
    )


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("busy_rows", [0, 20])
def test_hot_card_profiles_match_reference_sql(spark, odd_dir, busy_rows):
    profiles = build_card_profiles(load_enriched(spark, odd_dir), busy_rows=busy_rows)
    assert_same_rows(profiles, run_sql(odd_dir, inputs_sql.CARD_PROFILES))


def test_join_and_filter_apply_to_hot_cards(spark, odd_dir):
    min_amounts = table(
        spark,
        "card_number long, floor long",
        [(1, 0), (1, 5000), (2, 0), (38, 900), (None, 0)],
    )

    def build_profiles(hot_key_threshold):
        payments = CardPayments.of(
            load_enriched(spark, odd_dir), hot_key_threshold
        ).join(min_amounts)
        return payments.transform(
            lambda df: df.filter(f"{AMOUNT_COL} > floor")
        ).profiles([CARD_COL, "floor"])

    assert_same_rows(
        build_profiles(hot_key_threshold=100), build_profiles(hot_key_threshold=10_000)
    )


def test_trailing_profiles_explode_payments_after_single_shuffle(
    spark, small_dir, capsys
):
    plan = get_physical_plan(
        build_trailing_profiles(load_enriched(spark, small_dir), [date(2024, 1, 1)]),
        capsys,
    )
    assert plan.count("hashpartitioning") == 1
    assert plan.index("Generate") < plan.index("Exchange")
    assert "GreaterThanOrEqual(transaction_date,2023-11-01)" in plan


def test_partition_count_scales_with_payment_count(spark, small_dir, monkeypatch):
    payments = load_enriched(spark, small_dir)
    months = [date(2023, 12, 1), date(2024, 3, 1)]
    expected = build_trailing_profiles(payments, months).toArrow()
    monkeypatch.setattr(skew, "TASK_ROWS", payments.count() // 20)
    profiles = build_trailing_profiles(payments, months)
    assert profiles.rdd.getNumPartitions() >= 19
    assert_same_rows(profiles, expected)


def test_ratio_features_match_full_profile(spark, odd_dir):
    full_profiles = run_sql(odd_dir, inputs_sql.CARD_PROFILES)
    assert_same_rows(
        compute_ratio_features(load_enriched(spark, odd_dir)),
        full_profiles.select([*CARD_KEYS, *RATIO_FEATURES]),
    )


@parametrize_skew
@pytest.mark.parametrize("amount_type", ["double", "decimal(18, 2)"])
def test_supports_string_keys_fractional_amounts_and_numeric_flags(
    spark, amount_type, busy_rows
):
    types = {
        CARD_COL: "string",
        "merchant_id": "string",
        AMOUNT_COL: amount_type,
        "tokenized": "tinyint",
    }
    payments = make_enriched_payments(spark, SAMPLE_PAYMENTS).withColumns(
        {name: F.col(name).cast(dtype) for name, dtype in types.items()}
    )
    profile = build_card_profiles(payments, busy_rows=busy_rows).first()
    assert isinstance(profile.total_amount, (float, Decimal))
    assert {name: float(profile[name]) for name in FEATURES} == pytest.approx(
        EXPECTED_PROFILE, abs=1e-6
    )


def test_merchant_join_fans_out_on_duplicate_keys_and_does_not_match_nulls(spark):
    merchants = [*MERCHANTS, (1, "Turkey", True), (None, "Ireland", True)]
    enriched = make_enriched_payments(
        spark, [make_payment(1), make_payment(2, merchant_id=None)], merchants
    ).select(CARD_COL, "merchant_country")
    assert sorted(map(tuple, enriched.collect())) == [
        (1, "Kazakhstan"),
        (1, "Turkey"),
        (2, None),
    ]


def test_conflicting_merchant_column_gets_suffix(spark):
    payments = make_labelled_payments(spark, [make_payment()]).withColumn(
        "merchant_country", F.lit("as delivered")
    )
    row = join_merchants(payments, table(spark, schemas.MERCHANTS, MERCHANTS)).first()
    assert (row.merchant_country, row.merchant_country_merchant) == (
        "as delivered",
        "Kazakhstan",
    )


def test_flags_use_custom_payment_rules(spark):
    rules = PaymentRules(
        home_country="Ireland",
        business_mccs=("5411",),
        weekend_days=(5, 6),
        work_hours=(13, 20),
    )
    row = make_enriched_payments(spark, [make_payment()], rules=rules).first()
    assert (row.is_foreign, row.is_business_mcc, row.is_weekend, row.is_workhour) == (
        1,
        1,
        1,
        0,
    )


def test_every_feature_is_in_exactly_one_family():
    assert sorted(
        name for family in FEATURE_FAMILIES.values() for name in family
    ) == sorted(FEATURES)


def test_unskewed_plan_shuffles_once_and_prunes_leakage_columns(
    spark, small_dir, capsys
):
    plan = get_physical_plan(
        build_card_profiles(load_enriched(spark, small_dir)), capsys
    )
    assert plan.count("hashpartitioning") == 1
    assert "BroadcastHashJoin" in plan
    assert not any(
        term in plan for term in ("card_tier", "bank_name", "merchant_name", "Python")
    )


def test_feature_table_is_sorted_logged_and_overwritten(
    spark, small_dir, odd_dir, tmp_path, caplog
):
    output_dir = tmp_path / "not" / "there"
    card_feature_table(spark, odd_dir, str(output_dir))
    with caplog.at_level(logging.INFO, logger="spendlens"):
        card_feature_table(spark, small_dir, str(output_dir))

    written = pq.read_table(output_dir / PROFILE_TABLE)
    assert_same_rows(written, run_sql(small_dir, inputs_sql.CARD_PROFILES))
    keys = list(
        zip(written["label"].to_pylist(), written[CARD_COL].fill_null(-1).to_pylist())
    )
    assert keys == sorted(keys)
    assert f"Wrote {written.num_rows} profiles with 37 columns" in caplog.text


def test_rebuilding_one_month_preserves_other_snapshots(spark, tmp_path):
    payments = [
        make_payment(when=f"2024-{month:02}-10 12:00:00") for month in (1, 2, 5)
    ]
    before_dir = write_tables(tmp_path / "before", consumer_transactions=payments)
    after_dir = write_tables(
        tmp_path / "after", consumer_transactions=payments + payments[:1]
    )
    output_dir = str(tmp_path / "output")

    assert_same_rows(
        rolling_card_profiles(spark, before_dir, output_dir),
        run_sql(before_dir, profiles_sql.ROLLING_CARD_PROFILES),
    )
    rebuilt = rolling_card_profiles(
        spark, after_dir, output_dir, months=[date(2024, 2, 1)]
    )
    assert dict(rebuilt.select("as_of_month", "tx_count").collect()) == {
        "2024-01": 1,
        "2024-02": 3,
        "2024-05": 1,
    }


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("amount_type", ["bigint", "double"])
def test_as_of_profiles_match_between_timeline_and_fan_out_strategies(
    spark, odd_dir, amount_type
):
    payments = load_enriched(spark, odd_dir, cohorts=[0]).withColumn(
        AMOUNT_COL, F.col(AMOUNT_COL).cast(amount_type)
    )
    cutoffs = (
        Tables(spark, odd_dir).outcomes().withColumnRenamed("contacted_at", CUTOFF_COL)
    )
    fan_out_profiles = build_profiles_as_of(payments, cutoffs, few_cutoffs=999)
    assert_same_rows(
        build_profiles_as_of(payments, cutoffs, few_cutoffs=0), fan_out_profiles
    )
