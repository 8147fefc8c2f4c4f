"""Tests for train/test splits, folds, imputation, standardization and class weights."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from spendlens.columns import CARD_COL, CARD_KEYS, FEATURES
from spendlens.models.preparation import (
    BALANCED_WEIGHT_COL,
    BOOSTING_WEIGHT_COL,
    Preparation,
    prepare_training_data,
)
from spendlens.models.splits import (
    assign_card_folds,
    assign_stratified_folds,
    stratified_split,
)
from spendlens.plans import inputs_sql
from spendlens.plans.preparation import (
    feature_standardization,
    median_imputation,
    stratified_card_split,
)
from tests.support import (
    assert_same_rows,
    make_synthetic_profiles,
    run_jobs,
    run_sql,
    table,
    to_pandas,
)

pytestmark = pytest.mark.usefixtures("many_partitions")


def cards(spark, num_consumers, num_businesses):
    return spark.range(num_consumers + num_businesses).selectExpr(
        f"id AS {CARD_COL}", f"int(id >= {num_consumers}) AS label"
    )


def counts(df, column):
    return {
        (label, value): count
        for label, value, count in df.groupBy("label", column).count().collect()
    }


def test_split_is_exact_per_class_and_uniform_over_card_numbers(spark):
    split = stratified_split(cards(spark, 80_000, 25_000))
    expected = {
        (0, "test"): 16_000,
        (0, "train"): 64_000,
        (1, "test"): 5_000,
        (1, "train"): 20_000,
    }
    assert counts(split, "split") == expected
    bucket_counts = (
        split.where("split = 'test'")
        .groupBy(F.expr(f"{CARD_COL} div 5000"))
        .count()
        .collect()
    )
    assert all(880 < row["count"] < 1120 for row in bucket_counts)


def test_split_rounds_test_size_to_nearest_for_small_classes(spark):
    assert counts(stratified_split(cards(spark, 3, 2)), "split") == {
        (0, "test"): 1,
        (0, "train"): 2,
        (1, "train"): 2,
    }


def test_split_depends_on_seed_not_partitioning(spark):
    profiles = cards(spark, 400, 100)
    split = stratified_split(profiles)
    assert_same_rows(
        stratified_split(
            profiles.repartition(3).sortWithinPartitions(F.desc(CARD_COL))
        ),
        split,
    )
    assert not stratified_split(profiles, seed=1).exceptAll(split).isEmpty()


def test_remainder_rows_are_assigned_to_first_folds(spark):
    folds = assign_stratified_folds(cards(spark, 101, 1), 3)
    assert counts(folds, "fold") == {(0, 0): 34, (0, 1): 34, (0, 2): 33, (1, 0): 1}


def test_card_has_same_fold_under_both_labels(spark):
    folds = to_pandas(
        assign_card_folds(cards(spark, 1000, 0).union(cards(spark, 0, 1000)), 5)
    )
    assert (folds.groupby(CARD_COL)["fold"].nunique() == 1).all()
    assert folds["fold"].value_counts(normalize=True).between(0.15, 0.25).all()


def test_imputation_and_scaling_match_hand_computed_values(spark):
    rows = [(value, 0.1, None) for value in (1.0, 2.0, 3.0, 10.0, None)] + [
        (float("nan"), None, None)
    ]
    train_df = table(spark, "gaps double, constant double, empty double", rows)
    preprocessor = Preparation.learn(train_df, train_df.columns)
    imputed = np.array([1, 2, 3, 10, 2.5, 2.5])
    assert preprocessor.fill_value == (2.5, 0.1, 0.0)
    assert preprocessor.center == (pytest.approx(imputed.mean()), 0.1, 0.0)
    assert preprocessor.scale == (pytest.approx(imputed.std()), 1.0, 1.0)


@pytest.mark.parametrize(
    "weighting, expected",
    [
        (BALANCED_WEIGHT_COL, {0: 0.65625, 1: 2.1}),
        (BOOSTING_WEIGHT_COL, {0: 1, 1: 3.2}),
        (None, {0: 1, 1: 1}),
    ],
)
def test_training_data_includes_class_weights(spark, weighting, expected):
    train_df = prepare_training_data(cards(spark, 64, 20), F.array(CARD_COL), weighting)
    assert dict(
        train_df.select("label", "weight").distinct().collect()
    ) == pytest.approx(expected)


def test_empty_training_data_raises(spark):
    with pytest.raises(ValueError, match="no rows"):
        prepare_training_data(cards(spark, 0, 0), F.array(CARD_COL), None)


def test_preprocessing_jobs_fit_on_train_split_only(spark, odd_dir):
    keys = [*CARD_KEYS, "feature"]
    split, *results = run_jobs(
        spark,
        odd_dir,
        stratified_card_split,
        median_imputation,
        feature_standardization,
    )
    for _, class_rows in split.groupby("label"):
        assert set(class_rows["class_size"]) == {len(class_rows)}
        assert (
            set(class_rows["test_size"])
            == {round(len(class_rows) / 5)}
            == {(class_rows["split"] == "test").sum()}
        )

    profiles = to_pandas(run_sql(odd_dir, inputs_sql.CARD_PROFILES))
    expected = profiles.melt(list(CARD_KEYS), FEATURES, "feature", "raw_value")
    expected = expected.merge(split, on=list(CARD_KEYS), how="outer").sort_values(
        keys, ignore_index=True
    )

    def get_train_stat(column, statistic):
        return expected["feature"].map(
            expected[expected["split"] == "train"]
            .groupby("feature")[column]
            .agg(statistic)
        )

    expected["fill_value"] = get_train_stat("raw_value", "median")
    expected["value"] = expected["raw_value"].fillna(expected["fill_value"])
    expected["center"], expected["scale"] = get_train_stat(
        "value", "mean"
    ), get_train_stat("value", lambda values: values.std(ddof=0) or 1)
    expected["z"] = (expected["value"] - expected["center"]) / expected["scale"]
    for result in results:
        actual = result.sort_values(keys, ignore_index=True)
        assert actual[[*keys, "split"]].equals(expected[[*keys, "split"]])
        numeric_cols = actual.columns.drop([*keys, "split"])
        np.testing.assert_allclose(
            actual[numeric_cols], expected[numeric_cols], rtol=1e-9, atol=1e-9
        )


@pytest.mark.parametrize("count", [0, 2, 3_000])
def test_out_of_fold_preprocessors_match_separate_fits_on_other_folds(spark, count):
    edge_case_exprs = {
        "by_fold": "b + 10 * fold",
        "in_one_fold": "if(fold = 0, a, NULL)",
        "constant_elsewhere": "if(fold = 1, 1e12 * a, 0.1D)",
        "narrow": "if(b < 0.1, double('NaN'), -1e6 - a)",
    }
    folds_df = assign_card_folds(make_synthetic_profiles(spark, count), 3).withColumns(
        {name: F.expr(sql) for name, sql in edge_case_exprs.items()}
    )
    features = ["a", "c", *edge_case_exprs]
    for fold, actual in zip(
        range(3), Preparation.learn_out_of_fold(folds_df, 3, features), strict=True
    ):
        expected = Preparation.learn(folds_df.where(F.col("fold") != fold), features)
        assert (actual.features, actual.fill_value) == (
            expected.features,
            expected.fill_value,
        )
        np.testing.assert_allclose(
            [actual.center, actual.scale], [expected.center, expected.scale], rtol=1e-6
        )
