"""Test that the mergeable profile state stays exact for skewed cards and is never reshuffled."""

from itertools import accumulate

from pyspark.sql import functions as F

from spendlens.plans import inputs_sql
from spendlens.plans.inputs import load_enriched
from spendlens.plans.ledger import PAYMENTS_PER_BUCKET, ProfileStateStore
from spendlens.runtime import checkpoint
from spendlens.sources.buckets import BucketSpec
from spendlens.sources.deliveries import compute_fingerprints
from tests.support import assert_same_rows, run_sql, table


def check_shuffles_for_scans(df):
    """Return one flag per shuffle in the physical plan, indicating whether its subtree contains a file scan."""

    def walk(node):
        if node.nodeName() == "Exchange":
            yield "FileScan" in node.treeString()
        for index in range(node.children().size()):
            yield from walk(node.children().apply(index))

    plan = df._jdf.queryExecution().executedPlan()
    return list(
        walk(plan.initialPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan)
    )


def test_profiles_stay_exact_when_cards_exceed_skew_threshold(spark, odd_dir, tmp_path):
    enriched = load_enriched(spark, odd_dir)
    store = ProfileStateStore(str(tmp_path), enriched, busy_rows=20)
    batch_col = F.pmod(F.xxhash64("transaction_timestamp"), F.lit(3))
    latest_profiles = {}
    for batch_id in (0, 1, 1, 2):
        updated_profiles = store.record(
            batch_id, enriched.filter(batch_col == batch_id)
        )
        latest_profiles |= {row[:2]: row for row in updated_profiles.collect()}
    assert_same_rows(
        table(spark, updated_profiles.schema, latest_profiles.values()),
        run_sql(odd_dir, inputs_sql.CARD_PROFILES),
    )
    summaries = spark.read.parquet(str(tmp_path / "summaries"))
    assert (
        summaries.filter("tallied").count() > 10
        and summaries.agg(F.max(F.size("amounts"))).first()[0] <= 20
    )


def test_only_new_batch_is_shuffled(spark, small_dir, tmp_path, monkeypatch):
    enriched = checkpoint(load_enriched(spark, small_dir))
    original_write = BucketSpec.write
    shuffles = []

    def write_and_record_shuffles(bucket_spec, bucketed_df, *args):
        shuffles.append(check_shuffles_for_scans(bucketed_df))
        original_write(bucket_spec, bucketed_df, *args)

    monkeypatch.setattr(BucketSpec, "write", write_and_record_shuffles)
    store = ProfileStateStore(str(tmp_path), enriched)
    for batch_id in range(3):
        profiles = store.record(batch_id, enriched)
    assert shuffles == [[False]] * 3 and check_shuffles_for_scans(profiles) == []
    assert profiles.agg(F.sum("tx_count")).first()[0] == 3 * enriched.count()


def test_bucket_count_is_set_from_expected_payments_only_on_creation(
    spark, small_dir, tmp_path
):
    enriched = load_enriched(spark, small_dir)
    for num_buckets in (30, 50):
        ProfileStateStore(
            str(tmp_path), enriched, expected_payments=num_buckets * PAYMENTS_PER_BUCKET
        )
        assert BucketSpec.of_folder(spark, str(tmp_path), "card_number").count == 30


def test_fingerprint_ignores_row_order_but_not_duplicates_or_null_position(spark):
    def fingerprint(*rows):
        return compute_fingerprints(table(spark, "a int, b int", rows), F.lit("all"))[
            "all"
        ]

    assert fingerprint((1, 2), (3, 4)) == fingerprint((3, 4), (1, 2))
    assert (
        len(
            {
                fingerprint((1, None)),
                fingerprint((None, 1)),
                fingerprint((1, None), (1, None)),
            }
        )
        == 3
    )
