"""Test that recurring series detection uses a single shuffle and gives the same results for skewed cards."""

from spendlens.operators.habits import find_recurring_series
from spendlens.plans import cohorts_sql
from spendlens.sources.tables import Tables
from tests.support import assert_same_rows, get_physical_plan, run_sql


def test_unskewed_charges_are_aggregated_only_after_single_shuffle(
    spark, small_dir, capsys
):
    plan_tree = get_physical_plan(
        find_recurring_series(Tables(spark, small_dir).payments()), capsys
    ).split("\n\n")[0]
    assert plan_tree.count("Exchange") == 1
    assert plan_tree.rindex("HashAggregate") < plan_tree.index("Exchange")


def test_series_for_skewed_cards_match_reference_sql(spark, small_dir):
    series = find_recurring_series(
        Tables(spark, small_dir).payments(), busy_rows=30
    ).toArrow()
    assert series.num_rows > 0
    assert_same_rows(series, run_sql(small_dir, cohorts_sql.RECURRING_PAYMENT_SERIES))
