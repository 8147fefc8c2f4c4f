"""Tests for input schema validation, output tables and the shared folder."""

from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from spendlens.columns import AMOUNT_COL
from spendlens.plans import audits, inputs_sql, profiles
from spendlens.runtime import map_concurrently, resolve_output_folder, get_shared_folder
from spendlens.sources.schemas import SchemaError
from spendlens.sources.tables import Tables
from spendlens.streaming.cards import stream_current_scores
from tests.odd_tables import make_payment, write_tables
from tests.support import assert_same_rows, run_sql, table

KEY_VALUE_SCHEMA = "key long, value string"


def write_modified_tables(tmp_path, table_name, transform):
    data_dir = write_tables(
        tmp_path,
        consumer_transactions=[make_payment()],
        business_transactions=[make_payment()],
    )
    path = tmp_path / f"{table_name}.parquet"
    pq.write_table(transform(pq.read_table(path)), path)
    return data_dir


def make_column_caster(column, data_type):
    return lambda tbl: tbl.drop_columns(column).append_column(
        column, tbl[column].cast(data_type)
    )


@pytest.mark.parametrize(
    "name, column",
    [("business_transactions", "mcc"), ("merchants", "recurring_capable")],
)
def test_missing_column_error_includes_table_and_column(spark, tmp_path, name, column):
    data_dir = write_modified_tables(
        tmp_path, name, lambda tbl: tbl.drop_columns(column)
    )
    with pytest.raises(SchemaError, match=f"{name}.*{column}"):
        profiles.card_feature_table(spark, data_dir)


def test_stream_validates_existing_files_and_allows_empty_source(spark, tmp_path):
    data_dir = write_modified_tables(
        tmp_path, "consumer_transactions", lambda tbl: tbl.drop_columns("channel")
    )
    with pytest.raises(SchemaError, match="channel"):
        Tables(spark, data_dir).payment_stream()
    (tmp_path / "fresh" / "legacy_scores.parquet").mkdir(parents=True)
    assert stream_current_scores(spark, str(tmp_path / "fresh")).count() == 0


def test_rejects_numeric_mcc_because_leading_zeros_are_lost(spark, tmp_path):
    data_dir = write_modified_tables(
        tmp_path, "consumer_transactions", make_column_caster("mcc", pa.int32())
    )
    with pytest.raises(SchemaError, match="mcc is int"):
        profiles.transaction_enrichment(spark, data_dir)


@pytest.mark.parametrize(
    "change",
    [
        lambda tbl: tbl.drop_columns(["bank_name", "received_at"]),
        make_column_caster(AMOUNT_COL, pa.float64()),
    ],
)
def test_enrichment_accepts_schemas_rejected_by_validation(spark, tmp_path, change):
    data_dir = write_modified_tables(tmp_path, "consumer_transactions", change)
    assert profiles.transaction_enrichment(spark, data_dir).count() == 2
    with pytest.raises(SchemaError):
        audits.transaction_validation(spark, data_dir)


def test_union_of_clean_and_quarantined_rows_equals_input(spark, odd_dir, tmp_path):
    audits.transaction_validation(spark, odd_dir, str(tmp_path))
    clean_df, quarantine_df = (
        spark.read.parquet(str(tmp_path / name)) for name in ("clean", "quarantine")
    )
    assert quarantine_df.filter("status = 'ok'").isEmpty()
    assert_same_rows(
        clean_df.union(quarantine_df.drop("status")),
        run_sql(odd_dir, inputs_sql.PAYMENTS),
    )


def test_default_output_folders_are_unique_and_under_checkpoint_dir(spark):
    first_path, second_path = (
        resolve_output_folder(spark, None, "job") for _ in range(2)
    )
    assert first_path != second_path
    assert spark.conf.get("spark.checkpoint.dir") in first_path


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=sc, conf={}))


def test_map_concurrently_preserves_order_and_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("team", "cards")
    results = map_concurrently(
        spark, lambda item: (item, sc.getLocalProperty("team")), range(9)
    )
    assert results == [(item, "cards") for item in range(9)]
