"""Test helpers for comparing tables, and brute-force reference implementations of the metrics."""

from contextlib import contextmanager
from functools import partial
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spendlens.models.settings import BoostingSettings, ForestSettings, ModelSettings
from spendlens.runtime import map_concurrently
from spendlens.sources import files

# Small models for job integration tests. The default settings are tested separately.
FAST_MODEL_SETTINGS = ModelSettings(
    forest=ForestSettings(trees=20, depth=6),
    boosting=BoostingSettings(max_rounds=20, fallback_rounds=25),
)


def table(spark, schema, rows) -> DataFrame:
    """Create a DataFrame from tuples or dicts."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_sql(data_dir, statement) -> pa.Table:
    """Run a DuckDB statement against the Parquet tables in a directory."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def to_pandas(data) -> pd.DataFrame:
    """Convert to pandas, filling null card numbers with -1 so the column remains an integer join key."""
    data = data.toArrow() if isinstance(data, DataFrame) else data
    if "card_number" in data.column_names and pa.types.is_integer(
        data["card_number"].type
    ):
        data = data.set_column(
            data.column_names.index("card_number"),
            "card_number",
            data["card_number"].fill_null(-1),
        )
    return data.to_pandas()


def run_jobs(spark, data_dir, *jobs) -> list[pd.DataFrame]:
    """Run jobs concurrently and return their results as pandas DataFrames."""
    return map_concurrently(spark, lambda job: to_pandas(job(spark, data_dir)), jobs)


def with_fast_settings(job, **options):
    """Return the job configured with `FAST_MODEL_SETTINGS`."""
    return partial(job, settings=FAST_MODEL_SETTINGS, **options)


def assert_same_rows(actual, expected) -> None:
    """Assert that two tables have the same schema and rows, ignoring row order and rounding error in doubles."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    double_columns = [
        field.name for field in actual.schema if field.type == pa.float64()
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=double_columns.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if name in double_columns:
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name], expected[name], rtol=1e-9, atol=1e-10, err_msg=name
            )
        else:
            assert actual[name].equals(expected[name]), name


def read_output_text(output_dir) -> str:
    """Concatenate the part files of a Spark output directory in filename order."""
    return "".join(
        part.read_text(encoding="utf-8")
        for part in sorted(Path(output_dir).glob("part-*"))
    )


@contextmanager
def stopping_before(marker):
    """Inject and expect a failure after a job writes a batch but before it writes the commit marker."""
    original_touch = files.touch

    def touch_or_fail(spark, path):
        if marker in path:
            raise OSError("stopped for the test")
        original_touch(spark, path)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped for the test"
    ):
        patch.setattr(files, "touch", touch_or_fail)
        yield


def get_file_mtimes(directory):
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def get_physical_plan(df: DataFrame, capsys) -> str:
    """Return the formatted physical plan as text."""
    df.explain("formatted")
    return capsys.readouterr().out


def roc_auc(labels, scores) -> float:
    """Compute ROC AUC as the fraction of correctly ranked positive-negative pairs, counting ties as half."""
    labels = np.asarray(labels, dtype=bool)
    scores = np.asarray(scores)
    return float((np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2)


def average_precision(labels, scores) -> float:
    """Compute the mean precision, using each positive example's score as a threshold."""
    labels = np.asarray(labels, dtype=bool)
    scores = np.asarray(scores)
    predicted_positive = scores >= scores[labels][:, None]
    return float(
        (
            (predicted_positive & labels).sum(axis=1) / predicted_positive.sum(axis=1)
        ).mean()
    )


def make_synthetic_profiles(spark, num_rows) -> DataFrame:
    """Generate profiles where ``a`` and ``b`` predict a noisy label and ``c`` is uninformative, with some nulls."""
    random_exprs = (
        f"pmod(xxhash64(id, '{name}'), 1000) / 1000 AS {name}"
        for name in ("a", "b", "c", "noise")
    )
    df = spark.range(num_rows).selectExpr("id AS card_number", *random_exprs)
    return df.selectExpr(
        "card_number",
        "int(a + b + noise / 2 > 1.5) AS label",
        "a",
        "b",
        "if(c < 0.9, c, NULL) AS c",
    )
