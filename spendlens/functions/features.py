"""Helpers for reshaping a profile's feature columns. NaN is treated as a missing value throughout."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from spendlens.columns import FEATURES, RATIO_FEATURES


def feature_value_sql(feature: str) -> str:
    """Return a SQL expression that casts a feature to double and converts NaN to null."""
    return f"nanvl(double(`{feature}`), double(null))"


def unpivot_features(features: Sequence[str] = FEATURES) -> Column:
    """Return a generator expression that unpivots a profile into one ``(feature, value)`` row per feature."""
    pairs = ", ".join(
        f"'{feature}', {feature_value_sql(feature)}" for feature in features
    )
    return F.expr(f"stack({len(features)}, {pairs})").alias("feature", "value")


def feature_array(features: Sequence[str], fill_value: float) -> Column:
    """Assemble the features into an array of doubles, replacing missing values with ``fill_value``."""
    values = ", ".join(
        f"coalesce({feature_value_sql(feature)}, double('{fill_value}'))"
        for feature in features
    )
    return F.expr(f"array({values})")


def behaviour_vector() -> Column:
    """Return a card's 14 ratio features as a vector, with missing values set to 0. Ratios need no scaling."""
    return feature_array(list(RATIO_FEATURES), 0.0)


def arrow_to_matrix(arrays: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert an Arrow column of equal-length arrays to a matrix with one row per array."""
    if isinstance(arrays, pa.ChunkedArray):
        arrays = arrays.combine_chunks()
    return arrays.flatten().to_numpy(zero_copy_only=False).reshape(len(arrays), width)


def matrix_to_arrow(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow column with one array per row."""
    n_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * width, matrix.ravel()
    )
