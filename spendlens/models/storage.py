"""Save and load models with the metadata needed for scoring: feature order, imputation values and scaling."""

from __future__ import annotations

import json
import posixpath
from dataclasses import asdict

import numpy as np
from pyspark.ml.classification import (
    LogisticRegressionModel,
    RandomForestClassificationModel,
)
from pyspark.sql import SparkSession

from spendlens.models.boosting import BoostedModel
from spendlens.models.classifiers import Classifier, PreparedModel
from spendlens.models.forest import Forest, Tree
from spendlens.models.linear import LinearModel
from spendlens.models.preparation import Preparation
from spendlens.models.trees import Trees
from spendlens.runtime import create_small_dataframe
from spendlens.sources import files

_MLLIB_MODEL_CLASSES = {
    cls.__name__: cls
    for cls in (LogisticRegressionModel, RandomForestClassificationModel)
}
_TREE_SCHEMA = "tree int, feature array<smallint>, cut array<tinyint>, left array<int>, share array<float>"


def save_model(
    spark: SparkSession, model: BoostedModel | PreparedModel, path: str
) -> None:
    """Write a model to a directory, overwriting any existing model."""
    if isinstance(model, BoostedModel):
        trees = {name: array.tolist() for name, array in vars(model.trees).items()}
        metadata = {
            "kind": BoostedModel.__name__,
            "features": list(model.features),
            "trees": trees,
        }
    elif isinstance(model.model, Forest):
        forest = model.model
        node_columns = dict(zip(Tree._fields, zip(*forest.trees)))
        trees_df = create_small_dataframe(
            spark, _TREE_SCHEMA, tree=range(len(forest.trees)), **node_columns
        )
        trees_df.write.parquet(posixpath.join(path, "trees"), "overwrite")
        forest_params = {"edges": forest.edges.tolist(), "depth": forest.depth}
        metadata = {
            "kind": Forest.__name__,
            **forest_params,
            **asdict(model.preparation),
        }
    elif isinstance(model.model, LinearModel):
        metadata = {
            "kind": LinearModel.__name__,
            **asdict(model.model),
            **asdict(model.preparation),
        }
    else:
        model.model.write().overwrite().save(posixpath.join(path, "mllib"))
        metadata = {"kind": type(model.model).__name__, **asdict(model.preparation)}
    metadata_df = create_small_dataframe(
        spark, "value string", value=[json.dumps(metadata)]
    )
    metadata_df.write.mode("overwrite").text(posixpath.join(path, "description"))


def model_exists(spark: SparkSession, path: str) -> bool:
    """Return whether a model was fully saved, by checking for its metadata, which is written last."""
    return any(
        name.startswith("part-")
        for name in files.list_names(spark, posixpath.join(path, "description"))
    )


def load_model(spark: SparkSession, path: str) -> Classifier:
    """Load a model written by `save_model`."""
    metadata = json.loads(
        spark.read.text(posixpath.join(path, "description")).first().value
    )
    model_type = metadata.pop("kind")
    if model_type == BoostedModel.__name__:
        trees = Trees(
            **{name: np.array(values) for name, values in metadata["trees"].items()}
        )
        return BoostedModel(metadata["features"], trees)
    if model_type == Forest.__name__:
        table = (
            spark.read.parquet(posixpath.join(path, "trees"))
            .toArrow()
            .sort_by("tree")
            .drop_columns("tree")
        )
        trees = [
            Tree(*(field.values.to_numpy() for field in row))
            for row in zip(*table.columns)
        ]
        model = Forest(np.array(metadata.pop("edges")), trees, metadata.pop("depth"))
    elif model_type == LinearModel.__name__:
        model = LinearModel(metadata.pop("coefficients"), metadata.pop("intercept"))
    else:
        model = _MLLIB_MODEL_CLASSES[model_type].load(posixpath.join(path, "mllib"))
    return PreparedModel(Preparation(**metadata), model)
