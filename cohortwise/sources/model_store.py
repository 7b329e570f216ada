"""Save and load models."""

from collections.abc import Sequence
from itertools import groupby
from operator import itemgetter

from pyspark.ml import PipelineModel, Transformer
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from cohortwise.models.trees import (
    MAX_TREE_NODES,
    Node,
    TreeEnsembleModel,
    check_node_count,
)
from cohortwise.sources.files import exists
from cohortwise.sources.tables import read_as

SERVED_MODEL = "served"

# Models in a tree table that average their leaf values. All others sum them as log-odds.
AVERAGED_MODELS = ("forest",)


def save_model(model: Transformer, path: str, overwrite: bool = False) -> None:
    """Save a fitted model or pipeline, with its feature names, as a Spark ML ``PipelineModel``."""
    writer = (
        model if isinstance(model, PipelineModel) else PipelineModel([model])
    ).write()
    (writer.overwrite() if overwrite else writer).save(path)


def load_tree_models(
    spark: SparkSession, path: str, names: Sequence[str] | None = None
) -> dict[str, TreeEnsembleModel]:
    """Load the named models (all by default) from a table with one row per tree."""
    table = read_as(spark, path, "model_trees")
    if names is not None:
        table = table.where(F.col("model_name").isin(*names))
    nodes = (
        table.select(
            "model_name", "tree_key", F.posexplode("nodes").alias("position", "node")
        )
        .select("model_name", "tree_key", "position", "node.*")
        .limit(MAX_TREE_NODES + 1)
        .toArrow()
    )
    check_node_count(len(nodes))

    trees_by_model: dict[str, list[list[Node]]] = {}
    rows = sorted(zip(*nodes.to_pydict().values()), key=itemgetter(0, 1, 2))
    for (name, _), tree_rows in groupby(rows, key=itemgetter(0, 1)):
        trees_by_model.setdefault(name, []).append(
            [Node(*row[3:]) for row in tree_rows]
        )
    if missing_names := sorted(set(names or ()) - set(trees_by_model)):
        raise ValueError(f"{path} holds no model named {', '.join(missing_names)}")
    return {
        name: TreeEnsembleModel(
            features=sorted({node.feature for tree in trees for node in tree} - {None}),
            trees=trees,
            averaged=name in AVERAGED_MODELS,
        )
        for name, trees in trees_by_model.items()
    }


def load_model(spark: SparkSession, path: str, name: str = SERVED_MODEL) -> Transformer:
    """Load a model saved by :func:`save_model`, or the model ``name`` from a tree table."""
    if exists(spark, f"{path}/metadata"):
        return PipelineModel.load(path)
    return load_tree_models(spark, path, [name])[name]
