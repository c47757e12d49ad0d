"""Representation and persistence of boosted-tree models.

A model is stored as one metadata row in ``saved_models`` and one row per node in ``saved_trees``.
Externally trained models use the same schema, so every job supports them too.

Writes are append-only: first the nodes under a new ``version``, then the metadata row that
references it. Readers use the latest metadata row per model name, so an interrupted save never
exposes a partial model.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import astuple, dataclass, field, replace
from datetime import datetime, timezone
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.features.holdout import HoldoutSplitter
from cartcast.features.matrix import ALL_FEATURES, CATEGORICAL_FEATURES, FEATURES
from cartcast.limits import collect_model_rows
from cartcast.operators.reshape import report
from cartcast.sources.schemas import conform_to_schema, get_schema_ddl

CURRENT_MODEL = "current"

_METADATA_SCHEMA = (
    f"{get_schema_ddl('saved_models')}, features array<string>, categorical array<string>, val_size double, "
    "split_seed bigint, split_keys array<string>, version string"
)


class Node(NamedTuple):
    """A decision-tree node; node 0 is the root.

    A row goes left if its ``feature`` value is in ``categories`` or, for a numeric split, is at
    most ``threshold``; a null goes left only if ``missing_left``. Traversal stops at a node that
    has no feature or lacks the selected child, and adds its ``node_value`` to the log-odds.
    """

    tree_no: int
    node_no: int
    feature: str | None = None
    threshold: float | None = None
    categories: Sequence[int] | None = None
    missing_left: bool | None = None
    left_no: int | None = None
    right_no: int | None = None
    node_value: float = 0.0


@dataclass(frozen=True)
class TreeModel:
    """A boosted-tree classifier.

    Attributes:
        nodes: The nodes of all trained trees.
        num_leaves: The maximum number of leaves per tree used in training.
        best_iteration: The last tree used for scoring; None uses all trees.
        features: The feature columns used in training.
        holdout: The holdout split used in training, if known.
        saved_at: When the model was first saved; None if it is unsaved.
    """

    nodes: Sequence[Node]
    num_leaves: int | None = None
    best_iteration: int | None = None
    features: Sequence[str] = FEATURES
    holdout: HoldoutSplitter | None = None
    saved_at: datetime | None = field(default=None, compare=False)

    @property
    def tree_numbers(self) -> list[int]:
        """The numbers of the trees used for scoring, in ascending order."""
        return sorted({node.tree_no for node in self.used_nodes})

    @property
    def used_nodes(self) -> list[Node]:
        """The nodes of the trees up to and including the best iteration."""
        last_tree_no = self.best_iteration
        return [
            node
            for node in self.nodes
            if last_tree_no is None or node.tree_no <= last_tree_no
        ]

    def trees(self) -> list[dict[int, Node]]:
        """Return the trees used for scoring, in order, each as a dict keyed by node number."""
        nodes_by_tree: dict[int, dict[int, Node]] = {
            tree_no: {} for tree_no in self.tree_numbers
        }
        for node in self.used_nodes:
            if node.feature is not None and node.feature not in self.features:
                raise ValueError(
                    f"Tree {node.tree_no} tests the unknown feature {node.feature!r}"
                )
            nodes_by_tree[node.tree_no][node.node_no] = node
        return list(nodes_by_tree.values())

    def with_all_trees(self) -> TreeModel:
        """Return a copy of the model that uses all trees for scoring."""
        return replace(self, best_iteration=None)


def read_nodes(spark: SparkSession, folder: str) -> dict[str, list[Node]]:
    """Read the nodes in ``folder`` by model name, including imported trees without metadata."""
    return _load_nodes(spark, folder, _read_latest_metadata(spark, folder))


def load_models(
    spark: SparkSession, folder: str, name: str | None = None
) -> dict[str, TreeModel]:
    """Load all models in ``folder``, or only ``name`` if given, ordered by save time."""
    metadata_rows = _read_latest_metadata(spark, folder, name)
    nodes_by_model = _load_nodes(spark, folder, metadata_rows, name)
    return {
        row["model_name"]: _build_model(row, nodes_by_model.get(row["model_name"], []))
        for row in metadata_rows
    }


def load_model(
    spark: SparkSession, folder: str, name: str = CURRENT_MODEL
) -> TreeModel:
    """Load the model ``name`` from ``folder``, including its best iteration."""
    models = load_models(spark, folder, name)
    if name not in models:
        raise ValueError(f"There is no saved model {name!r} in {folder}")
    return models[name]


def save_model(
    spark: SparkSession, model: TreeModel, folder: str, name: str = CURRENT_MODEL
) -> None:
    """Save ``model`` with its features and holdout split, superseding any of the same name."""
    save_models(spark, {name: model}, folder)


def save_models(
    spark: SparkSession, models: Mapping[str, TreeModel], folder: str
) -> None:
    """Save several named models atomically; see :func:`save_model`."""
    version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    node_rows = [
        (name, *node, version) for name, model in models.items() for node in model.nodes
    ]
    metadata_rows = [
        (name, *_to_metadata_row(model), version) for name, model in models.items()
    ]
    trees_df = report(
        spark, node_rows, f"{get_schema_ddl('saved_trees')}, version string"
    )
    trees_df.write.parquet(f"{folder}/saved_trees.parquet", mode="append")
    metadata_df = report(spark, metadata_rows, _METADATA_SCHEMA)
    metadata_df.write.parquet(f"{folder}/saved_models.parquet", mode="append")


def get_model_features(nodes: Sequence[Node]) -> tuple[str, ...]:
    """Return the default features plus any optional features that ``nodes`` split on."""
    split_features = {node.feature for node in nodes}
    return tuple(
        name for name in ALL_FEATURES if name in FEATURES or name in split_features
    )


def _filter_by_model_name(df: DataFrame, name: str | None) -> DataFrame:
    return df if name is None else df.where(F.col("model_name") == name)


def _read_latest_metadata(
    spark: SparkSession, folder: str, name: str | None = None
) -> list[dict]:
    """Return the latest metadata row for each model name, oldest model first."""
    rows = collect_model_rows(
        _filter_by_model_name(
            spark.read.parquet(f"{folder}/saved_models.parquet"), name
        )
    )
    latest_by_name = {
        row["model_name"]: row
        for row in sorted(rows, key=lambda r: r.get("version", ""))
    }
    return sorted(
        latest_by_name.values(), key=lambda row: (row["saved_at"], row["model_name"])
    )


def _load_nodes(
    spark: SparkSession, folder: str, metadata_rows: list[dict], name: str | None = None
) -> dict[str, list[Node]]:
    trees_df = _filter_by_model_name(
        spark.read.parquet(f"{folder}/saved_trees.parquet"), name
    )
    if "version" in trees_df.columns:
        version_keys = [
            metadata["version"] + metadata["model_name"] for metadata in metadata_rows
        ]
        trees_df = trees_df.where(F.concat("version", "model_name").isin(version_keys))
    nodes_by_model: dict[str, list[Node]] = {}
    for row in collect_model_rows(conform_to_schema(trees_df, "saved_trees")):
        nodes_by_model.setdefault(row.pop("model_name"), []).append(Node(**row))
    return nodes_by_model


def _to_metadata_row(model: TreeModel) -> tuple:
    categorical = [name for name in model.features if name in CATEGORICAL_FEATURES]
    saved_at = model.saved_at or datetime.now(timezone.utc)
    split_params = astuple(model.holdout) if model.holdout else (None, None, None)
    return (
        model.num_leaves,
        model.best_iteration,
        saved_at,
        model.features,
        categorical,
        *split_params,
    )


def _build_model(metadata: dict, nodes: list[Node]) -> TreeModel:
    """Build a model from stored rows. Externally trained models lack feature and holdout metadata."""
    holdout = None
    if metadata.get("val_size") is not None:
        holdout = HoldoutSplitter(
            metadata["val_size"], metadata["split_seed"], tuple(metadata["split_keys"])
        )
    features = tuple(metadata.get("features") or get_model_features(nodes))
    num_leaves = metadata["num_leaves"]
    best_iteration = metadata["best_iteration"]
    return TreeModel(
        nodes, num_leaves, best_iteration, features, holdout, metadata["saved_at"]
    )
