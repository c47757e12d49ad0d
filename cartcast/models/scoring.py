"""Score a feature matrix with a tree model, without a shuffle.

Each Arrow batch is evaluated with NumPy by splitting its row indices at every tree node. Set
``COMPILE_TREES`` in the session config to make :func:`score` use compiled trees instead.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartcast.functions.metrics import sigmoid
from cartcast.models.compiled import with_compiled_margin
from cartcast.models.ensemble import Node, TreeModel

COMPILE_TREES = "spark.cartcast.compileTrees"

_Tree = Mapping[int, Node]
_Batch = Mapping[str, np.ndarray]


def margin(model: TreeModel, base_margin: Column | None = None) -> Column:
    """Return the log-odds from the trees up to the best iteration, plus any ``base_margin``."""

    def sum_margins(trees: list[_Tree], batch: _Batch, num_rows: int) -> np.ndarray:
        values = (_predict_tree(tree, batch, num_rows) for tree in trees)
        return sum(values, batch.get("start", np.zeros(num_rows)))

    return _apply_batch_udf(
        model,
        sum_margins,
        "double",
        **({} if base_margin is None else {"start": base_margin}),
    )


def staged_margins(model: TreeModel, base_margin: Column | None = None) -> Column:
    """Return an array of cumulative log-odds, with one entry for each of ``model.tree_numbers``.

    The sums start from ``base_margin``, the log-odds of any earlier trees.
    """

    def accumulate_margins(
        trees: list[_Tree], batch: _Batch, num_rows: int
    ) -> np.ndarray:
        values = [
            batch["start"],
            *(_predict_tree(tree, batch, num_rows) for tree in trees),
        ]
        return np.cumsum(values, axis=0)[1:]

    base_margin = F.lit(0.0) if base_margin is None else base_margin
    return _apply_batch_udf(
        model, accumulate_margins, "array<double>", start=base_margin
    )


def feature_contributions(model: TreeModel) -> Column:
    """Return an array of log-odds contributions by ``model.features``, relative to root values."""

    def compute_contributions(
        trees: list[_Tree], batch: _Batch, num_rows: int
    ) -> np.ndarray:
        contributions = {name: np.zeros(num_rows) for name in batch}
        for tree in trees:
            for node, child, row_idx in _traverse_tree(tree, batch, num_rows):
                if child is not None:
                    contributions[node.feature][row_idx] += (
                        child.node_value - node.node_value
                    )
        return np.array(list(contributions.values()))

    return _apply_batch_udf(model, compute_contributions, "array<double>")


def score(matrix: DataFrame, model: TreeModel) -> DataFrame:
    """Add each row's ``margin`` (log-odds) and ``pred`` (purchase probability)."""
    if matrix.sparkSession.conf.get(COMPILE_TREES, "false").lower() == "true":
        scored = with_compiled_margin(matrix, model)
    else:
        scored = matrix.withColumn("margin", margin(model))
    return scored.withColumn("pred", sigmoid("margin"))


def _apply_batch_udf(
    model: TreeModel,
    batch_fn: Callable[[list[_Tree], _Batch, int], np.ndarray],
    kind: str,
    **extra_inputs: Column,
) -> Column:
    """Apply ``batch_fn`` as an Arrow UDF with return type ``kind``.

    A 2-D result must have one column per input row and is returned as an array column.
    """
    inputs = {
        name: F.expr(f"double(`{name}`)") for name in model.features
    } | extra_inputs
    names = list(inputs)
    trees = [
        {n: _with_sorted_categories(node) for n, node in tree.items()}
        for tree in model.trees()
    ]

    def apply(*columns: pa.Array) -> pa.Array:
        values = (column.to_numpy(zero_copy_only=False) for column in columns)
        num_rows = len(columns[0])
        result = batch_fn(trees, dict(zip(names, values)), num_rows)
        if result.ndim == 1:
            return pa.array(result)
        return pa.ListArray.from_arrays(
            np.arange(num_rows + 1) * len(result), result.T.ravel()
        )

    return F.arrow_udf(apply, kind)(*inputs.values())


def _with_sorted_categories(node: Node) -> Node:
    """Return the node with sorted categories and a trailing NaN sentinel that matches no value."""
    if node.categories is None:
        return node
    return node._replace(
        categories=np.sort(np.array([*node.categories, None], dtype=float))
    )


def _goes_left(node: Node, values: np.ndarray) -> np.ndarray:
    if node.categories is not None:
        left_mask = node.categories[node.categories.searchsorted(values)] == values
    else:
        left_mask = values <= (np.nan if node.threshold is None else node.threshold)
    return left_mask | np.isnan(values) if node.missing_left else left_mask


def _traverse_tree(
    tree: _Tree, batch: _Batch, num_rows: int
) -> Iterator[tuple[Node, Node | None, np.ndarray]]:
    """Yield ``(node, child, row_idx)`` per step; ``child`` is None for rows ending at ``node``."""
    stack = [(tree[0], np.arange(num_rows), 0)] if 0 in tree else []
    while stack:
        node, row_idx, depth = stack.pop()
        if depth > len(tree):
            raise ValueError(f"Tree {node.tree_no} has a cycle")
        if node.feature is None:
            yield node, None, row_idx
            continue
        left_mask = _goes_left(node, batch[node.feature].take(row_idx))
        for child_no, mask in (node.left_no, left_mask), (node.right_no, ~left_mask):
            child_row_idx = row_idx.compress(mask)
            if child_row_idx.size:
                child = tree.get(child_no)
                yield node, child, child_row_idx
                if child is not None:
                    stack.append((child, child_row_idx, depth + 1))


def _predict_tree(tree: _Tree, batch: _Batch, num_rows: int) -> np.ndarray:
    values = np.zeros(num_rows)
    for node, child, row_idx in _traverse_tree(tree, batch, num_rows):
        if child is None:
            values[row_idx] = node.node_value
    return values
