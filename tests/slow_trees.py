"""Row-by-row reference implementation of tree scoring, used to verify batch scoring."""

from __future__ import annotations

import math

from tests.support import run_sql_definition, to_sorted_rows, run_sql


def chance(margin: float) -> float:
    """Convert log-odds to a probability."""
    return 1 / (1 + math.exp(-margin))


class ReferenceTreeScorer:
    """Score feature rows from the SQL definitions with the models saved in a data directory."""

    def __init__(self, data_dir: str):
        self.folder = data_dir
        saved_models = run_sql(
            data_dir, "SELECT model_name, best_iteration FROM saved_models"
        )
        self.best_iterations = dict(to_sorted_rows(saved_models))
        self.trees: dict[str, dict[int, dict[int, dict]]] = {}
        for node in run_sql(data_dir, "FROM saved_trees").to_pylist():
            model = self.trees.setdefault(node["model_name"], {})
            model.setdefault(node["tree_no"], {})[node["node_no"]] = node
        self.train = run_sql_definition(data_dir, "train_features").to_pylist()
        self.test = run_sql_definition(data_dir, "test_features").to_pylist()
        splits = {
            row[:2]: row[3]
            for row in to_sorted_rows(run_sql_definition(data_dir, "train_val_split"))
        }
        self.validation = [
            row
            for row in self.train
            if splits[row["order_id"], row["product_id"]] == "validation"
        ]

    def used(self, model_name: str, last_tree: int | None = None) -> list[dict]:
        """Return the trees up to ``last_tree``, which defaults to the model's best iteration."""
        last_tree = last_tree or self.best_iterations[model_name] or math.inf
        return [
            tree
            for tree_no, tree in sorted(self.trees.get(model_name, {}).items())
            if tree_no <= last_tree
        ]

    @staticmethod
    def path(tree: dict, row: dict) -> list[dict]:
        """Return the nodes on the row's decision path, starting at the root."""
        visited, node = [], tree[0]
        while node:
            visited.append(node)
            if node["feature"] is None:
                break
            value = row[node["feature"]]
            if value is None:
                go_left = node["missing_left"]
            elif node["categories"] is not None:
                go_left = value in node["categories"]
            else:
                go_left = node["threshold"] is not None and value <= node["threshold"]
            node = tree.get(node["left_no"] if go_left else node["right_no"])
        return visited

    def margin(self, row: dict, model_name: str, last_tree: int | None = None) -> float:
        """Return the predicted log-odds for a row."""
        return sum(
            (
                self.path(tree, row)[-1]["node_value"]
                for tree in self.used(model_name, last_tree)
            ),
            0.0,
        )

    def scored(
        self, rows: list[dict], model_name: str = "current"
    ) -> list[tuple[dict, float]]:
        """Pair each row with its predicted log-odds."""
        return [(row, self.margin(row, model_name)) for row in rows]

    def likeliest(self, k: int) -> list[tuple]:
        """Return the top ``k`` products per 'test' order, with their ranks and probabilities."""
        candidates_by_order: dict[int, list] = {}
        for row, margin in self.scored(self.test):
            candidates_by_order.setdefault(row["order_id"], []).append(
                (-margin, row["product_id"])
            )
        return [
            (order_id, rank, product_id, chance(-neg_margin))
            for order_id, candidates in candidates_by_order.items()
            for rank, (neg_margin, product_id) in enumerate(sorted(candidates)[:k], 1)
        ]
