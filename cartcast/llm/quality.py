"""An interpretable rule-based quality classifier (RuleFit; Friedman and Popescu, 2008).

A random forest of shallow trees is trained on text statistics. Each decision path becomes a
candidate rule, L1-regularized logistic regression selects a sparse subset of the rules, and the
selected rules are compiled into a single Spark column expression.
"""

from __future__ import annotations

import json
import operator
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartcast.limits import collect_model_rows
from cartcast.llm.batches import temp_column_name, with_struct_fields
from cartcast.llm.corpus import clean_labels, sample_texts
from cartcast.llm.logistic import fit_logistic
from cartcast.llm.text_statistics import STATISTICS, text_statistics
from cartcast.operators.partitioning import checkpoint_deterministically
from cartcast.workspace import resolve_job_folder, scratch_table

MAX_TRAINING_ROWS = 50_000

_RULES_SCHEMA = (
    "array<struct<weight double, "
    "tests array<struct<statistic string, above boolean, threshold double>>>>"
)


class Condition(NamedTuple):
    """A threshold predicate on one statistic: ``>`` if ``above`` is true, otherwise ``<=``."""

    statistic: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"

    def holds(
        self, statistics: Column | Mapping[str, np.ndarray]
    ) -> Column | np.ndarray:
        """Evaluate the condition on a struct column or a mapping of statistic names to arrays."""
        value = statistics[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """A quality model whose log-odds are ``intercept`` plus the weights of all matching rules."""

    intercept: float
    weights: Mapping[Rule, float]

    def __str__(self) -> str:
        rule_lines = (
            f"{w:+.2f} if {' and '.join(map(str, rule))}"
            for rule, w in self.weights.items()
        )
        return "\n".join([f"{self.intercept:+.2f}", *rule_lines])

    def compile(self, statistics: Column) -> Column:
        """Build a native expression for the probability of good quality from a statistics struct.

        The expression iterates over a literal array of rules. Inlining the rules would generate a
        single method with hundreds of branches, which executors compile using off-heap memory.
        """
        statistic_names = sorted(
            {condition.statistic for rule in self.weights for condition in rule}
        )
        rule_dicts = [
            {"weight": weight, "tests": [condition._asdict() for condition in rule]}
            for rule, weight in self.weights.items()
        ]
        rules = F.from_json(F.lit(json.dumps(rule_dicts)), _RULES_SCHEMA)

        def compute_log_odds(values: Column) -> Column:
            def is_satisfied(condition: Column) -> Column:
                return (
                    values[condition["statistic"]] > condition["threshold"]
                ) == condition["above"]

            def add_rule_weight(acc: Column, rule: Column) -> Column:
                return acc + rule["weight"] * F.forall(
                    rule["tests"], is_satisfied
                ).cast("int")

            return F.aggregate(rules, F.lit(float(self.intercept)), add_rule_weight)

        map_args = (
            arg for name in statistic_names for arg in (F.lit(name), statistics[name])
        )
        statistics_map = F.create_map(*map_args).cast("map<string, double>")
        # Passing the map as a lambda argument builds it once per row instead of once per condition.
        return 1 / (
            1 + F.exp(-F.transform(F.array(statistics_map), compute_log_odds)[0])
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` from 0 to 1, computed on each full ``text`` without a shuffle.

        Null texts are scored as empty strings, and identical texts get identical scores. All rows
        and columns are preserved, except that an existing ``score`` column is overwritten.
        """
        statistics_col = temp_column_name()
        docs = docs.withColumn(statistics_col, text_statistics())
        return docs.withColumn("score", self.compile(F.col(statistics_col))).drop(
            statistics_col
        )


def fit_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    num_trees: int = 50,
    max_depth: int = 4,
    l1_penalty: float = 0.5,
    seed: int = 42,
) -> RuleEnsemble:
    """Fit rules on ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``label``).

    Args:
        docs: The training documents. Features are derived from the text only.
        labels: 1 for good and 0 for bad. Other rows are ignored, and conflicts resolve to 1.
        max_rows: Maximum size of the labelled sample, which is selected by id hash.
        num_trees: Number of trees used to generate candidate rules.
        max_depth: Maximum tree depth, and therefore the maximum number of conditions per rule.
        l1_penalty: Lasso penalty per unit of weight, in nats of the summed log loss.
        seed: Random seed for the forest.

    Training rows are deduplicated on their statistics and label. If only one class is present, the
    model has no rules. If there are no labels, every score is 0.5.
    """
    sample = sample_texts(docs, clean_labels(labels), max_rows)
    sample = (
        with_struct_fields(sample, text_statistics())
        .select("label", *STATISTICS)
        .distinct()
    )
    sample = scratch_table(sample.orderBy(F.xxhash64(*sample.columns)).limit(max_rows))
    table = sample.toArrow()
    columns = {name: table[name].to_numpy() for name in table.column_names}
    n_positive = columns["label"].sum()
    n_rows = len(table)
    forest = RandomForestClassifier(
        numTrees=num_trees,
        maxDepth=max_depth,
        maxBins=128,
        featureSubsetStrategy="0.5",
        seed=seed,
    )
    rules = set()
    if 0 < n_positive < n_rows:
        rules = set(
            extract_tree_paths(
                forest, checkpoint_deterministically(sample, sample.columns, n_rows)
            )
        )
    if not rules:
        return RuleEnsemble(
            float(np.log((n_positive + 0.5) / (n_rows - n_positive + 0.5))), {}
        )
    return _select_rules(
        sorted(rules, key=lambda rule: (len(rule), rule)), columns, l1_penalty
    )


def _evaluate_rule(
    rule: Rule, statistics: Column | Mapping[str, np.ndarray]
) -> Column | np.ndarray:
    return reduce(operator.and_, (condition.holds(statistics) for condition in rule))


def extract_tree_paths(
    forest: RandomForestClassifier, sample: DataFrame
) -> Iterator[Rule]:
    """Fit the forest and yield the decision path to each non-root node as a rule."""
    spark = sample.sparkSession
    training_df = sample.select(
        "label", array_to_vector(F.array(*STATISTICS)).alias("features")
    )
    model_path = resolve_job_folder(spark, "quality_forest")
    forest.fit(training_df).save(model_path)
    nodes = spark.read.parquet(f"{model_path}/data").toDF("tree", "node")
    nodes = nodes.select(
        "tree", "node.id", "node.leftChild", "node.rightChild", "node.split.*"
    )
    paths: dict[tuple[int, int], Rule] = {}
    # A parent's id is lower than its children's, so sorting by id visits parents first.
    for node in sorted(
        collect_model_rows(nodes.where("leftChild >= 0")), key=lambda n: n["id"]
    ):
        statistic = STATISTICS[node["featureIndex"]]
        threshold = node["leftCategoriesOrThreshold"][0]
        prefix = paths.get((node["tree"], node["id"]), ())
        for child, above in ("leftChild", False), ("rightChild", True):
            paths[node["tree"], node[child]] = rule = (
                *prefix,
                Condition(statistic, above, threshold),
            )
            yield tuple(sorted(rule))


def _select_rules(
    rules: list[Rule], sample: Mapping[str, np.ndarray], l1_penalty: float
) -> RuleEnsemble:
    """Select rules with a lasso fit. If several rules match the same rows, use only the first."""
    rules_by_mask: dict[bytes, Rule] = {}
    for rule in rules:
        rules_by_mask.setdefault(
            np.packbits(_evaluate_rule(rule, sample)).tobytes(), rule
        )
    rules = list(rules_by_mask.values())

    # Aggregate rows that match the same set of rules into one weighted row.
    matches = np.packbits(
        np.column_stack([_evaluate_rule(rule, sample) for rule in rules]), axis=1
    )
    patterns, pattern_ids = np.unique(matches, axis=0, return_inverse=True)
    features = np.unpackbits(patterns, axis=1, count=len(rules)).astype(float)
    totals = np.bincount(pattern_ids)
    positives = np.bincount(pattern_ids, sample["label"])
    support = totals @ features / totals.sum()
    features -= support
    intercept, weights = fit_logistic(features, positives, totals, lasso=l1_penalty)
    nonzero_weights = {
        rule: float(weight) for rule, weight in zip(rules, weights) if weight
    }
    return RuleEnsemble(intercept - float(support @ weights), nonzero_weights)
