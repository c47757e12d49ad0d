"""Classify URLs by rules, falling back to a character-level language model when no rule matches.

One variable-order Markov model is trained on the URLs that the rules allow, and another on those
they block. A URL's score is its log-likelihood ratio per character, which is calibrated to a block
probability by a logistic regression fitted on held-out URLs. The models are unpruned count tables
that are joined with the URLs and never collected to the driver.
"""

from __future__ import annotations

import string
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartcast.functions.metrics import sigmoid
from cartcast.llm.batches import left_join_lookup
from cartcast.llm.logistic import fit_logistic
from cartcast.operators.joins import aggregate_for_join
from cartcast.workspace import scratch_table

ALLOW, BLOCK = "allow", "block"

# Control characters that mark the start and end of a URL.
_START, _END = "\x02", "\x03"
# Fallback probability of each character when a model has no counts.
_UNIFORM_PROBABILITY = 1 / 256
_CALIBRATION_FOLDS = 5
_SCORE_DIGITS = 2


def filter_urls(
    pages: DataFrame,
    rules: Mapping[str, str],
    order: int = 5,
    min_context: int = 3,
    threshold: float = 0.5,
) -> DataFrame:
    """Add a ``verdict`` of 'allow' or 'block' for each ``url`` to ``pages``.

    Args:
        pages: Any DataFrame with a ``url`` column.
        rules: See :func:`apply_rules`. A matching rule takes precedence over the models.
        order: The maximum character n-gram length.
        min_context: The minimum number of times a model must have seen a context to use it.
        threshold: A URL matching no rule is blocked if its ``block_chance`` exceeds this value.

    Returns:
        All rows and columns, with ``host``, ``path``, ``rule``, ``verdict``, ``log_ratio`` and
        ``block_chance`` added or replaced. Null URLs are scored as empty strings, long URLs are not
        truncated, and duplicates count once in training. Training needs at least one allowed and
        one blocked URL; otherwise all probabilities are 0.5. A probability equal to the threshold
        is allowed. Empty input gives empty output.
    """
    urls = pages.select(F.coalesce("url", F.lit("")).alias("url")).distinct()
    urls = scratch_table(
        apply_rules(urls, rules).select(_url_key().alias("key"), "url", "verdict")
    )
    is_held_out = F.pmod(F.xxhash64("url"), F.lit(_CALIBRATION_FOLDS)) == 0
    model = CharacterMarkovModels.fit(urls.where(~is_held_out), order, min_context)
    scored = scratch_table(urls.join(model.log_ratios(urls), "key"))

    intercept, slope = _fit_platt_scaling(
        scored.where("verdict IS NOT NULL"), is_held_out
    )
    probabilities = scored.withColumn(
        "margin", intercept + slope * F.col("log_ratio")
    ).select("key", "log_ratio", sigmoid("margin").alias("block_chance"))
    scored_pages = left_join_lookup(
        apply_rules(pages, rules), _url_key(), probabilities, "key"
    )
    predicted_verdict = F.when(F.col("block_chance") > threshold, BLOCK).otherwise(
        ALLOW
    )
    return scored_pages.withColumn("verdict", F.coalesce("verdict", predicted_verdict))


def apply_rules(pages: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Add each ``url``'s ``host``, ``path``, matching ``rule`` and ``verdict`` to ``pages``.

    The host follows the first ``://`` and has A-Z lower-cased, and the path ends at a query or
    fragment; both are empty without ``://``. ``rules`` maps a host and path prefix such as
    ``example.com/en/`` to 'allow' or 'block'. A rule matches that host and its subdomains if the
    URL's path starts with the prefix. The longest rule takes precedence, with ties broken by the
    longer host. If no rule matches, ``rule`` and ``verdict`` are null.
    """
    if not set(rules.values()) <= {ALLOW, BLOCK}:
        raise ValueError(f"A rule's verdict must be '{ALLOW}' or '{BLOCK}'")
    url, url_pattern = F.coalesce("url", F.lit("")), "://([^/?#]*)([^?#]*)"
    host = F.regexp_extract(url, url_pattern, 1)
    host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    pages = pages.withColumns(
        {"host": host, "path": F.regexp_extract(url, url_pattern, 2)}
    )

    rule_matches = []
    for rule in sorted(
        rules, key=lambda rule: (-len(rule), -len(rule.partition("/")[0]))
    ):
        domain, slash, path = rule.partition("/")
        in_domain = (F.col("host") == domain) | F.col("host").endswith(f".{domain}")
        is_match = in_domain & F.col("path").startswith(slash + path)
        rule_matches.append(F.when(is_match, F.array(F.lit(rule), F.lit(rules[rule]))))
    best_match = F.coalesce(*rule_matches, F.lit(None).cast("array<string>"))
    return pages.withColumns({"rule": best_match[0], "verdict": best_match[1]})


@dataclass(frozen=True)
class CharacterMarkovModels:
    """The allow and block Markov models, smoothed with Witten-Bell interpolation.

    A character's probability given a context is ``(count + kinds * backoff) / (seen + kinds)``,
    where ``seen`` and ``kinds`` are the total and distinct counts of characters that followed the
    context, and ``backoff`` is the probability given the context without its first character.

    Attributes:
        order: The maximum n-gram length.
        grams: Each ``gram`` of length up to ``order``, with its ``allow`` and ``block`` counts.
        contexts: Each ``context`` with both models' ``seen`` and ``kinds``, null where too rare.
    """

    order: int
    grams: DataFrame
    contexts: DataFrame

    @classmethod
    def fit(
        cls, urls: DataFrame, order: int, min_context: int
    ) -> CharacterMarkovModels:
        """Count the character n-grams of every ``url`` by ``verdict``."""
        if order < 1 or min_context < 1:
            raise ValueError("order and min_context must be at least 1")
        verdicts = (ALLOW, BLOCK)
        windows = urls.where("verdict IS NOT NULL").select(
            "verdict", _char_ngrams(order)
        )
        windows = windows.groupBy("window").agg(
            *(
                F.count_if(F.col("verdict") == verdict).alias(verdict)
                for verdict in verdicts
            )
        )
        ngrams = _explode_suffixes(windows, order).groupBy("context", "gram")
        ngrams = scratch_table(
            ngrams.agg(*(F.sum(verdict).alias(verdict) for verdict in verdicts))
        )

        def aggregate_context(verdict: str) -> Column:
            n_total = F.sum(verdict)
            n_distinct = F.count_if(F.col(verdict) > 0)
            stats = F.struct(n_total.alias("seen"), n_distinct.alias("kinds"))
            return F.when(n_total >= min_context, stats).alias(f"{verdict}_context")

        contexts = aggregate_for_join(
            ngrams, "context", *map(aggregate_context, verdicts)
        )
        return cls(order, ngrams.drop("context"), contexts)

    def log_ratios(self, urls: DataFrame) -> DataFrame:
        """Return the per-character ln P(``url`` | block) - ln P(``url`` | allow) for each ``key``."""
        windows = urls.select("key", _char_ngrams(self.order))
        level = F.struct("length", ALLOW, f"{ALLOW}_context", BLOCK, f"{BLOCK}_context")
        window_stats = aggregate_for_join(
            _explode_suffixes(windows.select("window").distinct(), self.order)
            .join(self.grams, "gram", "left")
            .join(self.contexts, "context", "left"),
            "window",
            F.sort_array(F.collect_list(level)).alias("levels"),
        )
        # Cast to decimal so the sum does not depend on the order of partial aggregates.
        log_ratio = F.log(
            _interpolated_probability(BLOCK) / _interpolated_probability(ALLOW)
        ).cast("decimal(14,10)")
        scored_windows = windows.join(
            window_stats.select("window", log_ratio.alias("ratio")), "window"
        )
        return scored_windows.groupBy("key").agg(
            F.avg("ratio").cast("double").alias("log_ratio")
        )


def _url_key() -> Column:
    return F.unhex(F.md5(F.coalesce("url", F.lit(""))))


def _char_ngrams(order: int) -> Column:
    """Explode ``url`` into one ``order``-character ``window`` per character and the end marker."""
    padded = F.concat(F.lit(_START * (order - 1)), "url", F.lit(_END))
    overlapping_pattern = F.lit(f"(?s)(?=(.{{{order}}})).")
    return F.explode(F.regexp_extract_all(padded, overlapping_pattern)).alias("window")


def _explode_suffixes(df: DataFrame, order: int) -> DataFrame:
    """Explode each ``window`` into one row per suffix ``length``, with that suffix and its context."""
    return df.withColumn(
        "length", F.explode(F.sequence(F.lit(1), F.lit(order)))
    ).withColumns(
        {
            "gram": F.expr("right(window, length)"),
            "context": F.expr("substring(window, -length, length - 1)"),
        }
    )


def _interpolated_probability(verdict: str) -> Column:
    """Return one model's probability of a window's last character, from length-sorted ``levels``."""

    def interpolate(backoff: Column, level: Column) -> Column:
        context = level[f"{verdict}_context"]
        count = F.coalesce(level[verdict], F.lit(0))
        interpolated = (count + context["kinds"] * backoff) / (
            context["seen"] + context["kinds"]
        )
        return F.coalesce(interpolated, backoff)

    return F.aggregate("levels", F.lit(_UNIFORM_PROBABILITY), interpolate)


def _fit_platt_scaling(
    labeled_df: DataFrame, is_held_out: Column
) -> tuple[float, float]:
    """Fit Platt scaling on a histogram of all held-out scores; the score range bounds its size."""
    is_blocked = F.col("verdict") == BLOCK
    histogram = labeled_df.groupBy(F.round("log_ratio", _SCORE_DIGITS)).agg(
        F.count_if(is_held_out & is_blocked),
        F.count_if(is_held_out),
        F.count_if(is_blocked),
        F.count("*"),
    )
    scores, held_out_blocked, held_out_totals, all_blocked, all_totals = np.reshape(
        sorted(histogram.collect()), (-1, 5)
    ).T
    if not 0 < all_blocked.sum() < all_totals.sum():
        return 0.0, 0.0
    if not 0 < held_out_blocked.sum() < held_out_totals.sum():
        return 0.0, 1.0
    intercept, slopes = fit_logistic(
        scores[:, None], held_out_blocked, held_out_totals, ridge=0.1
    )
    return intercept, float(slopes[0])
