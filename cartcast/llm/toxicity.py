"""A toxicity classifier trained with weak supervision.

1. Labeling functions (word lists, regexes, and lexicons mined from any available labels) vote on
   every document.
2. A :class:`LabelModel` estimates their accuracies and dependencies from the votes across the whole
   corpus, and assigns each document a probability of being toxic.
3. A linear classifier over word and stem densities is trained on those probabilities. It learns
   terms that no labeling function covers, and is the only component needed for scoring.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.limits import collect_model_rows
from cartcast.llm.batches import ColumnArrays, apply_in_chunks, with_struct_fields
from cartcast.llm.corpus import clean_labels, sample_texts
from cartcast.llm.hamming_index import HammingIndex
from cartcast.llm.label_model import LabelModel
from cartcast.llm.logistic import SparseMatrix, fit_logistic, sigmoid
from cartcast.llm.ragged import RaggedArray
from cartcast.llm.terms import Lexicon, HashedTerms
from cartcast.llm.toxicity_voters import LabelingFunctions
from cartcast.llm.words import Words, shingle_sets, sanitised_text
from cartcast.operators.ranking import top_k
from cartcast.workspace import scratch_table

MAX_TRAINING_ROWS = 30_000

# Densities are counts per this many words. The same value is added to the text length as
# smoothing, so that a single match in a short text has little effect.
_DENSITY_NORM_WORDS = 100
_LISTED_TERM_STRENGTH = 2.0
# Ridge penalties: weak for the weight shared by all terms, stronger for per-term weights.
_SHARED_RIDGE, _OWN_RIDGE = 0.01, 1.0
# Near-duplicates match on at least this fraction of their MinHash symbols. The first few symbol
# pairs serve as LSH bands for finding candidates.
_SIGNATURES = HammingIndex(32, 2)
_COPY_AGREEMENT = 0.8
_COPY_KEYS = 4


@dataclass(frozen=True)
class ToxicityModel:
    """The linear classifier, with the labeling functions and label model used to train it.

    Attributes:
        voters: The labeling functions, including their mined lexicon.
        label_model: The estimated accuracies and dependencies of the labeling functions.
        lexicon: The classifier's terms. Each word maps to its strongest matching term.
        intercept: The log-odds of a text with no matching terms.
        weights: The log-odds per unit of each term's density.
    """

    voters: LabelingFunctions
    label_model: LabelModel
    lexicon: Lexicon
    intercept: float
    weights: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` from 0 to 1 for each full ``text`` to ``docs``, without a shuffle.

        Null or empty text scores the same as text with no known terms, and identical texts get
        identical scores. All rows and columns are preserved, except that an existing ``score`` is
        replaced.
        """
        lexicon = self.lexicon
        intercept = self.intercept
        weights = self.weights

        def predict(texts: pa.Array) -> ColumnArrays:
            term_ids, densities = _term_densities(lexicon, texts)
            margins = term_ids.holding(weights[term_ids.values] * densities).sums()
            return {"score": sigmoid(intercept + margins)}

        return with_struct_fields(
            docs, apply_in_chunks(predict, "score double", sanitised_text())
        )

    def drop_toxic(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Return the rows of ``docs`` that score below ``threshold``, unchanged."""
        scored = self.score(docs.select("text", F.struct("*").alias("row")))
        return scored.where(F.col("score") < threshold).select("row.*")


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    labeling_functions: LabelingFunctions | None = None,
    max_rows: int = MAX_TRAINING_ROWS,
) -> ToxicityModel:
    """Train on ``docs`` (``doc_id``, ``text``) and any ``labels`` (``doc_id``, ``label``).

    Args:
        docs: The corpus. Every text is voted on, and no other column is used as a feature.
        labels: 1 for toxic and 0 for clean. Other rows are ignored, and conflicts resolve to 1.
            Without labels, the word lists and patterns are the only supervision.
        labeling_functions: The word lists and patterns. Defaults to the built-in English ones.
        max_rows: The maximum size of the labeled sample used for lexicon mining and of the
            classifier's training sample. Both are sampled by id hash, with exact and
            near-duplicates removed within each class. All significant terms are kept.

    Rows with a null id only contribute votes. If there are no documents, every score is 0.5.
    """
    labels = clean_labels(labels)
    labeled_sample = sample_without_near_duplicates(
        docs, labels.withColumnRenamed("label", "chance"), max_rows
    )
    labeling_functions = replace(
        labeling_functions or LabelingFunctions(), mined=Lexicon.mine(labeled_sample)
    )

    votes_df = scratch_table(
        _compute_votes(docs, labeling_functions).join(labels, "doc_id", "left")
    )
    label_model = _fit_label_model(votes_df, len(labeling_functions.names))

    sample = sample_without_near_duplicates(
        docs, _compute_posteriors(votes_df, label_model), max_rows
    )
    seed_lexicon = Lexicon.of_words(
        list(labeling_functions.word_lists.values()), _LISTED_TERM_STRENGTH
    )
    lexicon = Lexicon.mine(sample).extended(seed_lexicon)
    return ToxicityModel(
        labeling_functions, label_model, lexicon, *_fit_classifier(sample, lexicon)
    )


def sample_without_near_duplicates(
    docs: DataFrame, soft_labels: DataFrame, max_rows: int
) -> DataFrame:
    """Materialize ``text`` and ``chance`` for up to ``max_rows`` ids and drop near-duplicates.

    In each of its LSH buckets, a text is compared with the lowest-id text of the same class. It is
    dropped only if their full signatures meet the similarity threshold, so texts that merely share
    a passage are kept. All broadcasts are bounded by ``max_rows``.
    """

    def compute_signatures(texts: pa.Array) -> ColumnArrays:
        symbols = _SIGNATURES.sign(shingle_sets(Words.normalised(texts).hashes(), 5))
        return {"signature": RaggedArray.of_bytes(symbols, np.int16).to_lists()}

    sample = sample_texts(docs, soft_labels.where("doc_id IS NOT NULL"), max_rows)
    sample = top_k(sample, ["doc_id"], ["text", "chance"], 1)
    signature = apply_in_chunks(
        compute_signatures, "signature array<smallint>", sanitised_text()
    )
    sample = scratch_table(with_struct_fields(sample, signature))

    band_key_expr = "xxhash64(n, chance >= 0.5, slice(signature, 2 * n - 1, 2))"
    explode_keys_expr = (
        f"explode(transform(sequence(1, {_COPY_KEYS}), n -> {band_key_expr})) AS key"
    )
    bands = sample.selectExpr("doc_id", "signature", explode_keys_expr)
    buckets = bands.groupBy("key").agg(
        F.expr("min((doc_id, signature)) AS first"), F.count("*")
    )
    buckets = buckets.toDF("key", "first", "size").where("size > 1")
    match_count_expr = "size(array_remove(zip_with(signature, first.signature, (a, b) -> a = b), false))"
    duplicates = bands.join(F.broadcast(buckets), "key").where("doc_id != first.doc_id")
    duplicates = duplicates.where(
        F.expr(match_count_expr) >= _COPY_AGREEMENT * _SIGNATURES.symbols
    )
    deduplicated = sample.join(
        F.broadcast(scratch_table(duplicates.select("doc_id"))), "doc_id", "left_anti"
    )
    return deduplicated.select("doc_id", "text", "chance")


def _compute_votes(docs: DataFrame, labeling_functions: LabelingFunctions) -> DataFrame:
    """Return each ``doc_id`` with its ``votes``, packed as one byte per labeling function."""

    def compute_packed_votes(texts: pa.Array) -> ColumnArrays:
        votes = labeling_functions.vote(texts).astype(np.uint8)
        return {"votes": RaggedArray.of_matrix(votes).to_binary()}

    votes_df = with_struct_fields(
        docs, apply_in_chunks(compute_packed_votes, "votes binary", sanitised_text())
    )
    return votes_df.select("doc_id", "votes")


def _unpack_votes(votes: pa.Array, n_functions: int) -> np.ndarray:
    return RaggedArray.of_bytes(votes).values.reshape(-1, n_functions).astype(np.int64)


def _fit_label_model(votes_df: DataFrame, n_functions: int) -> LabelModel:
    """Fit the label model on counts of distinct vote patterns, which are few in any corpus."""
    patterns = collect_model_rows(votes_df.groupBy("votes", "label").count())
    patterns.sort(key=lambda row: (row["votes"], str(row["label"])))
    votes = _unpack_votes(
        pa.array([row["votes"] for row in patterns], pa.binary()), n_functions
    )
    counts, labels = (
        np.array([row[key] for row in patterns], float) for key in ("count", "label")
    )
    return LabelModel.fit(
        votes, counts, labels, guess=np.minimum(votes.sum(axis=1) / 2, 1)
    )


def _compute_posteriors(votes_df: DataFrame, model: LabelModel) -> DataFrame:
    """Return each ``doc_id`` with its toxicity probability (``chance``); known labels override it."""

    def infer(votes: pa.Array) -> ColumnArrays:
        return {"posterior": model.posterior(_unpack_votes(votes, len(model.parents)))}

    posteriors = with_struct_fields(
        votes_df, apply_in_chunks(infer, "posterior double", F.col("votes"))
    )
    return posteriors.select("doc_id", F.coalesce("label", "posterior").alias("chance"))


def _term_densities(
    lexicon: Lexicon, texts: pa.Array
) -> tuple[RaggedArray, np.ndarray]:
    """Return the distinct lexicon indices matched in each text, and their densities."""
    terms = HashedTerms.of(texts)
    candidates = lexicon.entries(terms)
    strongest_kind = np.append(lexicon.strengths, -np.inf)[candidates].argmax(axis=1)
    word_term_ids = candidates[np.arange(len(candidates)), strongest_kind][
        terms.words.values
    ]
    matches = terms.words.holding(word_term_ids).where(word_term_ids >= 0)
    term_ids, counts = matches.tallied()
    text_lengths = np.repeat(terms.words.lengths, term_ids.lengths)
    return term_ids, counts * _DENSITY_NORM_WORDS / (text_lengths + _DENSITY_NORM_WORDS)


def _fit_classifier(sample: DataFrame, lexicon: Lexicon) -> tuple[float, np.ndarray]:
    """Fit a logistic regression on soft labels.

    Each term's weight is its strength times a shared coefficient, plus a per-term correction. This
    gives rare terms a reasonable weight from only a few examples.
    """

    def extract_features(texts: pa.Array) -> ColumnArrays:
        term_ids, densities = _term_densities(lexicon, texts)
        return {
            "entries": term_ids.to_lists(),
            "densities": term_ids.holding(densities).to_lists(),
        }

    feature_struct = apply_in_chunks(
        extract_features,
        "entries array<bigint>, densities array<double>",
        sanitised_text(),
    )
    table = (
        with_struct_fields(sample, feature_struct)
        .drop("text")
        .toArrow()
        .sort_by("doc_id")
    )
    term_ids = RaggedArray.of_lists(table["entries"])
    densities = RaggedArray.of_lists(table["densities"]).values
    features = SparseMatrix(
        np.tile(term_ids.owners(), 2),
        np.concatenate([np.zeros_like(term_ids.values), term_ids.values + 1]),
        np.concatenate([densities * lexicon.strengths[term_ids.values], densities]),
        (len(table), len(lexicon) + 1),
    )
    ridge = np.append(_SHARED_RIDGE, np.full(len(lexicon), _OWN_RIDGE))
    soft_labels = table["chance"].to_numpy()
    intercept, weights = fit_logistic(
        features, soft_labels, np.ones(len(table)), ridge=ridge
    )
    return intercept, weights[0] * lexicon.strengths + weights[1:]
