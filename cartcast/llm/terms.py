"""Word and stem term hashing, and lexicons of terms associated with a document class."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartcast.limits import collect_model_rows
from cartcast.llm.batches import iter_chunk_slices
from cartcast.llm.ragged import RaggedArray
from cartcast.llm.words import Words, hash_spans, sanitised_text

# A word's terms are the full word (kind 0) and its prefix at each of these byte lengths.
STEM_BYTES = (4, 5, 6, 7, 8)
NUM_TERM_KINDS = 1 + len(STEM_BYTES)

# Counts are stored in thousandths of a document because integer sums are order-independent.
_FIXED_POINT_SCALE = 1000
_COUNTING_CHUNK_BYTES = 2 << 20
_MIN_LIFT = 8
_MIN_G_STATISTIC = 20


@dataclass(frozen=True)
class HashedTerms:
    """Hashed word and stem terms for a batch of texts.

    Attributes:
        words: Each text's normalised words, as indices into the distinct words.
        hashes: One hash per distinct word and term kind, or 0 if the word is shorter than the stem.
    """

    words: RaggedArray
    hashes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> HashedTerms:
        """Tokenize texts and hash their terms, ignoring case and punctuation."""
        words = Words.normalised(texts)
        word_ids, word_hashes = pd.factorize(words.hashes().values)
        representatives = np.empty(len(word_hashes), np.int64)
        representatives[word_ids] = np.arange(len(word_ids))
        starts = words.starts[representatives]
        lengths = words.lengths[representatives]
        hashes = np.zeros((len(word_hashes), NUM_TERM_KINDS), np.uint64)
        hashes[:, 0] = word_hashes
        for kind, stem_length in enumerate(STEM_BYTES, 1):
            stems = starts[lengths >= stem_length]
            stems = hash_spans(words.data, stems, np.full(len(stems), stem_length))
            hashes[lengths >= stem_length, kind] = stems + np.uint64(kind)
        return cls(words.by_text(word_ids), hashes.view(np.int64))

    def count(self, word_mask: np.ndarray) -> np.ndarray:
        """Count each text's occurrences of the distinct words selected by ``word_mask``."""
        return self.words.where(word_mask[self.words.values]).lengths


@dataclass(frozen=True)
class Lexicon:
    """Terms and their strengths, measured as log lift in the positive class."""

    terms: pd.Index
    strengths: np.ndarray

    def __len__(self) -> int:
        return len(self.terms)

    @classmethod
    def of_words(cls, words: Sequence[str], strength: float = 1.0) -> Lexicon:
        """Build a lexicon of whole words from a curated list."""
        terms = HashedTerms.of(pa.array(words, pa.string())).hashes[:, 0]
        return cls(pd.Index(terms), np.full(len(terms), strength))

    @classmethod
    def mine(cls, df: DataFrame) -> Lexicon:
        """Extract all terms that are significantly more frequent in the positive class.

        ``chance`` is the probability that each ``text`` is positive. A word counts once per text,
        so a single repetitive page cannot skew the result. Terms must pass a G-test
        (Dunning, 1993).
        """
        weight = (
            F.round(F.col("chance") * _FIXED_POINT_SCALE).cast("bigint").alias("share")
        )
        term_counts = df.select(sanitised_text().alias("text"), weight).mapInArrow(
            _count_weighted_terms, "term bigint, marked bigint, other bigint"
        )
        term_counts = term_counts.groupBy("term").agg(
            *(
                (F.sum(name) / _FIXED_POINT_SCALE).alias(name)
                for name in ("marked", "other")
            )
        )
        term_counts.persist()
        try:
            return cls._select(term_counts)
        finally:
            term_counts.unpersist()

    @classmethod
    def _select(cls, term_counts: DataFrame) -> Lexicon:
        totals = term_counts.where("term IS NULL").collect()
        if not (totals and totals[0].marked and totals[0].other):
            return cls.of_words([])
        prior = totals[0].marked / (totals[0].marked + totals[0].other)
        positive = F.col("marked")
        negative = F.col("other")

        def g_test_term(count: Column, expected_share: float) -> Column:
            return F.coalesce(
                count * F.log(count / (positive + negative) / expected_share),
                F.lit(0.0),
            )

        lift = (positive / prior + 1) / (negative / (1 - prior) + 1)
        g_statistic = 2 * (
            g_test_term(positive, prior) + g_test_term(negative, 1 - prior)
        )
        is_significant = (lift >= min(_MIN_LIFT, 2 / prior)) & (
            g_statistic >= _MIN_G_STATISTIC
        )
        rows = collect_model_rows(
            term_counts.where(is_significant).select("term", F.log(lift).alias("lift"))
        )
        strengths = dict(sorted((row["term"], row["lift"]) for row in rows))
        return cls(
            pd.Index(list(strengths), np.int64), np.array(list(strengths.values()))
        )

    def extended(self, other: Lexicon) -> Lexicon:
        """Return a copy of this lexicon with the terms unique to ``other`` appended."""
        is_new = ~other.terms.isin(self.terms)
        strengths = np.concatenate([self.strengths, other.strengths[is_new]])
        return Lexicon(
            pd.Index(np.concatenate([self.terms, other.terms[is_new]])), strengths
        )

    def entries(self, terms: HashedTerms) -> np.ndarray:
        """Return the lexicon index for each distinct word and term kind, or -1 if absent."""
        return self.terms.get_indexer(terms.hashes.ravel()).reshape(terms.hashes.shape)


def _count_weighted_terms(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield weighted term counts per chunk, plus a null-term row with the total for all words."""
    for batch in batches:
        for chunk in iter_chunk_slices(batch["text"], _COUNTING_CHUNK_BYTES):
            terms = HashedTerms.of(batch["text"][chunk])
            doc_words = terms.words.distinct()
            positive_weights = np.repeat(
                batch["share"][chunk].to_numpy(), doc_words.lengths
            )
            word_ids, _ = nonzero_indices = terms.hashes.nonzero()
            term_ids, unique_terms = pd.factorize(terms.hashes[nonzero_indices])
            columns = {
                "term": pa.concat_arrays(
                    [pa.array(unique_terms), pa.nulls(1, pa.int64())]
                )
            }
            for name, weights in ("marked", positive_weights), (
                "other",
                _FIXED_POINT_SCALE - positive_weights,
            ):
                term_counts = np.bincount(
                    term_ids, np.bincount(doc_words.values, weights)[word_ids]
                )
                columns[name] = np.append(term_counts, weights.sum()).astype(np.int64)
            yield pa.record_batch(columns)
