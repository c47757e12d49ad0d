"""Language-agnostic text statistics for distinguishing prose from menus, spam and repetition."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from cartcast.llm.batches import ColumnArrays, apply_in_chunks
from cartcast.llm.ragged import RaggedArray, mark_run_starts
from cartcast.llm.words import Words, build_byte_mask, sanitised_text, window_hashes

# Character classes, each measured as a fraction of the text's bytes.
_BYTE_CLASSES = {
    "upper_share": build_byte_mask(string.ascii_uppercase),
    "digit_share": build_byte_mask(string.digits),
    "punctuation_share": build_byte_mask(".,;:'\"()-"),
    "exclamation_share": build_byte_mask("!?"),
    "symbol_share": build_byte_mask("#$%&*+/<=>@[\\]^_`{|}~"),
}
_LETTER = build_byte_mask(string.ascii_letters) | (np.arange(256) >= 0x80)
_SENTENCE_END = build_byte_mask(".!?")

STATISTICS = (
    "n_words",
    "word_length",
    "words_per_line",
    *_BYTE_CLASSES,
    "short_word_share",
    "non_word_share",
    "sentence_end_share",
    "distinct_word_share",
    "top_word_share",
    "stutter_share",
    "repeated_phrase_share",
)


def text_statistics() -> Column:
    """Return a struct of ``STATISTICS`` over the full ``text``; all are 0 for null or empty text."""
    return apply_in_chunks(
        _compute_statistics,
        ", ".join(f"{name} double" for name in STATISTICS),
        sanitised_text(),
    )


def _compute_statistics(texts: pa.Array) -> ColumnArrays:
    text_bytes = RaggedArray.of_bytes(texts)
    words = Words.between_spaces(texts)
    hashes = words.hashes()
    distinct_words, frequencies = hashes.tallied()
    ngrams = window_hashes(hashes, 4)
    n_repeated_ngrams = ngrams.lengths - ngrams.distinct().lengths

    def mean_per_word(values: np.ndarray) -> np.ndarray:
        return _share(words.by_text(values).sums(), words.counts)

    def count_bytes(mask: np.ndarray) -> np.ndarray:
        return text_bytes.where(mask).lengths

    return {
        "n_words": words.counts.astype(float),
        "word_length": mean_per_word(words.lengths),
        "words_per_line": words.counts
        / (count_bytes(text_bytes.values == ord("\n")) + 1),
        **{
            name: _share(
                count_bytes(byte_mask.take(text_bytes.values)), text_bytes.lengths
            )
            for name, byte_mask in _BYTE_CLASSES.items()
        },
        "short_word_share": mean_per_word(words.lengths <= 3),
        "non_word_share": mean_per_word(~_LETTER[words.data[words.starts]]),
        "sentence_end_share": mean_per_word(
            _SENTENCE_END[words.data[words.starts + words.lengths - 1]]
        ),
        "distinct_word_share": _share(distinct_words.lengths, words.counts),
        "top_word_share": _share(
            distinct_words.holding(frequencies).reduce(np.maximum), words.counts
        ),
        "stutter_share": mean_per_word(
            ~mark_run_starts(hashes.values, hashes.owners())
        ),
        "repeated_phrase_share": _share(n_repeated_ngrams, ngrams.lengths),
    }


def _share(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
