"""Fast native encoding with a byte-level ``tokenizer.json``, for jobs that consume token ids.

tiktoken is several times faster than the tokenizers library, but it merges any adjacent pair whose
concatenation is a token, not just the pair in the merge list. The results are identical if its
vocabulary is restricted to tokens reachable by running BPE on their own bytes: an adjacent pair
that concatenates to such a token is always that token's final merge.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tiktoken import Encoding
from tokenizers import Tokenizer

from cartcast.llm.batches import ColumnArrays, apply_in_chunks, with_struct_fields
from cartcast.llm.pretokens import has_post_unicode_3_2_chars, get_split_pattern
from cartcast.llm.ragged import RaggedArray
from cartcast.llm.vocabulary import Vocabulary
from cartcast.llm.words import sanitised_text

# Longer texts could contain a single-character run that overflows tiktoken's regex engine.
_LONG_TEXT_THRESHOLD = 100_000
# Common split pattern suffix: matches whitespace, leaving its last character for the next word.
_WHITESPACE_PATTERN = r"|\s+(?!\S)|\s+"


class BulkEncoder:
    """Encoder that matches the tokenizers library's ids exactly, without adding special tokens.

    Falls back to that library for texts that are very long, need normalisation, or contain a
    special token or a character that the two libraries may classify differently.

    Attributes:
        spellings: The bytes of each token, indexed by token id.
    """

    def __init__(self, spec: Mapping):
        vocabulary = Vocabulary(spec)
        if vocabulary.marks_word_ends:
            raise ValueError(
                "A vocabulary with end-of-word marks does not spell its texts"
            )
        self.spellings = vocabulary.spellings
        self._spec = json.dumps(spec)
        self._specials = vocabulary.pre_tokenizer.specials
        self._normalises = spec["normalizer"]

        ids = np.flatnonzero(self.spellings.lengths)
        reencoded = vocabulary.merge(self.spellings.take(ids))
        ids = ids[reencoded.values[reencoded.offsets[:-1]] == ids]
        self._id_of_rank = ids[np.argsort(vocabulary.birth_ranks[ids])].astype(np.int32)
        ranks = {
            token.tobytes(): rank
            for rank, token in enumerate(self.spellings.take(self._id_of_rank))
        }
        pattern = _group_alternatives(get_split_pattern(spec["pre_tokenizer"]))
        self._ranks = Encoding(
            "bulk", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )

    @classmethod
    def load(cls, path: str, special_tokens: bool = True) -> BulkEncoder:
        """Load a tokenizer file. If ``special_tokens`` is false, they are encoded as plain text."""
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        overrides = {} if special_tokens else {"added_tokens": []}
        return cls(spec | {"truncation": None, "padding": None, **overrides})

    def encode_texts(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text. Requires at least one text."""
        encoded = list(map(self._encode, texts.to_pylist()))
        return RaggedArray.of_lengths(np.concatenate(encoded), list(map(len, encoded)))

    def encode(self, docs_df: DataFrame) -> DataFrame:
        """Add the ``token_ids`` of each untruncated ``text``. A null text yields no tokens.

        The ids are packed into one binary of little-endian 32-bit integers, which Spark can copy
        as a single block.
        """

        def encode_chunk(texts: pa.Array) -> ColumnArrays:
            ids = self.encode_texts(texts)
            return {"token_ids": ids.holding(ids.values.astype("<u4")).to_binary()}

        return with_struct_fields(
            docs_df, apply_in_chunks(encode_chunk, "token_ids binary", sanitised_text())
        )

    def _encode(self, text: str) -> np.ndarray:
        has_special_token = any(token in text for token in self._specials)
        if (
            self._normalises
            or has_special_token
            or len(text) > _LONG_TEXT_THRESHOLD
            or has_post_unicode_3_2_chars(text)
        ):
            return np.array(
                self._library.encode(text, add_special_tokens=False).ids, np.int32
            )
        return self._id_of_rank[
            self._ranks.encode_to_numpy(text, disallowed_special=())
        ]

    @cached_property
    def _library(self) -> Tokenizer:
        return Tokenizer.from_str(self._spec)


def _group_alternatives(pattern: str) -> str:
    """Group the alternatives before the lookahead so that tiktoken tries them in one step.

    The returned pattern is equivalent to the input.
    """
    word_pattern = pattern.removesuffix(_WHITESPACE_PATTERN)
    return (
        pattern
        if word_pattern == pattern
        else f"(?:{word_pattern}){_WHITESPACE_PATTERN}"
    )
