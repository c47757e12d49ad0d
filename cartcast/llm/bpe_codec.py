"""Speculative BPE encoding, and decoding.

Greedy longest match proposes each word's tokens. A proposal is the BPE encoding if and only if all
adjacent token pairs are *compatible*: running BPE on just their bytes yields the same two tokens
(Berglund and van der Merwe, 2023). All pairs in a batch are checked at once, and only words with
an incompatible pair fall back to standard rank-by-rank merging.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartcast.llm.batches import ColumnArrays, apply_in_chunks, with_struct_fields
from cartcast.llm.ragged import RaggedArray
from cartcast.llm.vocabulary import NO_MERGE_RANK, Vocabulary
from cartcast.llm.words import sanitised_text

_CHUNK_BYTES = 2 << 20
_CHUNK_TOKENS = 1 << 18


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``token_ids``, the BPE encoding of each document's full ``text``.

    No extra tokens are inserted, and a special token in the text is mapped to its id. Null or empty
    text yields an empty array. Rows are encoded independently and without a shuffle, so duplicate
    rows get identical ids and empty input gives empty output. All columns are preserved, except
    that an existing ``token_ids`` is overwritten.
    """
    encoder = SpeculativeEncoder(vocabulary)

    def encode_chunk(texts: pa.Array) -> ColumnArrays:
        return {"token_ids": encoder.encode_texts(texts).to_lists()}

    return with_struct_fields(
        docs,
        apply_in_chunks(
            encode_chunk, "token_ids array<int>", sanitised_text(), _CHUNK_BYTES
        ),
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``decoded``, the text decoded from ``token_ids``, including special tokens.

    A null array yields an empty string, null and unknown ids are skipped, and invalid UTF-8 is
    replaced with U+FFFD. All columns are preserved, except that an existing ``decoded`` is
    overwritten.
    """
    return df.withColumn("decoded", decoded_text(F.col("token_ids"), vocabulary))


def decoded_text(token_ids: Column, vocabulary: Vocabulary) -> Column:
    """Return a column expression that decodes ``token_ids`` to text; see :func:`decode`."""
    _require_byte_level_vocabulary(vocabulary)
    token_bytes = vocabulary.spellings

    def decode_chunk(id_lists: pa.Array) -> ColumnArrays:
        ids = RaggedArray.of_lists(id_lists, missing=-1)
        texts = _expand_ids(
            ids.where((ids.values >= 0) & (ids.values < len(token_bytes))), token_bytes
        )
        return {"decoded": pa.array([str(text, "utf-8", "replace") for text in texts])}

    return apply_in_chunks(decode_chunk, "decoded string", token_ids, _CHUNK_TOKENS)[
        "decoded"
    ]


class SpeculativeEncoder:
    """Vectorised BPE encoder that proposes and verifies tokens for a batch of words."""

    def __init__(self, vocabulary: Vocabulary):
        _require_byte_level_vocabulary(vocabulary)
        self._vocabulary = vocabulary
        # Drop unreachable tokens: one whose own bytes do not merge into it appears in no encoding.
        ids = np.flatnonzero(vocabulary.spellings.lengths)
        reencoded = vocabulary.merge(vocabulary.spellings.take(ids))
        ids = ids[
            (reencoded.lengths == 1) & (reencoded.values[reencoded.offsets[:-1]] == ids)
        ]

        # Build a trie of the remaining tokens: node 0 is the root, and edge n leads to node n + 1.
        edges: dict[int, int] = {}
        terminal_nodes = []
        for token_bytes in vocabulary.spellings.take(ids):
            node = 0
            for byte in token_bytes.tobytes():
                node = edges.setdefault(node << 8 | byte, len(edges) + 1)
            terminal_nodes.append(node)
        self._edges = pd.Index(list(edges))
        self._token_at_node = np.full(len(edges) + 1, -1, np.int32)
        self._token_at_node[terminal_nodes] = ids

    def encode_texts(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text."""
        word_ids, words = self._vocabulary.pre_tokenizer.split(texts)
        special_ids = self._vocabulary.special_ids
        special_ids = RaggedArray(special_ids, np.arange(len(special_ids) + 1))
        return _expand_ids(
            word_ids, _concat_rows(special_ids, self.encode_words(words))
        )

    def encode_words(self, words: RaggedArray) -> RaggedArray:
        """Encode each word with its greedy proposal if valid, falling back to BPE merging."""
        proposed = self.propose(words)
        word_indices = proposed.owners()
        pair_starts = np.flatnonzero(word_indices[1:] == word_indices[:-1])
        is_compatible = self.compatible(
            proposed.values[pair_starts], proposed.values[pair_starts + 1]
        )
        failed_words = np.flatnonzero(
            np.bincount(word_indices[pair_starts[~is_compatible]], minlength=len(words))
        )
        result_indices = np.arange(len(words))
        result_indices[failed_words] = len(words) + np.arange(len(failed_words))
        return _concat_rows(
            proposed, self._vocabulary.merge(words.take(failed_words))
        ).take(result_indices)

    def propose(self, words: RaggedArray) -> RaggedArray:
        """Tokenize each word from left to right by greedy longest match."""
        token_ids, match_ends = self._longest_matches(words)
        is_token_start = np.zeros(len(token_ids), bool)
        positions = words.offsets[:-1]
        word_ends = words.offsets[1:]
        while len(positions):
            is_token_start[positions] = True
            unfinished = match_ends[positions] < word_ends
            positions = match_ends[positions[unfinished]]
            word_ends = word_ends[unfinished]
        return words.holding(token_ids).where(is_token_start)

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the token pairs whose boundary no BPE merge would cross.

        The merges that produced the two tokens are undone in reverse rank order. At each step, the
        symbols adjacent to the boundary must not have a merge that takes priority over the merge
        that consumed one of them.
        """
        vocabulary = self._vocabulary
        is_compatible = np.ones(len(left), bool)
        pair_indices = np.arange(len(left))
        min_rank = np.full(len(left), NO_MERGE_RANK)
        while len(pair_indices):
            is_compatible[pair_indices] = vocabulary.ranks(left, right) >= min_rank
            left_rank = vocabulary.birth_ranks[left]
            right_rank = vocabulary.birth_ranks[right]
            latest_rank = np.maximum(left_rank, right_rank)
            active = is_compatible[pair_indices] & (latest_rank >= 0)
            split_right = (right_rank >= left_rank)[active]
            latest_rank = latest_rank[active]
            left = np.where(
                split_right, left[active], vocabulary.merges[latest_rank, 1]
            )
            right = np.where(
                split_right, vocabulary.merges[latest_rank, 0], right[active]
            )
            # Equal ranks merge leftmost first, so the boundary pair wins a tie with one to its right.
            pair_indices = pair_indices[active]
            min_rank = latest_rank + split_right
        return is_compatible

    def _longest_matches(self, words: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the id and end offset of the longest token starting at each byte, within its word."""
        n_bytes = len(words.values)
        token_ids = np.empty(n_bytes, np.int32)
        match_ends = np.empty(n_bytes, np.int64)
        is_word_boundary = np.zeros(n_bytes + 1, bool)
        is_word_boundary[words.offsets] = True
        starts = np.arange(n_bytes)
        nodes = np.zeros(n_bytes, np.int64)
        depth = 0
        while len(starts):
            nodes = (
                self._edges.get_indexer(nodes << 8 | words.values[starts + depth]) + 1
            )
            depth += 1
            node_tokens = self._token_at_node[nodes]
            matched = starts[node_tokens >= 0]
            token_ids[matched], match_ends[matched] = (
                node_tokens[node_tokens >= 0],
                matched + depth,
            )
            active = (nodes > 0) & ~is_word_boundary[starts + depth]
            starts, nodes = starts[active], nodes[active]
        return token_ids, match_ends


def _require_byte_level_vocabulary(vocabulary: Vocabulary) -> None:
    if vocabulary.marks_word_ends:
        raise ValueError(
            "A vocabulary with end-of-word marks can count tokens but not code texts"
        )


def _concat_rows(first: RaggedArray, second: RaggedArray) -> RaggedArray:
    lengths = np.concatenate([first.lengths, second.lengths])
    return RaggedArray.of_lengths(
        np.concatenate([first.values, second.values]), lengths
    )


def _expand_ids(ids: RaggedArray, lookup: RaggedArray) -> RaggedArray:
    """Replace each id with the matching row of ``lookup``, concatenated within each row of ``ids``."""
    expanded = lookup.take(ids.values)
    return RaggedArray(expanded.values, expanded.offsets[ids.offsets])
