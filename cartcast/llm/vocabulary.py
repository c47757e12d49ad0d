"""An array-backed byte-level BPE vocabulary with exact, vectorised merging."""

from __future__ import annotations

import json
import os
from collections.abc import Mapping
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa

from cartcast.llm.pretokens import PreTokenizer
from cartcast.llm.ragged import RaggedArray, mark_run_starts

NO_MERGE_RANK = np.iinfo(np.int32).max

# Byte-level BPE maps these bytes to themselves and all others to code points starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE_BYTES = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES}
_CHAR_TO_BYTE |= {
    chr(0x100 + index): byte for index, byte in enumerate(_UNPRINTABLE_BYTES)
}


def get_tokenizer_path(name: str) -> str:
    """Return the path of the file ``name`` under ``TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Give the path of a tokenizer, or set TOKENIZER_DIR to where {name} is"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class Vocabulary:
    """The tokens and merges of a ``tokenizer.json``.

    The vocabulary is shipped with the job, so executors do not read the file.

    Attributes:
        pre_tokenizer: Splits texts into words.
        special_ids: The token ids of ``pre_tokenizer.specials``.
        marks_word_ends: Whether a word's last byte uses a separate end-of-word symbol.
        spellings: The bytes of each token, indexed by id.
        merges: The left, right and merged token ids, indexed by merge rank.
        birth_ranks: The rank of the merge that produces each token, indexed by id; -1 if none does.
    """

    def __init__(self, spec: Mapping):
        model = spec["model"]
        unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model["type"] != "BPE" or any(
            model.get(option) for option in unsupported_options
        ):
            raise ValueError(
                f"Only BPE models without {', '.join(unsupported_options)} are supported"
            )
        token_ids = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        added_tokens = {token["content"]: token["id"] for token in spec["added_tokens"]}
        alphabet = sorted(_CHAR_TO_BYTE, key=_CHAR_TO_BYTE.get)

        self.pre_tokenizer = PreTokenizer(spec)
        self.special_ids = np.array(
            [added_tokens[text] for text in self.pre_tokenizer.specials], np.int32
        )
        self.marks_word_ends = bool(suffix)
        self._inner_symbols = np.array([token_ids[char] for char in alphabet], np.int32)
        self._final_symbols = np.array(
            [token_ids[char + suffix] for char in alphabet], np.int32
        )

        bytes_by_id = {
            token_id: bytes(map(_CHAR_TO_BYTE.get, token))
            for token, token_id in token_ids.items()
        }
        bytes_by_id |= {
            token_id: text.encode() for text, token_id in added_tokens.items()
        }
        self.spellings = RaggedArray.of_bytes(
            pa.array(map(bytes_by_id.get, range(max(bytes_by_id) + 1)))
        )

        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merges = [
            (token_ids[left], token_ids[right], token_ids[left + right])
            for left, right in pairs
        ]
        self.merges = np.array(merges, np.int32).reshape(-1, 3)
        self._pairs = pd.Index(self._pair_keys(self.merges[:, 0], self.merges[:, 1]))
        self.birth_ranks = np.full(len(self.spellings), -1, np.int32)
        self.birth_ranks[self.merges[:, 2]] = ranks = np.arange(len(merges))
        token_ranks = self.birth_ranks[self.merges]
        if (token_ranks[:, 2] != ranks).any() or (
            token_ranks[:, :2] >= ranks[:, None]
        ).any():
            raise ValueError(
                "Every token must be made by one merge, from tokens made before it"
            )

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Read a tokenizer file from the driver's local filesystem."""
        return cls(json.loads(Path(path).read_text(encoding="utf-8")))

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each token pair, or ``NO_MERGE_RANK`` if it has no merge."""
        pair_ranks = self._pairs.get_indexer(self._pair_keys(left, right)).astype(
            np.int32
        )
        return np.where(pair_ranks < 0, NO_MERGE_RANK, pair_ranks)

    def merge(self, words: RaggedArray) -> RaggedArray:
        """Encode non-empty ``words``, given as bytes, into token ids.

        All words are processed together. Each pass merges every occurrence of each word's
        lowest-ranked pair; words with no mergeable pair left are removed from the active set.
        """
        symbols = self._inner_symbols[words.values]
        last_indices = words.offsets[1:] - 1
        symbols[last_indices] = self._final_symbols[words.values[last_indices]]
        # Symbols never move; ranks[i] is the merge rank of symbol i and the next remaining symbol.
        ranks = self.ranks(symbols, np.roll(symbols, -1))
        ranks[last_indices] = NO_MERGE_RANK
        output_mask = np.ones(len(symbols), bool)
        active = words.holding(np.arange(len(symbols)))
        while len(active):
            active_ranks = ranks[active.values]
            min_ranks = active.holding(active_ranks).reduce(np.minimum)
            target_ranks = np.repeat(min_ranks, active.lengths)
            active_mask = target_ranks != NO_MERGE_RANK
            positions = _drop_overlapping_positions(
                np.flatnonzero((active_ranks == target_ranks) & active_mask)
            )
            merged_indices = active.values[positions]
            symbols[merged_indices] = self.merges[active_ranks[positions], 2]
            output_mask[active.values[positions + 1]] = active_mask[positions + 1] = (
                False
            )
            active = active.where(active_mask)
            active = RaggedArray.of_lengths(
                active.values, active.lengths[min_ranks != NO_MERGE_RANK]
            )
            self._rank_neighbours(
                active, active.values.searchsorted(merged_indices), symbols, ranks
            )
        return words.holding(symbols).where(output_mask)

    def _rank_neighbours(
        self,
        active: RaggedArray,
        positions: np.ndarray,
        symbols: np.ndarray,
        ranks: np.ndarray,
    ) -> None:
        """Update ``ranks`` on both sides of the newly merged symbols at ``positions`` in ``active``."""
        is_word_start = np.zeros(len(active.values) + 1, bool)
        is_word_start[active.offsets] = True
        ranks[active.values[positions]] = NO_MERGE_RANK
        pair_starts = np.concatenate(
            [
                positions[~is_word_start[positions]] - 1,
                positions[~is_word_start[positions + 1]],
            ]
        )
        left = active.values[pair_starts]
        right = active.values[pair_starts + 1]
        ranks[left] = self.ranks(symbols[left], symbols[right])

    def _pair_keys(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) * len(self.spellings) + right


def _drop_overlapping_positions(positions: np.ndarray) -> np.ndarray:
    """Keep every other position in each consecutive run (as in "aaaa"), starting with the first."""
    indices = np.arange(len(positions))
    run_starts = np.maximum.accumulate(
        np.where(mark_run_starts(positions - indices), indices, 0)
    )
    return positions[(indices - run_starts) % 2 == 0]
