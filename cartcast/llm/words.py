"""Word tokenisation and hashing of words and word n-grams."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from cartcast.llm.ragged import (
    GOLDEN_GAMMA,
    RaggedArray,
    mix64,
    odd_multipliers,
    concat_ranges,
)

# Includes the separating space. Only used to estimate workload size.
TYPICAL_WORD_BYTES = 5

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_HASH_BASES = odd_multipliers(2)


def build_byte_mask(characters: str) -> np.ndarray:
    """Build a boolean lookup table, indexed by byte, that marks the ASCII ``characters``."""
    return np.isin(np.arange(256), list(characters.encode()))


_IS_TERM_BYTE = build_byte_mask(string.ascii_letters + string.digits) | (
    np.arange(256) >= 0x80
)


def sanitised_text() -> Column:
    """Return the ``text`` column with invalid UTF-8 replaced and nulls as empty strings."""
    return F.coalesce(F.make_valid_utf8("text"), F.lit(""))


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, stored as spans of a shared byte buffer.

    Attributes:
        data: The concatenated bytes of all texts.
        starts: The start offset of each word in ``data``.
        lengths: The length of each word in bytes.
        offsets: The index of each text's first word, followed by the total word count.
    """

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def between_spaces(cls, texts: pa.Array, lower: bool = False) -> Words:
        """Split on ASCII whitespace, lower-casing A-Z if ``lower`` is set."""
        texts = RaggedArray.of_bytes(texts)
        data = texts.values
        if lower:
            texts = texts.holding(data | ((data - ord("A") < 26).view(np.uint8) << 5))
        return cls._runs(texts, (data != ord(" ")) & (data - ord("\t") > 4))

    @classmethod
    def of_letters(cls, texts: pa.Array) -> Words:
        """Extract runs of ASCII letters and non-ASCII characters, lower-casing A-Z."""
        texts = RaggedArray.of_bytes(texts)
        data = texts.values
        is_letter = (data | 32) - ord("a") < 26
        lowercased = texts.holding(data | (is_letter.view(np.uint8) << 5))
        return cls._runs(lowercased, is_letter | (data >= 0x80))

    @classmethod
    def normalised(cls, texts: pa.Array) -> Words:
        """Lower-case texts from :func:`sanitised_text` and split on whitespace and punctuation."""
        texts = RaggedArray.of_bytes(pc.utf8_lower(texts))
        data = texts.values
        is_word_byte = _IS_TERM_BYTE[data]
        # In UTF-8, Latin-1 punctuation starts with C2, general with E2 80 and CJK with E3 80.
        two_byte = np.flatnonzero(data == 0xC2)
        three_byte = np.flatnonzero((data | 1) == 0xE3)
        three_byte = three_byte[data[three_byte + 1] == 0x80]
        is_word_byte[
            np.concatenate(
                [two_byte, two_byte + 1, three_byte, three_byte + 1, three_byte + 2]
            )
        ] = False
        return cls._runs(texts, is_word_byte)

    @classmethod
    def _runs(cls, texts: RaggedArray, is_word_byte: np.ndarray) -> Words:
        is_boundary = np.ones(len(is_word_byte) + 1, bool)
        is_boundary[1:-1] = is_word_byte[1:] != is_word_byte[:-1]
        is_boundary[texts.offsets] = True
        starts = np.flatnonzero(is_boundary[:-1] & is_word_byte)
        lengths = np.flatnonzero(is_boundary[1:] & is_word_byte) + 1 - starts
        return cls(texts.values, starts, lengths, starts.searchsorted(texts.offsets))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def by_text(self, values: np.ndarray) -> RaggedArray:
        """Group per-word ``values`` into one row per text."""
        return RaggedArray(values, self.offsets)

    def hashes(self) -> RaggedArray:
        """Return a 64-bit hash of each word, with one row per text."""
        return self.by_text(hash_spans(self.data, self.starts, self.lengths))

    def spelled(self) -> pa.Array:
        """Return the bytes of each word as an Arrow binary array."""
        data = self.data[concat_ranges(self.starts, self.lengths)]
        return RaggedArray.of_lengths(data, self.lengths).to_binary()

    def joined(self, mask: np.ndarray) -> pa.Array:
        """Join each text's words selected by ``mask`` with single spaces and return the bytes."""
        padded_lengths = self.by_text(self.lengths + 1).where(mask)
        data = np.append(self.data, np.uint8(0))[
            concat_ranges(self.starts[mask], padded_lengths.values)
        ]
        space_indices = np.cumsum(padded_lengths.values) - 1
        data[space_indices] = ord(" ")
        trailing_spaces = space_indices[
            padded_lengths.offsets[1:][padded_lengths.lengths > 0] - 1
        ]
        lengths = np.maximum(padded_lengths.sums() - 1, 0)
        return RaggedArray.of_lengths(
            np.delete(data, trailing_spaces), lengths
        ).to_binary()


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each span of ``data``, reading eight bytes at a time."""
    padded = np.append(data, np.zeros(8, np.uint8))
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    hashes = mix64(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])

    long_spans = np.flatnonzero(lengths > 8)
    extra_block_counts = (lengths[long_spans] - 1) // 8
    block_offsets = RaggedArray.of_lengths(
        8 * concat_ranges(np.ones_like(extra_block_counts), extra_block_counts),
        extra_block_counts,
    )
    span_indices = np.repeat(long_spans, extra_block_counts)
    blocks = uint64_view[starts[span_indices] + block_offsets.values]
    blocks &= _LOW_BYTE_MASKS[
        np.minimum(lengths[span_indices] - block_offsets.values, 8)
    ]
    hashes[long_spans] += block_offsets.holding(
        mix64(mix64(blocks) + block_offsets.values.view(np.uint64))
    ).sums()
    return mix64(hashes + lengths.astype(np.uint64) * GOLDEN_GAMMA)


def window_hashes(
    word_hashes: RaggedArray, width: int, variant: int = 0
) -> RaggedArray:
    """Compute the Rabin-Karp hash of each sliding window of ``width`` word hashes within a row.

    Each hash is a polynomial in a fixed base modulo 2^64, computed from the difference of two
    prefix sums, so the cost does not depend on ``width``. Variants 0 and 1 use independent bases.
    """
    counts = np.maximum(word_hashes.lengths - width + 1, 0)
    starts = concat_ranges(word_hashes.offsets[:-1], counts)
    return RaggedArray.of_lengths(
        _polynomial_hashes(word_hashes.values, starts, starts + width, variant), counts
    )


def shingle_sets(word_hashes: RaggedArray, width: int) -> RaggedArray:
    """Return each row's distinct shingle hashes in ascending order.

    A non-empty row with fewer than ``width`` words forms a single shingle.
    """
    lengths = word_hashes.lengths
    counts = np.maximum(lengths - width + 1, lengths > 0)
    starts = concat_ranges(word_hashes.offsets[:-1], counts)
    stops = starts + np.repeat(np.minimum(lengths, width), counts)
    return RaggedArray.of_lengths(
        mix64(_polynomial_hashes(word_hashes.values, starts, stops, 0)), counts
    ).distinct()


def _polynomial_hashes(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray, variant: int
) -> np.ndarray:
    base = int(_HASH_BASES[variant])
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(base, len(values)), out=prefix_sums[1:])
    return (prefix_sums[stops] - prefix_sums[starts]) * _powers(
        pow(base, -1, 2**64), len(values)
    )[starts]


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
