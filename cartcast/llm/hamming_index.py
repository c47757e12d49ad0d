"""b-bit MinHash signatures and multi-index hashing to find all pairs within a Hamming radius.

The signatures of two sets with Jaccard similarity J differ in a fraction of about 1 - J of their
symbols (Li and König, 2010). Each signature is split into m chunks. By the pigeonhole principle, two
signatures that differ in fewer than m * (e + 1) symbols have a chunk with at most e mismatches
(Norouzi et al., 2012). Each chunk is therefore indexed once per combination of e omitted symbols,
which guarantees that any two signatures within that radius share an index key.
"""

from __future__ import annotations

import itertools
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.llm.ragged import RaggedArray, mix64, odd_multipliers
from cartcast.llm.repeats import find_duplicate_fingerprints

_MAX_SYMBOLS = 256
_MAX_CHUNK_SYMBOLS = 8
_SIGNATURE_BATCH_BYTES = 1 << 20


@dataclass(frozen=True)
class HammingIndex:
    """Parameters of the MinHash signatures and their index.

    Attributes:
        chunks: The number of chunks in a signature.
        chunk_symbols: The number of symbols in a chunk.
        errors: The maximum number of mismatched symbols for a chunk to still match.
        bits: The number of bits kept from each MinHash value, up to 16.
    """

    chunks: int
    chunk_symbols: int
    errors: int = 1
    bits: int = 16

    def __post_init__(self) -> None:
        if not (
            self.chunks > 0
            and 0 <= self.errors < self.chunk_symbols
            and 0 < self.bits <= 16
        ):
            raise ValueError(
                f"{self} needs a chunk, fewer errors than symbols, and 1 to 16 bits"
            )

    @classmethod
    def for_similarity(
        cls, similarity: float, max_false_negative_rate: float = 1e-5
    ) -> HammingIndex:
        """Return the index with the longest, most selective chunks that meets the given rate."""
        for chunk_symbols in range(_MAX_CHUNK_SYMBOLS, 1, -1):
            for num_chunks in range(1, _MAX_SYMBOLS // chunk_symbols + 1):
                index = cls(num_chunks, chunk_symbols)
                if index.miss_chance(similarity) <= max_false_negative_rate:
                    return index
        raise ValueError(
            f"{_MAX_SYMBOLS} symbols cannot find a similarity of {similarity}"
        )

    @property
    def symbols(self) -> int:
        """The length of a signature."""
        return self.chunks * self.chunk_symbols

    @property
    def radius(self) -> int:
        """The maximum Hamming distance at which two signatures are guaranteed to share a key."""
        return self.chunks * (self.errors + 1) - 1

    @property
    def key_count(self) -> int:
        """The number of index keys per signature."""
        return self.chunks * math.comb(self.chunk_symbols, self.errors)

    def miss_chance(self, similarity: float) -> float:
        """Return the probability that two sets with this similarity fall outside the radius."""
        mismatch_prob = (1 - similarity) * (1 - 2.0**-self.bits)
        num_symbols = self.symbols
        return sum(
            math.comb(num_symbols, k)
            * mismatch_prob**k
            * (1 - mismatch_prob) ** (num_symbols - k)
            for k in range(self.radius + 1, num_symbols + 1)
        )

    def sign(self, hash_sets: RaggedArray) -> pa.Array:
        """Compute the binary MinHash signature of each set of well-mixed 64-bit hashes."""
        hashes = hash_sets.values.astype(np.uint32)
        min_hashes = np.empty((len(hash_sets), self.symbols), np.uint16)
        for symbol_idx, multiplier in enumerate(
            odd_multipliers(self.symbols).astype(np.uint32)
        ):
            min_hashes[:, symbol_idx] = hash_sets.holding(hashes * multiplier).reduce(
                np.minimum
            )
        min_hashes &= (1 << self.bits) - 1
        return RaggedArray.of_matrix(min_hashes).to_binary()

    def unpack(self, signatures: pa.Array) -> np.ndarray:
        """Decode binary signatures into a matrix with one row of symbols per signature."""
        return RaggedArray.of_bytes(signatures, np.uint16).values.reshape(
            -1, self.symbols
        )

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        """Compute a row of 64-bit index keys for each unpacked signature."""
        symbol_hashes = mix64(
            (signatures + np.uint64(1)) * odd_multipliers(self.symbols)
        )
        symbol_hashes = symbol_hashes.reshape(
            len(signatures), self.chunks, self.chunk_symbols
        )
        omitted = list(itertools.combinations(range(self.chunk_symbols), self.errors))
        keys = symbol_hashes.sum(axis=2, keepdims=True) - symbol_hashes[
            :, :, np.array(omitted, int)
        ].sum(axis=3)
        return keys.reshape(len(signatures), self.key_count)

    def shared_keys(self, signatures_df: DataFrame, estimated_rows: int) -> DataFrame:
        """Return the index entries ``(doc_id, key)`` whose key occurs in more than one signature.

        ``signatures_df`` has ``doc_id`` and ``signature`` for about ``estimated_rows`` rows, and is
        scanned twice. Most keys are unique and are filtered out before being exploded into rows.
        """

        def compute_fingerprints(
            signatures: pa.Array,
        ) -> tuple[RaggedArray, np.ndarray]:
            keys = RaggedArray.of_matrix(self.keys(self.unpack(signatures)))
            return keys, keys.values

        def select_keys(signatures: pa.Array, positions: pa.Array) -> pa.Array:
            key_indices = RaggedArray.of_lists(positions)
            keys = self.keys(self.unpack(signatures))[
                key_indices.owners(), key_indices.values
            ]
            return key_indices.holding(keys.view(np.int64)).to_lists()

        records_df = signatures_df.selectExpr("doc_id AS name", "signature AS value")
        duplicates_df = find_duplicate_fingerprints(
            records_df,
            compute_fingerprints,
            estimated_rows * self.key_count,
            _SIGNATURE_BATCH_BYTES,
        )
        keys = F.arrow_udf(select_keys, "array<bigint>").asNondeterministic()(
            "value", "places"
        )
        # A broadcast join would run the last two steps in the same task, each with its own Python
        # worker.
        doc_keys_df = records_df.join(duplicates_df.hint("merge"), "name").select(
            "name", keys.alias("keys")
        )
        return doc_keys_df.selectExpr("name AS doc_id", "explode(keys) AS key")
