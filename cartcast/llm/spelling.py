"""A common tokenizer interface for encoding text to token ids and looking up each token's bytes."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from cartcast.llm.bulk_encoder import BulkEncoder
from cartcast.llm.ragged import RaggedArray

# The symbol SentencePiece uses to represent a space.
_SPACE_MARK = "▁"


@dataclass(frozen=True)
class SurfaceTokenizer:
    """A tokenizer that adds a prefix space and treats special-token strings as plain text.

    Attributes:
        encode: Encodes an array of texts into one row of token ids per text.
        spellings: The bytes of each token, indexed by token id.
    """

    encode: Callable[[pa.Array], RaggedArray]
    spellings: RaggedArray

    @classmethod
    def load(cls, path: str) -> SurfaceTokenizer:
        """Load a byte-level ``.json`` or SentencePiece ``.model`` tokenizer on the driver."""
        if path.endswith(".model"):
            return cls._of_pieces(Path(path).read_bytes())
        encoder = BulkEncoder.load(path, special_tokens=False)
        return cls(
            lambda texts: encoder.encode_texts(_prepend_space(texts)), encoder.spellings
        )

    @classmethod
    def _of_pieces(cls, model_proto: bytes) -> SurfaceTokenizer:
        model = SentencePieceProcessor(model_proto=model_proto)

        def encode(texts: pa.Array) -> RaggedArray:
            ids = model.encode(texts.to_pylist(), num_threads=1)
            return RaggedArray.of_lists(pa.array(ids, pa.list_(pa.int32())))

        def decode_token(token_id: int) -> bytes:
            piece = model.id_to_piece(token_id)
            if model.is_byte(token_id):
                return bytes([int(piece.strip("<>"), 16)])
            return piece.replace(_SPACE_MARK, " ").encode()

        return cls(
            encode,
            RaggedArray.of_bytes(
                pa.array(map(decode_token, range(model.vocab_size())))
            ),
        )

    def spells(self, ids: RaggedArray, texts: pa.Array) -> np.ndarray:
        """Check whether each row of ``ids`` decodes exactly to its text with a prefix space."""
        tokens = self.spellings.take(ids.values)
        decoded = RaggedArray(tokens.values, tokens.offsets[ids.offsets]).to_binary()
        matches = pc.equal(decoded, _prepend_space(texts).cast(pa.binary()))
        return matches.to_numpy(zero_copy_only=False)


def _prepend_space(texts: pa.Array) -> pa.Array:
    return pc.binary_replace_slice(texts, 0, 0, " ")
