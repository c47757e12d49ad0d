"""Count BPE tokens without materializing each text's token ids.

The distinct words in a batch are stored in one ragged array and merged together in rank order
(:meth:`Vocabulary.merge`). A text's token count is the number of symbols left in its words after
merging.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cartcast.llm.batches import ColumnArrays, apply_in_chunks, with_struct_fields
from cartcast.llm.vocabulary import Vocabulary
from cartcast.llm.words import sanitised_text

_CHUNK_BYTES = 2 << 20


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``n_tokens``, the exact token count of each full ``text``, to ``docs``.

    No BOS or EOS token is added, and a special token within a text counts as one token. Null or
    empty text has a count of 0. Rows are processed independently: duplicates get identical counts
    and empty input gives empty output. All columns are preserved, except that an existing
    ``n_tokens`` is replaced. No shuffle is required.
    """

    def count_chunk(texts: pa.Array) -> ColumnArrays:
        word_ids, words = vocabulary.pre_tokenizer.split(texts)
        special_lengths = np.ones(len(vocabulary.special_ids), np.int64)
        tokens_per_word = np.concatenate(
            [special_lengths, vocabulary.merge(words).lengths]
        )
        return {"n_tokens": word_ids.holding(tokens_per_word[word_ids.values]).sums()}

    return with_struct_fields(
        docs,
        apply_in_chunks(count_chunk, "n_tokens bigint", sanitised_text(), _CHUNK_BYTES),
    )
