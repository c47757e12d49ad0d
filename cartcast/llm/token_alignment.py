"""Aligning two tokenizations of the same texts, as when one model is distilled into another.

Tokenizers A and B each encode a whole text. Where a token that starts with a space begins at the
same byte in both, the encodings are cut into *windows*, mostly of one word. A window's alignment
follows from its ids alone, so a task works it out once and remembers it under them.

An A and a B token are *linked* if their bytes overlap. The links of a text form a staircase, which
is kept as one *move* per link: 1 if the A token ends with it, 2 if the B token does, and 3 if both
do, which closes a *group*.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartcast.limits import BROADCAST_ROWS
from cartcast.llm.batches import (
    ColumnArrays,
    iter_chunk_slices,
    apply_in_chunks,
    temp_column_name,
    with_struct_fields,
    left_join_lookup,
)
from cartcast.llm.memo import ArrayCache
from cartcast.llm.ragged import RaggedArray, lengths_to_offsets
from cartcast.llm.spelling import SurfaceTokenizer
from cartcast.llm.words import sanitised_text

A_ENDS, B_ENDS, GROUP_ENDS = 1, 2, 3

_ALIGNMENT_COLUMNS = ("a_ids", "b_ids", "moves")
_ALIGNMENT_SCHEMA = (
    "a_ids binary, b_ids binary, moves binary, n_a bigint, n_b bigint, n_groups bigint"
)
# Sentinel id -1, which separates the A and B ids in a window's cache key.
_KEY_SEPARATOR = b"\xff" * 4
_LINK_BATCH_SIZE = 1 << 16


def align_tokens(
    docs: DataFrame, a: SurfaceTokenizer, b: SurfaceTokenizer
) -> DataFrame:
    """Add the token alignment of each full ``text`` to ``docs``, without a shuffle.

    ``a_ids``, ``b_ids`` and ``moves`` hold the packed alignment; read it with :func:`token_ids`,
    :func:`token_links` and :func:`format_alignment_groups`. ``n_a``, ``n_b`` and ``n_groups`` hold
    the token and group counts. Existing columns with these names are replaced. A text has no tokens
    if it is null or empty, or does not round-trip exactly through both tokenizers. Rows are
    processed independently: duplicates get identical alignments and empty input gives empty output.
    """
    return with_struct_fields(
        docs,
        apply_in_chunks(WindowAligner(a, b).align, _ALIGNMENT_SCHEMA, sanitised_text()),
    )


def token_ids(side: Literal["a", "b"]) -> Column:
    """Return an aligned row's token ids for the given tokenizer."""

    def extract_ids(alignments: _Alignments) -> pa.Array:
        ids, end_flag = (
            (alignments.a, A_ENDS) if side == "a" else (alignments.b, B_ENDS)
        )
        return alignments.moves.where(alignments.ends(end_flag)).holding(ids).to_lists()

    return _map_alignments(extract_ids, "array<int>")


def token_links() -> Column:
    """Return an aligned row's links, each with the zero-based indices of its tokens and ``group``."""

    def extract_links(alignments: _Alignments) -> pa.Array:
        moves = alignments.moves
        end_flags = {"a": A_ENDS, "b": B_ENDS, "group": GROUP_ENDS}
        row_starts = np.repeat(moves.offsets[:-1], moves.lengths)
        global_indices = map(alignments.ended_before, end_flags.values())
        fields = [
            (indices - indices[row_starts]).astype(np.int32)
            for indices in global_indices
        ]
        return moves.holding(
            pa.StructArray.from_arrays(fields, list(end_flags))
        ).to_lists()

    return _map_alignments(extract_links, "array<struct<a: int, b: int, group: int>>")


def format_alignment_groups() -> Column:
    """Format an aligned row's groups of token ids as ``a1,a2|b1;a3|b2,b3``."""
    return _map_alignments(_Alignments.written, "string")


def count_links(aligned: DataFrame) -> DataFrame:
    """Return the link ``count`` for each (``a_id``, ``b_id``) pair across all aligned rows.

    ``is_best`` flags the most frequent pair for each B id, including ties.
    """

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for alignments in _Alignments.in_pieces(*batch.columns):
                pairs, counts = np.unique(alignments.pairs().values, return_counts=True)
                yield pa.record_batch({"pair": pairs, "count": counts})

    partial_counts = aligned.select(*_ALIGNMENT_COLUMNS).mapInArrow(
        count_pairs, "pair bigint, count bigint"
    )
    counts = partial_counts.groupBy("pair").agg(F.sum("count").alias("count"))
    max_count = F.max("count").over(Window.partitionBy("b_id"))
    return counts.select(*_unpack_id_pair("pair"), "count").withColumn(
        "is_best", F.col("count") == max_count
    )


def with_link_support(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """Add link support metrics to aligned rows, using the stored output of :func:`count_links`.

    ``n_best`` is the number of links whose id pair is flagged ``is_best``, and ``count_sum`` is the
    sum of the counts of all the row's links; both replace any existing column of that name. The
    most frequent pairs, up to the broadcast limit, are looked up within each task. Only the
    remaining pairs are joined, which keeps hot keys out of the join.
    """
    limit = BROADCAST_ROWS.of(counts)
    fits_broadcast = counts.count() <= limit
    frequent = (
        counts
        if fits_broadcast
        else counts.orderBy(F.desc("count"), "a_id", "b_id").limit(limit)
    )
    frequent = frequent.select(
        "a_id", "b_id", F.col("is_best").cast("bigint"), "count"
    ).toArrow()
    a_ids, b_ids, *metrics = (column.to_numpy() for column in frequent.columns)
    index, metrics = pd.Index(_pack_id_pair(a_ids, b_ids)), [
        np.append(values, 0) for values in metrics
    ]

    def sum_frequent_support(alignments: _Alignments) -> pa.Array:
        pairs = alignments.pairs()
        positions = index.get_indexer(pairs.values)
        sums = [pairs.holding(values[positions]).sums() for values in metrics]
        return RaggedArray.of_matrix(np.column_stack(sums)).to_lists()

    def find_rare_pairs(alignments: _Alignments) -> pa.Array:
        pairs = alignments.pairs()
        return pairs.where(index.get_indexer(pairs.values) < 0).to_lists()

    frequent_col = temp_column_name()
    rare_col = temp_column_name()
    df = aligned.withColumns(
        {
            frequent_col: _map_alignments(sum_frequent_support, "array<bigint>"),
            rare_col: F.lit([0, 0]),
        }
    )
    if not fits_broadcast:
        join_key = F.struct("doc_id", F.xxhash64(*_ALIGNMENT_COLUMNS).alias("content"))
        rare_pairs = aligned.select(
            join_key.alias("name"),
            _map_alignments(find_rare_pairs, "array<bigint>").alias("rare"),
        )
        df = left_join_lookup(
            df,
            join_key,
            _join_rare_pair_support(rare_pairs, counts).toDF("name", rare_col),
            "name",
        )
    n_best, count_sum = (
        F.col(frequent_col)[i] + F.coalesce(F.col(rare_col)[i], F.lit(0))
        for i in (0, 1)
    )
    return df.withColumns({"n_best": n_best, "count_sum": count_sum}).drop(
        frequent_col, rare_col
    )


class WindowAligner:
    """Aligns texts within a task, using a bounded cache of moves keyed by each window's ids."""

    def __init__(self, a: SurfaceTokenizer, b: SurfaceTokenizer):
        self._a, self._b = a, b
        self._memo = ArrayCache(np.uint8)

    def align(self, texts: pa.Array) -> ColumnArrays:
        """Compute the output columns of :func:`align_tokens` for a batch of texts."""
        a, b = self._a.encode(texts), self._b.encode(texts)
        is_valid = pc.binary_length(texts).to_numpy() > 0
        is_valid &= self._a.spells(a, texts) & self._b.spells(b, texts)
        a, b = (ids.where(np.repeat(is_valid, ids.lengths)) for ids in (a, b))
        a_windows, b_windows = self.windows(a, b)
        window_moves = self._remembered_moves(a_windows, b_windows)
        moves = RaggedArray(
            window_moves.values,
            window_moves.offsets[a_windows.offsets.searchsorted(a.offsets)],
        )
        return {
            "a_ids": _pack_ids(a, self._a),
            "b_ids": _pack_ids(b, self._b),
            "moves": moves.to_binary(),
            "n_a": a.lengths,
            "n_b": b.lengths,
            "n_groups": moves.where(moves.values == GROUP_ENDS).lengths,
        }

    def windows(
        self, a: RaggedArray, b: RaggedArray
    ) -> tuple[RaggedArray, RaggedArray]:
        """Split both encodings into one row per window.

        The start of each text and every A token with a leading space are candidate split points. A
        candidate is used only if B has a token boundary at the same byte offset.
        """
        token_bytes = self._a.spellings
        is_candidate = np.append(
            token_bytes.values[token_bytes.offsets[a.values]] == ord(" "), True
        )
        is_candidate[a.offsets] = True
        a_splits, (a_bounds, b_bounds) = np.flatnonzero(is_candidate), self._bounds(
            a, b
        )
        b_splits = b_bounds.searchsorted(a_bounds[a_splits])
        is_shared = b_bounds[b_splits] == a_bounds[a_splits]
        return RaggedArray(a.values, a_splits[is_shared]), RaggedArray(
            b.values, b_splits[is_shared]
        )

    def moves(self, a: RaggedArray, b: RaggedArray) -> RaggedArray:
        """Compute each window's moves from the end byte offsets of its tokens."""
        a_bounds, b_bounds = self._bounds(a, b)
        end_flags = np.zeros(a_bounds[-1], np.uint8)
        end_flags[a_bounds[1:] - 1] = A_ENDS
        end_flags[b_bounds[1:] - 1] |= B_ENDS
        return RaggedArray(end_flags, a_bounds[a.offsets]).where(end_flags > 0)

    def _remembered_moves(self, a: RaggedArray, b: RaggedArray) -> RaggedArray:
        """Return :meth:`moves`, computing them only for distinct windows missing from the cache."""
        keys = pc.binary_join_element_wise(a.to_binary(), b.to_binary(), _KEY_SEPARATOR)
        keys = keys.dictionary_encode()
        key_ids = keys.indices.to_numpy()
        representatives = np.empty(len(keys.dictionary), np.int64)
        representatives[key_ids] = np.arange(len(key_ids))

        def compute_missing(missing: np.ndarray) -> RaggedArray:
            return self.moves(
                a.take(representatives[missing]), b.take(representatives[missing])
            )

        return self._memo.rows(keys.dictionary, compute_missing).take(key_ids)

    def _bounds(self, a: RaggedArray, b: RaggedArray) -> list[np.ndarray]:
        """Return each side's token start offsets in bytes, followed by the final end offset."""
        sides = (self._a, a), (self._b, b)
        return [
            lengths_to_offsets(tokenizer.spellings.lengths[ids.values])
            for tokenizer, ids in sides
        ]


@dataclass(frozen=True)
class _Alignments:
    """Unpacked token ids and moves for a chunk of aligned rows."""

    a: np.ndarray
    b: np.ndarray
    moves: RaggedArray

    @classmethod
    def in_pieces(
        cls, a_ids: pa.Array, b_ids: pa.Array, moves: pa.Array
    ) -> Iterator[_Alignments]:
        for chunk in iter_chunk_slices(moves, _LINK_BATCH_SIZE):
            chunk_moves = RaggedArray.of_bytes(moves[chunk])
            a = _unpack_ids(a_ids[chunk], np.count_nonzero(chunk_moves.values & A_ENDS))
            b = _unpack_ids(b_ids[chunk], np.count_nonzero(chunk_moves.values & B_ENDS))
            yield cls(a, b, chunk_moves)

    def ends(self, end_flag: int) -> np.ndarray:
        """Return a mask of the links that end an A token, B token or group, per ``end_flag``."""
        return self.moves.values & end_flag == end_flag

    def ended_before(self, end_flag: int) -> np.ndarray:
        """Return the index of each link's A token, B token or group, counted across all rows."""
        return lengths_to_offsets(self.ends(end_flag))[:-1]

    def pairs(self) -> RaggedArray:
        """Return each link's two token ids packed into one integer."""
        a = self.a[self.ended_before(A_ENDS)]
        b = self.b[self.ended_before(B_ENDS)]
        return self.moves.holding(_pack_id_pair(a, b))

    def written(self) -> pa.Array:
        """Format each row as a string, via 8-byte token cells of digits, padding and a delimiter."""
        is_group_end = self.ends(GROUP_ENDS)
        a_stops, b_stops = (
            np.cumsum(self.ends(flag))[is_group_end] for flag in (A_ENDS, B_ENDS)
        )
        group_sizes = np.diff(np.column_stack([a_stops, b_stops]), axis=0, prepend=0)
        is_b = np.repeat(np.tile([False, True], len(group_sizes)), group_sizes.ravel())
        ids = np.empty(len(is_b), np.int32)
        ids[~is_b], ids[is_b] = self.a, self.b

        codes, unique_ids = pd.factorize(ids)
        cells = unique_ids.astype("S8")[codes].view(np.uint8).reshape(-1, 8)
        a_last, b_last = np.cumsum(group_sizes).reshape(-1, 2).T - 1
        row_offsets = np.append(0, b_last + 1)[self.moves.where(is_group_end).offsets]
        delimiters = cells[:, -1]
        delimiters[:], delimiters[a_last], delimiters[b_last] = b",|;"
        delimiters[row_offsets[row_offsets > 0] - 1] = 0
        padded = RaggedArray(cells.ravel(), 8 * row_offsets)
        return pa.array(
            [row.tobytes().translate(None, b"\0") for row in padded], pa.string()
        )


def _map_alignments(
    func: Callable[[_Alignments], pa.Array], return_type: str
) -> Column:
    """Build a column of ``return_type`` by applying ``func`` to chunks of aligned rows."""

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(list(map(func, _Alignments.in_pieces(*columns))))

    return F.arrow_udf(apply, return_type)(*_ALIGNMENT_COLUMNS)


def _join_rare_pair_support(rare_pairs: DataFrame, counts: DataFrame) -> DataFrame:
    """Return the number of best links and the summed counts of the ``rare`` pairs per ``name``."""
    links = rare_pairs.dropDuplicates(["name"]).select(
        "name", F.explode("rare").alias("pair")
    )
    links = links.select("name", *_unpack_id_pair("pair")).join(
        counts, ["a_id", "b_id"]
    )
    return links.groupBy("name").agg(F.array(F.count_if("is_best"), F.sum("count")))


def _pack_ids(ids: RaggedArray, tokenizer: SurfaceTokenizer) -> pa.Array:
    """Pack each row's ids as the narrowest little-endian integers that fit the vocabulary."""
    width = np.min_scalar_type(len(tokenizer.spellings)).itemsize
    return ids.holding(ids.values.astype(f"<u{width}")).to_binary()


def _unpack_ids(packed: pa.Array, count: int) -> np.ndarray:
    data = RaggedArray.of_bytes(packed).values
    return data.view(f"<u{len(data) // count if count else 1}").astype(np.int32)


def _pack_id_pair(a_ids: np.ndarray, b_ids: np.ndarray) -> np.ndarray:
    return a_ids.astype(np.int64) << 32 | b_ids


def _unpack_id_pair(pair_col: str) -> list[Column]:
    return [
        F.expr(f"int({pair_col} >> 32) AS a_id"),
        F.expr(f"int({pair_col} & {2**32 - 1}) AS b_id"),
    ]
