"""Pack documents into training sequences without splitting any that fit (Ding et al., 2024).

Pieces are sorted by length and distributed round-robin to the leaves of a tree, so that every leaf
gets the same length distribution. Each node runs best-fit decreasing and emits the bins that are
nearly full. Its underfull bins become the items of its parent, and the root emits all that remain.

Token ids are either an integer array or a binary of little-endian 32-bit integers, which is cheaper
to transfer and which a trainer can read without parsing. Pieces and sequences keep the input format.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from cartcast.operators.scans import add_window_columns
from cartcast.workspace import scratch_table

_ID_BYTES = 4
_PLACEMENT_SCHEMA = (
    "node bigint, name bigint, bin bigint, offset bigint, residual bigint"
)


@dataclass(frozen=True)
class PackingTree:
    """Tree configuration. The packing depends only on this and the pieces, never on the cluster.

    Attributes:
        node_items: The maximum number of items that one node packs.
        fan_in: The number of children per node. Each child passes up its emptiest underfull bins,
            limited to its share of ``node_items``. At most one bin is half empty, so repacking
            the others would gain little.
        full_share: The fill ratio at which a bin is emitted immediately.
    """

    node_items: int = 8192
    fan_in: int = 16
    full_share: float = 0.99

    def __post_init__(self) -> None:
        if not (2 <= self.fan_in <= self.node_items and 0 < self.full_share <= 1):
            raise ValueError(
                f"{self} needs 2 <= fan_in <= node_items and 0 < full_share <= 1"
            )


def split_into_pieces(encoded_df: DataFrame, capacity: int, end_id: int) -> DataFrame:
    """Append ``end_id`` to each row's ``token_ids`` and split those longer than ``capacity``.

    Returns ``doc_id``, the zero-based ``piece`` index, its ``start`` in the document, its
    ``length`` and its ``token_ids``. Only a document's first piece can be shorter than
    ``capacity``. Null or empty token ids give a piece with just ``end_id``. Rows with a null or
    duplicate ``doc_id`` are kept, other columns are ignored, and empty input gives empty output.
    """
    if capacity < 1:
        raise ValueError(f"A sequence needs room for a token, not {capacity}")
    if _has_binary_ids(encoded_df):
        eos = F.lit(end_id.to_bytes(_ID_BYTES, "little"))
        size_sql = f"length(ids) div {_ID_BYTES}"
        slice_sql = (
            f"substring(ids, int(start * {_ID_BYTES}) + 1, int(length * {_ID_BYTES}))"
        )
    else:
        eos = F.array(F.lit(end_id))
        size_sql = "size(ids)"
        slice_sql = "slice(ids, int(start) + 1, int(length))"
    ids_with_eos = F.coalesce(F.concat("token_ids", eos), eos)
    piece_index_sql = f"explode(sequence(0, int(({size_sql} - 1) div {capacity})))"
    stop_sql = f"({size_sql} - 1) % {capacity} + 1 + bigint(piece) * {capacity}"
    return (
        encoded_df.select("doc_id", ids_with_eos.alias("ids"))
        .selectExpr("*", f"{piece_index_sql} AS piece")
        .withColumn("start", F.expr(f"greatest({stop_sql} - {capacity}, 0)"))
        .withColumn("length", F.expr(f"{stop_sql} - start"))
        .withColumn("token_ids", F.expr(slice_sql))
        .drop("ids")
    )


def pack_pieces(
    pieces_df: DataFrame, capacity: int, tree: PackingTree = PackingTree()
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and a contiguous ``offset``, replacing any such columns.

    Requires ``doc_id``, ``piece`` and ``length``; the first two break ties in length, nulls first.
    Duplicate rows are placed separately, a null or negative length counts as zero, and a length
    above ``capacity`` raises ``ValueError``. Empty input gives empty output. Only the lengths are
    shuffled through the tree, not the payload.
    """
    length = F.greatest("length", F.lit(0)).cast("bigint").alias("length")
    row_id = F.monotonically_increasing_id().alias("name")
    rows_df = scratch_table(
        pieces_df.select(F.struct("*").alias("row"), length, row_id)
    )
    n_pieces, max_length = rows_df.agg(F.count("*"), F.max("length")).first()
    if n_pieces and max_length > capacity:
        raise ValueError(
            f"A piece of {max_length} tokens does not fit a sequence of {capacity}"
        )

    sort_key = F.struct(
        (-F.col("length")).alias("shortness"), "row.doc_id", "row.piece", "name"
    )
    keyed_df = rows_df.select("name", "length", sort_key.alias("key"))
    ranked_df = add_window_columns(keyed_df, [], ["key"], sums={"rank": F.lit(1)}).drop(
        "key"
    )
    *lower_levels, layout_df = _compute_placements(
        ranked_df, math.ceil(n_pieces / tree.node_items) or 1, capacity, tree
    )
    for level_df in reversed(lower_levels):
        parent_df = layout_df.selectExpr(
            "name AS bin", "bin AS outer_bin", "offset AS shift"
        )
        layout_df = level_df.join(parent_df, "bin", "left").selectExpr(
            "name",
            "coalesce(outer_bin, bin) AS bin",
            "offset + coalesce(shift, 0) AS offset",
        )
    row = (
        F.col("row")
        .withField("sequence_id", F.col("bin"))
        .withField("offset", F.col("offset"))
    )
    return rows_df.join(layout_df, "name").select(row.alias("row")).select("row.*")


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate the ``token_ids`` of each ``sequence_id``, with its ``doc_ids`` and ``offsets``.

    The offsets mark document boundaries, so that a trainer can mask cross-document attention.
    """
    pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "token_ids"))
    ).alias("parts")
    sequences_df = packed_df.groupBy("sequence_id").agg(pieces)
    concat_sql = "flatten(parts.token_ids)"
    if _has_binary_ids(packed_df):
        concat_sql = (
            "aggregate(parts.token_ids, X'', (so_far, ids) -> concat(so_far, ids))"
        )
    return sequences_df.selectExpr(
        "sequence_id",
        f"{concat_sql} AS token_ids",
        "parts.doc_id AS doc_ids",
        "parts.offset AS offsets",
    )


def pack_best_fit(lengths: Sequence[int], capacity: int) -> Iterator[tuple[int, int]]:
    """Put each item in the fullest bin it fits; yield the bin's first item index and the offset."""
    open_bins: list[tuple[int, int]] = []
    for item_index, length in enumerate(lengths):
        pos = bisect_left(open_bins, (length,))
        remaining, bin_id = (
            open_bins.pop(pos) if pos < len(open_bins) else (capacity, item_index)
        )
        yield bin_id, capacity - remaining
        if remaining > length:
            insort(open_bins, (remaining - length, bin_id))


def _has_binary_ids(df: DataFrame) -> bool:
    return isinstance(df.select("token_ids").schema[0].dataType, BinaryType)


def _compute_placements(
    items_df: DataFrame, n_nodes: int, capacity: int, tree: PackingTree
) -> Iterator[DataFrame]:
    """Yield a materialised table per tree level, leaves first, of each item's bin and offset.

    Items are identified by ``name``, and bins by the ``rank`` of their first item. If a bin is
    passed to the parent node, that item's ``residual`` holds the bin's total length.
    """

    def pack_node(table: pa.Table) -> pa.Table:
        table = table.sort_by([("length", "descending"), ("rank", "ascending")])
        lengths = table["length"].to_numpy()
        bin_ids, offsets = np.array(list(pack_best_fit(lengths.tolist(), capacity))).T
        bin_sizes = np.bincount(bin_ids, lengths, len(table)).astype(np.int64)
        bins = np.unique(bin_ids)
        underfull = bins[bin_sizes[bins] < tree.full_share * capacity]
        emptiest = underfull[np.argsort(bin_sizes[underfull], kind="stable")]
        emitted = np.ones(len(table), bool)
        emitted[emptiest[: tree.node_items // tree.fan_in]] = False
        arrays = [
            table["rank"].take(bin_ids),
            pa.array(offsets),
            pa.array(bin_sizes, mask=emitted),
        ]
        column_names = ["node", "name", "bin", "offset", "residual"]
        return pa.table([table["node"], table["name"], *arrays], column_names)

    items_df = items_df.withColumn("node", F.col("rank") % n_nodes)
    while True:
        level_df = scratch_table(
            items_df.groupBy("node").applyInArrow(pack_node, _PLACEMENT_SCHEMA)
        )
        yield level_df
        if n_nodes == 1:
            return
        n_nodes = math.ceil(n_nodes / tree.fan_in)
        items_df = level_df.where("residual IS NOT NULL").selectExpr(
            "bin AS name",
            "residual AS length",
            "bin AS rank",
            f"node div {tree.fan_in} AS node",
        )
