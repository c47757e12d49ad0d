"""Exact k-nearest-neighbour search by Jaccard similarity.

Tokens are sorted by ascending frequency. Two similar sets share the bucket of their first common
token, which must fall within the prefix of both (prefix filtering). Each set carries its suffix
from that token on, so the task processing a bucket computes overlaps locally and emits only the
top k matches per set. All other candidate pairs are never shuffled or stored. Skewed buckets are
split into tiles of bounded size, and identical sets are deduplicated before the search.

Near-duplicates differ in their rare tokens and share the rest. Among the sets in a bucket with the
same suffix, only the smallest few can be in any set's top k, so only those are used as candidates.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.limits import GROUP_ROWS
from cartcast.operators.joins import broadcast_if_small
from cartcast.operators.partitioning import get_shuffle_partitions
from cartcast.operators.ranking import top_k
from cartcast.operators.reshape import union_all
from cartcast.workspace import materialise

# Larger sets are not replicated per token. They share a single bucket with their potential matches.
_MAX_PREFIXED_SIZE = 256

# Size of each part of a skewed bucket, as a multiple of GROUP_ROWS. A tile consists of two parts.
_GROUPS_IN_PART = 5

# Candidates are compared in blocks (slabs) of growing size, so early matches prune most later ones.
_FIRST_SLAB, _LARGEST_SLAB = 128, 4096
# Cell limits for a block's token incidence matrix and for the matrix rows summed in one step.
_TABLE_CELLS, _CELLS_AT_ONCE = 2**25, 2**20


def find_nearest_sets(
    tokens_df: DataFrame, k: int, min_similarity: float, min_size: int = 1
) -> DataFrame:
    """Return each set's ``k`` nearest neighbours with a similarity of at least ``min_similarity``.

    Args:
        tokens_df: Distinct ``(id, token)`` rows. Sets with fewer than ``min_size`` tokens are
            excluded.

    Returns:
        ``id``, ``neighbour_id``, the number of ``shared`` tokens and the ``similarity``.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError(
            f"The least similarity must be above 0 and at most 1: {min_similarity}"
        )
    sets_df = materialise(
        _sort_tokens_by_frequency(tokens_df).where(F.size("tokens") >= min_size)
    )
    search = PrefixFilterSearch.of(sets_df, k, min_similarity, min_size)
    distinct_sets = search.kinds
    self_pairs = distinct_sets.selectExpr(
        "kind", "kind AS other", "bigint(size) AS shared", "1D AS similarity"
    )
    # A pair's overlap is exact in its first common bucket and undercounted in later ones.
    pairs = (
        union_all([self_pairs, *search.candidates()])
        .repartition("kind")
        .groupBy("kind", "other")
        .agg(F.max("shared").alias("shared"), F.max("similarity").alias("similarity"))
    )
    neighbours = (
        top_k(pairs, ["kind"], [F.desc("similarity"), "other"], k + 1)
        .join(distinct_sets.selectExpr("kind AS other", "ids"), "other")
        .select("kind", "shared", "similarity", F.explode("ids").alias("neighbour_id"))
    )
    sort_order = [F.desc("similarity"), "neighbour_id"]
    top_neighbours = materialise(
        top_k(neighbours, ["kind"], sort_order, k + 1).drop("rank")
    )
    candidates = sets_df.join(distinct_sets.select("tokens", "kind"), "tokens").join(
        top_neighbours, "kind"
    )
    nearest = top_k(candidates.where("id != neighbour_id"), ["id"], sort_order, k)
    return nearest.select("id", "neighbour_id", "shared", "similarity")


def _sort_tokens_by_frequency(tokens_df: DataFrame) -> DataFrame:
    tokens_df = materialise(tokens_df)
    token_counts = broadcast_if_small(tokens_df.groupBy("token").count())
    sorted_tokens = F.sort_array(F.collect_list(F.struct("count", "token")))
    return (
        tokens_df.join(token_counts, "token")
        .groupBy("id")
        .agg(sorted_tokens["token"].alias("tokens"))
    )


@dataclass(frozen=True)
class PrefixFilterSearch:
    """Finds each set's top matches in every bucket it is assigned to.

    Each entry consists of a ``bucket``, the set's ``kind`` (its id after deduplication), its
    ``size`` and its ``tail`` (the token suffix starting at the bucket's token).
    """

    kinds: DataFrame
    k: int
    min_similarity: float
    min_size: int

    @classmethod
    def of(
        cls, sets_df: DataFrame, k: int, min_similarity: float, min_size: int
    ) -> PrefixFilterSearch:
        """Build a search from rows of ``id`` and ``tokens``, sorted by ascending frequency."""
        # Keeping k + 1 ids per group of identical sets is enough to fill any neighbour list.
        distinct_sets = (
            top_k(sets_df, ["tokens"], ["id"], k + 1)
            .groupBy("tokens")
            .agg(F.min("id").alias("kind"), F.collect_list("id").alias("ids"))
            .where("kind IS NOT NULL")
            .withColumn("size", F.size("tokens"))
        )
        return cls(materialise(distinct_sets), k, min_similarity, min_size)

    def candidates(self) -> Iterator[DataFrame]:
        """Yield candidate pairs as DataFrames of ``(kind, other, shared, similarity)``.

        Every true nearest neighbour appears at least once with its exact overlap and similarity.
        Other rows may underestimate these values but never overestimate them.
        """
        max_overlap = F.col("size") - F.col("skipped")
        min_union_size = F.col("size") + F.greatest(
            self.min_size - max_overlap, F.lit(0)
        )
        prefix_entries = (
            self.kinds.where(F.col("size") <= _MAX_PREFIXED_SIZE)
            .selectExpr("*", "posexplode(tokens) AS (skipped, token)")
            .where(max_overlap / min_union_size >= self.min_similarity)
            .withColumn("tail", F.expr("slice(tokens, skipped + 1, size)"))
            .selectExpr("xxhash64(token) AS bucket", "kind", "size", "tail")
        )
        yield self._compare(
            prefix_entries, _GROUPS_IN_PART * GROUP_ROWS.of(prefix_entries)
        )
        if not self.kinds.where(F.col("size") > _MAX_PREFIXED_SIZE).isEmpty():
            large_sets = self.kinds.where(
                F.col("size") >= self.min_similarity * _MAX_PREFIXED_SIZE
            )
            large_sets = large_sets.selectExpr(
                "0L AS bucket", "kind", "size", "tokens AS tail"
            )
            yield self._compare(
                large_sets, -(-GROUP_ROWS.of(large_sets) // _GROUPS_IN_PART)
            )

    def _compare(self, entries: DataFrame, rows_per_part: int) -> DataFrame:
        """Find each entry's top matches per bucket, with one tile per pair of bucket parts."""
        bucket_sizes = materialise(entries.groupBy("bucket").count())
        bucket_sizes = bucket_sizes.withColumn(
            "parts", F.greatest(F.ceil(F.col("count") / rows_per_part), F.lit(2))
        )
        num_replicated_rows, num_skewed = bucket_sizes.selectExpr(
            "coalesce(sum(count * (parts - 1)), 0)", "count_if(parts > 2)"
        ).first()
        skewed_buckets = broadcast_if_small(
            bucket_sizes.where("parts > 2").drop("count"), num_skewed
        )
        num_tasks = max(
            get_shuffle_partitions(entries), num_replicated_rows // rows_per_part
        )
        tile_expr = (
            "xxhash64(bucket, least(part, facing), greatest(part, facing)) AS tile"
        )
        tiles = (
            entries.join(skewed_buckets, "bucket", "left")
            .fillna({"parts": 2})
            .withColumn("part", F.expr("pmod(xxhash64(kind), parts)"))
            .withColumn("facing", F.expr("explode(sequence(0, parts - 1))"))
            .where("part != facing")
            .selectExpr(
                tile_expr, "kind", "size", "tail", "xxhash64(tail) AS tail_hash"
            )
            .withColumn("task", F.pmod("tile", F.lit(num_tasks)).cast("int"))
        )
        k, min_similarity = self.k, self.min_similarity
        id_type = dict(entries.dtypes)["kind"]
        return (
            tiles.repartitionById(num_tasks, "task")
            .groupBy("task")
            .applyInArrow(
                lambda table: _search_tiles(table, k, min_similarity),
                f"kind {id_type}, other {id_type}, shared bigint, similarity double",
            )
        )


def _search_tiles(entries: pa.Table, k: int, min_similarity: float) -> pa.Table:
    """Return the top ``k`` matches for each entry within its tile."""
    entries = entries.sort_by(
        [(name, "ascending") for name in ("tile", "size", "kind")]
    )
    tile_ids, set_ids, sizes, suffix_hashes = (
        entries[name].to_numpy() for name in ("tile", "kind", "size", "tail_hash")
    )
    suffixes = entries["tail"].combine_chunks()
    matches = [np.empty((3, 0), np.int64)]
    for start, stop in pairwise(
        [0, *np.flatnonzero(tile_ids[1:] != tile_ids[:-1]) + 1, len(tile_ids)]
    ):
        if stop - start > 1:
            tile_columns = (
                column[start:stop]
                for column in (set_ids, sizes, suffixes, suffix_hashes)
            )
            matches.append(
                _find_tile_neighbours(*tile_columns, k, min_similarity)
                + [[start], [start], [0]]
            )
    query_idx, match_idx, overlap = np.hstack(matches)
    similarity = overlap / (sizes[query_idx] + sizes[match_idx] - overlap)
    column_names = ["kind", "other", "shared", "similarity"]
    return pa.table(
        [set_ids[query_idx], set_ids[match_idx], overlap, similarity], column_names
    )


def _find_tile_neighbours(
    set_ids: np.ndarray,
    sizes: np.ndarray,
    suffixes: pa.ListArray,
    suffix_hashes: np.ndarray,
    k: int,
    min_similarity: float,
) -> np.ndarray:
    """Return the top matches in one tile as a 3 x n array of query index, match index and overlap.

    The inputs must be sorted by ascending set size.
    """
    lengths = np.diff(suffixes.offsets)
    encoded = suffixes.flatten().dictionary_encode()
    tokens = encoded.indices.to_numpy()
    num_tokens = len(encoded.dictionary)
    offsets = np.cumsum(lengths) - lengths
    queries = np.argsort(-lengths)
    suffix_order = np.argsort(suffix_hashes, kind="stable")
    candidates = np.sort(
        suffix_order[_rank_within_ties(suffix_hashes[suffix_order]) <= k]
    )
    top_pairs = np.empty((3, 0), np.int64)
    thresholds = np.full(len(set_ids), float(min_similarity))
    count_dtype = np.min_scalar_type(lengths.max())
    block_size = _FIRST_SLAB
    while candidates.size:
        block_size = min(block_size, _LARGEST_SLAB, _TABLE_CELLS // num_tokens + 1)
        block = candidates[:block_size]
        candidates = candidates[block_size:]
        block_size = 2 * block_size
        min_overlap = np.ceil(
            thresholds / (1 + thresholds) * (sizes + sizes[block[0]]) - 1e-6
        )
        queries = queries[lengths[queries] >= min_overlap[queries]]
        if not queries.size:
            break
        # The last row of the incidence matrix stays zero and is used to pad shorter suffixes.
        incidence = np.zeros((num_tokens + 1, len(block)), count_dtype)
        col_idx = np.repeat(np.arange(len(block)), lengths[block])
        incidence[
            tokens[offsets[block][col_idx] + _rank_within_ties(col_idx)], col_idx
        ] = 1
        matches, pending = [top_pairs], queries
        while pending.size:
            positions = np.arange(lengths[pending[0]])[:, None]
            batch_size = _CELLS_AT_ONCE // (len(positions) * len(block)) + 1
            batch = pending[:batch_size]
            pending = pending[batch_size:]
            batch_tokens = np.where(
                positions < lengths[batch],
                tokens.take(offsets[batch] + positions, mode="clip"),
                -1,
            )
            overlaps = incidence[batch_tokens].sum(axis=0, dtype=count_dtype)
            flat_idx = np.flatnonzero(
                overlaps >= min_overlap[batch, None].astype(count_dtype)
            )
            batch_idx, block_idx = np.divmod(flat_idx, len(block))
            pairs = np.array(
                [batch[batch_idx], block[block_idx], overlaps.take(flat_idx)]
            )
            matches.append(_keep_top_k(pairs, set_ids, sizes, thresholds, k))
        top_pairs = _keep_top_k(np.hstack(matches), set_ids, sizes, thresholds, k)
    return top_pairs


def _keep_top_k(
    pairs: np.ndarray,
    set_ids: np.ndarray,
    sizes: np.ndarray,
    thresholds: np.ndarray,
    k: int,
) -> np.ndarray:
    """Keep each query's top ``k`` pairs that meet its similarity threshold.

    Once a query has ``k`` matches, its entry in ``thresholds`` is raised in place to the similarity
    of the k-th match.
    """
    query_idx, match_idx, overlap = pairs
    similarity = overlap / (sizes[query_idx] + sizes[match_idx] - overlap)
    order = np.flatnonzero(
        (similarity >= thresholds[query_idx]) & (query_idx != match_idx)
    )
    order = order[
        np.lexsort((set_ids[match_idx[order]], -similarity[order], query_idx[order]))
    ]
    ranks = _rank_within_ties(query_idx[order])
    kth_idx = order[ranks == k - 1]
    thresholds[query_idx[kth_idx]] = similarity[kth_idx]
    return pairs[:, order[ranks < k]]


def _rank_within_ties(sorted_values: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each value within its run of equal values."""
    return np.arange(len(sorted_values)) - sorted_values.searchsorted(sorted_values)
