"""Exact top-k inner-product search by columnar branch and bound (after de Vries et al., 2002).

Queries and candidates are hashed into blocks, each packed into one row. A task processes one tile
(a few blocks from each side) at a time. It transposes each candidate block to one row per dimension
and accumulates scores a few dimensions at a time. The remaining dimensions contribute at most the
product of the two vectors' residual norms, so after each step candidates that cannot reach the top
k are pruned, and later dimensions are read only for the remaining candidates.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from cartcast.llm.ragged import RaggedArray
from cartcast.operators.partitioning import get_shuffle_partitions
from cartcast.operators.ranking import top_k
from cartcast.workspace import scratch_table

# Target total number of vector components per block.
BLOCK_COMPONENTS = 1 << 20
# Maximum number of blocks per side in a tile. Wider tiles reduce block replication.
_TILE_BLOCKS = 4
# The inner product of two vectors with norms below this limit is exact in double precision.
_MAX_SAFE_NORM = 2**26

# Fractions of the dimensions after which candidates are pruned; earlier bounds are too loose.
_PRUNING_CHECKPOINTS = (0.5, 0.75, 0.875, 1.0)
# The top (this value * k) candidates by partial score are fully scored to set the pruning threshold.
_PROBES_PER_RESULT = 4
_ROUNDING_MARGIN = 1e-9


def quantise(vector: Column | str, scale: int) -> Column:
    """Return ``floor(scale * x)`` per component, or null if any is null, NaN or infinite."""
    is_finite = F.forall(vector, lambda x: F.abs(x.cast("double")) < math.inf)
    return F.when(
        is_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


def top_k_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return up to ``k`` candidates with the highest inner product for each query.

    Both inputs need an integer ``vec_id`` and an integer ``vector``, e.g. from :func:`quantise`;
    other columns are ignored. Neither input is collected or broadcast.

    The result has ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``. Ties go to the
    smaller id, and a query never matches its own id. Rows with a null id, vector or component are
    dropped, duplicate ids keep the greatest vector, short vectors are zero-padded, and an empty
    input gives no rows. A 64-bit overflow fails the job only if that score would be returned.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    queries, num_query_blocks = _group_into_blocks(queries, block_components)
    candidates, num_candidate_blocks = _group_into_blocks(candidates, block_components)
    num_partitions = get_shuffle_partitions(queries)
    tile_width = max(
        1,
        min(
            _TILE_BLOCKS,
            math.isqrt(num_query_blocks * num_candidate_blocks // num_partitions),
        ),
    )
    grid = {
        "row": math.ceil(num_query_blocks / tile_width),
        "column": math.ceil(num_candidate_blocks / tile_width),
    }

    def group_by_tile(
        blocks_df: DataFrame, block_axis: str, replication_axis: str
    ) -> GroupedData:
        replicated_df = blocks_df.withColumn(
            block_axis, F.expr(f"block div {tile_width}")
        )
        replicated_df = replicated_df.withColumn(
            replication_axis,
            F.expr(f"explode(sequence(0L, {grid[replication_axis] - 1}))"),
        )
        tiled_df = replicated_df.selectExpr(
            "vectors", f"`row` * {grid['column']} + `column` AS tile"
        )
        return tiled_df.repartition(num_partitions, "tile").groupBy("tile")

    def search(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        return _search_tile(query_table["vectors"], candidate_table["vectors"], k)

    matches_df = (
        group_by_tile(queries, "row", "column")
        .cogroup(group_by_tile(candidates, "column", "row"))
        .applyInArrow(
            search, "query_id bigint, vec_id bigint, score bigint, clipped bigint"
        )
    )
    ranked_df = top_k(
        matches_df, ["query_id"], [F.desc("score"), F.desc("clipped"), "vec_id"], k
    )
    checked_score = "if(clipped = 0, score, raise_error('A best inner product exceeds 64 bits')) AS score"
    return ranked_df.selectExpr("query_id", "rank", "vec_id", checked_score)


class VerticalBlock:
    """Candidate vectors, sorted by ascending id, with each dimension stored contiguously."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self._ids = ids
        # Order dimensions by descending sum of squares so that the bounds tighten early.
        self._order = np.argsort(
            -np.square(vectors.astype(float)).sum(axis=0), kind="stable"
        )
        self._columns = np.ascontiguousarray(vectors.T[self._order])
        self._stops = sorted(
            {
                math.ceil(fraction * len(self._order))
                for fraction in _PRUNING_CHECKPOINTS
            }
        )
        self._remaining = [_l2_norms(self._columns[stop:]) for stop in self._stops]
        self._longest = _l2_norms(self._columns).max(initial=0)

    def best(
        self, query: np.ndarray, query_id: int, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top ``k`` candidates, excluding ``query_id``."""
        query = query[self._order]
        indices, scores = self.survivors(query, query_id, k)
        ranking = np.argsort(-scores, kind="stable")[:k]
        return self._ids[indices[ranking]], scores[ranking]

    def survivors(
        self, query: np.ndarray, query_id: int, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and full scores of the candidates that remain after pruning."""
        margin = _ROUNDING_MARGIN * _l2_norms(query) * self._longest
        indices = np.flatnonzero(self._ids != query_id)
        scores = (query[: self._stops[0]] @ self._columns[: self._stops[0]])[indices]
        for start, stop, residual_norms in zip(
            self._stops, self._stops[1:], self._remaining
        ):
            if len(indices) > _PROBES_PER_RESULT * k:
                probes = np.argpartition(-scores, _PROBES_PER_RESULT * k)[
                    : _PROBES_PER_RESULT * k
                ]
                probe_scores = scores[probes] + query[start:] @ self._columns[
                    start:
                ].take(indices[probes], 1)
                threshold = np.partition(probe_scores, -k)[-k] - margin
                unpruned = np.flatnonzero(
                    scores + _l2_norms(query[start:]) * residual_norms[indices]
                    >= threshold
                )
                indices = indices[unpruned]
                scores = scores[unpruned]
            scores += query[start:stop] @ self._columns[start:stop].take(
                indices, axis=1
            )
        return indices, scores


def _l2_norms(columns: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(columns.astype(float, copy=False)).sum(axis=0))


def _group_into_blocks(df: DataFrame, block_components: int) -> tuple[DataFrame, int]:
    """Hash-partition valid vectors into blocks, deduplicated and sorted by id.

    Returns a DataFrame of ``block`` and ``vectors``, and the number of blocks.
    """
    typed_df = df.select(
        F.col("vec_id").cast("bigint"), F.col("vector").cast("array<bigint>")
    )
    valid_df = typed_df.where(
        F.col("vec_id").isNotNull() & F.forall("vector", F.isnotnull)
    )
    vectors_df = scratch_table(
        valid_df.groupBy("vec_id").agg(F.max("vector").alias("vector"))
    )
    num_components = vectors_df.selectExpr(
        "count(*) * greatest(max(size(vector)), 1)"
    ).first()[0]
    num_blocks = max(1, math.ceil(num_components / block_components))
    blocks_df = vectors_df.withColumn(
        "block", F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks))
    )
    sorted_vectors = F.sort_array(F.collect_list(F.struct("vec_id", "vector"))).alias(
        "vectors"
    )
    return (
        blocks_df.repartition("block").groupBy("block").agg(sorted_vectors),
        num_blocks,
    )


def _search_tile(
    query_blocks: pa.ChunkedArray, candidate_blocks: pa.ChunkedArray, k: int
) -> pa.Table:
    """Return each query's top matches per block; ``clipped`` is the sign of any int64 overflow."""
    results = [np.empty((4, 0), np.int64)]
    limits = np.iinfo(np.int64)
    for queries, candidates in itertools.product(query_blocks, candidate_blocks):
        for query_id, ids, scores in _search_block(
            queries.values, candidates.values, k
        ):
            clipped_scores = (
                scores.clip(limits.min, limits.max)
                if scores.dtype == object
                else scores
            )
            columns = (
                np.full(len(ids), query_id),
                ids,
                clipped_scores,
                np.sign(scores - clipped_scores),
            )
            results.append([column.astype(np.int64) for column in columns])
    return pa.table(
        list(np.hstack(results)), ["query_id", "vec_id", "score", "clipped"]
    )


def _search_block(
    query_block: pa.StructArray, candidate_block: pa.StructArray, k: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each query's id, top ids and scores, separately for small- and large-norm candidates.

    Each search uses the fastest dtype that represents all of its scores exactly.
    """
    queries, vectors = _to_padded_matrices(
        query_block.field("vector"), candidate_block.field("vector")
    )
    ids = candidate_block.field("vec_id").to_numpy()
    norms = _l2_norms(vectors.T)
    for mask in filter(np.any, [norms < _MAX_SAFE_NORM, norms >= _MAX_SAFE_NORM]):
        blocks_by_dtype: dict[type, VerticalBlock] = {}
        score_bounds = _l2_norms(queries.T) * norms[mask].max()
        for query_id, query, bound in zip(
            query_block.field("vec_id").to_numpy(), queries, score_bounds
        ):
            dtype = float if bound < 2**52 else np.int64 if bound < 2**62 else object
            if dtype not in blocks_by_dtype:
                blocks_by_dtype[dtype] = VerticalBlock(
                    ids[mask], vectors[mask].astype(dtype)
                )
            yield query_id, *blocks_by_dtype[dtype].best(
                query.astype(dtype), query_id, k
            )


def _to_padded_matrices(*arrays: pa.Array) -> list[np.ndarray]:
    """Convert arrays of vectors to matrices, zero-padded to a common width."""
    ragged_arrays = [RaggedArray.of_lists(array) for array in arrays]
    width = max(array.lengths.max(initial=0) for array in ragged_arrays)
    matrices = [np.zeros((len(array), width), np.int64) for array in ragged_arrays]
    for matrix, array in zip(matrices, ragged_arrays):
        matrix[array.owners(), array.places()] = array.values
    return matrices
