"""Near-duplicate detection by the Jaccard similarity of word shingles.

Documents with identical shingle sets are first deduplicated to one representative. The
representatives' MinHash signatures go into a :class:`HammingIndex`, which makes every pair within
its radius a candidate. A candidate pair is linked once verified against the full shingle sets.

Candidate pairs are never materialised as rows. Documents that share index keys are grouped around
an anchor document (the ``family`` column), and large groups are split into *blocks* of bounded
size. A task compares one block with itself or with one other block (a ``tile``) and returns a
spanning forest. Two exact optimisations keep large groups cheap. A document with too many unique
shingles cannot match anything, which prunes those that only share boilerplate. Members that match
their anchor need no further comparison with each other, so a group of highly similar documents
takes linear time at any size.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.llm.batches import (
    ColumnArrays,
    apply_in_chunks,
    text_bytes,
    with_struct_fields,
)
from cartcast.llm.hamming_index import HammingIndex
from cartcast.llm.ragged import RaggedArray, mark_run_starts
from cartcast.llm.repeats import find_duplicate_fingerprints
from cartcast.llm.sieve import might_contain
from cartcast.llm.words import TYPICAL_WORD_BYTES, Words, shingle_sets
from cartcast.operators.graph import connected_components
from cartcast.operators.joins import aggregate_for_join
from cartcast.operators.partitioning import get_shuffle_partitions
from cartcast.operators.ranking import top_k
from cartcast.workspace import scratch_table

SIMILARITY_THRESHOLD = 0.8
SHINGLE_WORDS = 5
BLOCK_BYTES = 2 << 20

# Per-document overhead added to the text size, which bounds the number of documents in a block.
_DOCUMENT_BYTES = 2048


def find_near_duplicate_groups(
    docs_df: DataFrame,
    similarity: float = SIMILARITY_THRESHOLD,
    shingle_size: int = SHINGLE_WORDS,
    index: HammingIndex | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find connected components of documents with Jaccard similarity of at least ``similarity``.

    Text is split into words on ASCII whitespace, with A-Z lower-cased. Its shingle set holds the
    distinct n-grams of ``shingle_size`` words, or a single shingle of all words if it has fewer.

    Args:
        docs_df: An integer ``doc_id`` and a ``text`` of any length; other columns are ignored.
        similarity: The inclusive Jaccard similarity threshold.
        shingle_size: The number of words per shingle.
        index: The candidate index. The default misses 1 in 100,000 pairs at exactly
            ``similarity``, and far fewer above it. There are no false positives.
        block_bytes: The size of the blocks that tasks compare. It does not affect the result.

    Returns:
        For every row, ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in its group)
        and ``kept`` (whether that is its own id). Null, empty or blank texts are never linked.
        Rows with a null id are never linked either, and are kept. Rows that share an id count as
        one document with the links of all its texts. Empty input gives empty output.
    """
    if not 0 < similarity <= 1 or shingle_size < 1:
        raise ValueError(
            "similarity must be above 0 and at most 1, and shingle_words at least 1"
        )
    index = index or HammingIndex.for_similarity(similarity)
    matcher = _SimilarityMatcher(
        Fraction(similarity).limit_denominator(10**6), shingle_size, index
    )

    texts_df = docs_df.select(
        F.col("doc_id").cast("bigint"), text_bytes().alias("text")
    )
    sketches_df = scratch_table(matcher.sketch(texts_df))
    valid_df = sketches_df.where("doc_id IS NOT NULL AND n_shingles > 0")
    min_doc = F.min(F.struct("doc_id", "signature")).alias("least")
    unique_df = scratch_table(
        valid_df.groupBy("digest").agg(min_doc).select("digest", "least.*")
    )
    exact_edges_df = valid_df.join(
        unique_df.selectExpr("digest", "doc_id AS dst"), "digest"
    )
    exact_edges_df = exact_edges_df.selectExpr("doc_id AS src", "dst")

    entries = scratch_table(index.shared_keys(unique_df, unique_df.count()))
    candidates_df = matcher.able_to_match(_get_indexed_texts(entries, texts_df))
    edges_df = _CandidateGroups(matcher, candidates_df, entries, block_bytes).links()

    groups_df = connected_components(exact_edges_df.union(edges_df)).toDF(
        "doc_id", "component_id"
    )
    return sketches_df.join(groups_df, "doc_id", "left").selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(component_id, doc_id) AS component_id",
        "coalesce(component_id = doc_id, true) AS kept",
    )


def drop_near_duplicates(
    docs_df: DataFrame, similarity: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs_df``, unchanged, that have the minimum id in their group.

    Rows with the same id and text are deduplicated deterministically. Rows with a null id are all
    kept. Only the texts that might be dropped are shuffled.
    """
    groups_df = find_near_duplicate_groups(docs_df, similarity).where(
        "doc_id IS NOT NULL"
    )
    dup_ids_df = (
        groups_df.groupBy("doc_id", "kept").count().where("NOT kept OR count > 1")
    )
    dup_ids_df = scratch_table(dup_ids_df.drop("count"))
    maybe_dup = F.col("doc_id").isNotNull() & might_contain(
        dup_ids_df, "doc_id", F.col("doc_id")
    )
    candidates_df = docs_df.where(maybe_dup).select(
        "doc_id", F.struct("*").alias("row")
    )
    retained_df = candidates_df.join(
        dup_ids_df.where("NOT kept"), "doc_id", "left_anti"
    )
    retained_df = retained_df.withColumn("copy", F.struct("doc_id", F.sha1("row.text")))
    deduped_df = top_k(
        retained_df, ["copy"], [F.xxhash64(F.col("row").cast("string"))], 1
    )
    return docs_df.where(~maybe_dup).union(deduped_df.select("row.*"))


def _get_indexed_texts(entries: DataFrame, texts_df: DataFrame) -> DataFrame:
    """Materialise the distinct rows of ``texts_df`` that have an index entry."""
    ids_df = scratch_table(entries.select("doc_id").distinct())
    prefiltered_df = texts_df.where(might_contain(ids_df, "doc_id", F.col("doc_id")))
    return scratch_table(prefiltered_df.join(ids_df, "doc_id").distinct())


class _CandidateGroups:
    """Documents that share index keys, partitioned into blocks for comparison.

    A document's anchor is the one with the minimum id hash among those it shares a key with. Hash
    order is effectively random, so the anchor of a large group is most likely one of its own
    members.
    """

    def __init__(
        self,
        matcher: _SimilarityMatcher,
        texts_df: DataFrame,
        entries: DataFrame,
        block_bytes: int,
    ):
        self._matcher = matcher
        self._entries = entries
        self._block_bytes = block_bytes
        entries = entries.join(texts_df, "doc_id", "left_semi")
        pivots_df = aggregate_for_join(
            entries, "key", F.min(F.xxhash64("doc_id")).alias("pivot")
        )
        anchors_df = (
            entries.join(pivots_df, "key")
            .groupBy("doc_id")
            .agg(F.min("pivot").alias("family"))
        )
        size = F.octet_length("text").cast("bigint") + _DOCUMENT_BYTES
        self._members = scratch_table(
            texts_df.join(anchors_df, "doc_id").withColumn("weight", size)
        )

    def links(self) -> DataFrame:
        """Return ``(src, dst)`` edges with the same connected components as all verified pairs."""
        within_df = scratch_table(self._within_blocks())
        across_df = scratch_table(
            self._across_blocks(within_df).where("doc_id != leader").distinct()
        )
        return within_df.select("doc_id", "leader").union(across_df).toDF("src", "dst")

    def _within_blocks(self) -> DataFrame:
        """Compare the documents within each slice of a group, replicating the anchor to each slice.

        Returns each member's ``leader`` (component representative) and ``place`` (block, camp and
        slice). Each slice is split into two blocks: the members connected to the anchor, which use
        the group id as their ``camp``, and the rest, which use their block id.
        """
        is_anchor = F.xxhash64("doc_id") == F.col("family")
        salt = F.pmod(F.xxhash64("doc_id", "family"), F.col("slices"))
        slice_ids = F.when(is_anchor, F.expr("sequence(0, slices - 1)")).otherwise(
            F.array(salt)
        )
        n_slices = F.ceil(F.sum("weight") / self._block_bytes).alias("slices")
        sizes_df = aggregate_for_join(self._members, "family", n_slices)
        salted_df = self._members.join(sizes_df, "family").withColumn(
            "slice", F.explode(slice_ids)
        )
        tiles_df = salted_df.withColumns(
            {
                "tile": F.xxhash64("family", "slice"),
                "side": F.lit(0),
                "leads": is_anchor,
            }
        )
        linked_df = self._matcher.compare(
            tiles_df, self._loads(self._members), ["family", "tile", "weight"]
        )
        is_anchored = F.xxhash64("leader") == F.col("family")
        block = F.xxhash64("tile", is_anchored)
        cluster = F.when(is_anchored, F.col("family")).otherwise(block)
        location = F.struct(
            block.alias("block"), cluster.alias("camp"), F.col("tile").alias("slice")
        )
        return linked_df.select("doc_id", "leader", "weight", location.alias("place"))

    def _across_blocks(self, within_df: DataFrame) -> DataFrame:
        """Compare blocks that share an index key but differ in both ``slice`` and ``camp``.

        Each document hashes to one bit of a 64-bit mask, and a comparison only includes documents
        whose bit is set for a shared key. This makes comparing a large and a small block cheap.
        """
        doc_bit = F.expr("shiftleft(1L, int(pmod(xxhash64(doc_id, block), 64)))")
        doc_blocks_df = (
            within_df.groupBy("doc_id")
            .agg(F.min("place").alias("place"), F.sum("weight").alias("weight"))
            .select("doc_id", "weight", "place.*")
        )
        masks_df = self._entries.join(doc_blocks_df, "doc_id").groupBy(
            "key", "block", "camp", "slice"
        )
        masks_df = scratch_table(masks_df.agg(F.bit_or(doc_bit).alias("bits")))
        other_masks_df = masks_df.toDF(
            "key", "other", "other_camp", "other_slice", "other_bits"
        )
        # One `camp` per key, most likely the largest, is only used on the right of the self-join.
        right_only_df = aggregate_for_join(
            masks_df, "key", F.min_by("camp", "block").alias("host")
        )
        block_pairs_df = (
            masks_df.join(right_only_df, "key")
            .where("camp != host")
            .join(other_masks_df, "key")
            .where("camp != other_camp AND slice != other_slice")
            .where("block < other OR other_camp = host")
            .groupBy("block", "other")
            .agg(
                F.bit_or("bits").alias("bits"),
                F.bit_or("other_bits").alias("other_bits"),
            )
        )
        sides_df = block_pairs_df.selectExpr(
            "xxhash64(block, other) AS tile",
            "stack(2, 0, block, bits, 1, other, other_bits) AS (side, block, bits)",
        )
        assigned_df = doc_blocks_df.join(sides_df, "block").where(
            F.col("bits").bitwiseAND(doc_bit) != 0
        )
        assigned_df = scratch_table(
            assigned_df.select("doc_id", "tile", "side", "weight")
        )
        tiles_df = self._members.join(assigned_df, "doc_id").withColumn(
            "leads", F.lit(False)
        )
        return self._matcher.compare(tiles_df, self._loads(assigned_df))

    def _loads(self, df: DataFrame) -> int:
        """Return the number of blocks needed to hold the materialised ``df``."""
        return math.ceil((df.agg(F.sum("weight")).first()[0] or 1) / self._block_bytes)


@dataclass(frozen=True)
class _SimilarityMatcher:
    """Computes MinHash sketches of texts and links the similar texts within each tile."""

    similarity: Fraction
    shingle_words: int
    index: HammingIndex

    def sketch(self, texts_df: DataFrame) -> DataFrame:
        """Return each ``doc_id`` with the size, ``digest`` and ``signature`` of its shingle set."""

        def sketch_chunk(chunk: pa.Array) -> ColumnArrays:
            sets = self._sets(chunk)
            digests = pa.array([hashlib.sha1(row).digest() for row in sets])
            signatures = self.index.sign(sets)
            return {
                "n_shingles": sets.lengths,
                "digest": digests,
                "signature": signatures,
            }

        schema = "n_shingles bigint, digest binary, signature binary"
        return with_struct_fields(
            texts_df, apply_in_chunks(sketch_chunk, schema, F.col("text"))
        ).drop("text")

    def able_to_match(self, texts_df: DataFrame) -> DataFrame:
        """Keep texts sharing enough shingles with all others combined, adding a ``signature``."""

        def fingerprint_chunk(chunk: pa.Array) -> tuple[RaggedArray, np.ndarray]:
            sets = self._sets(chunk)
            return sets, sets.values

        def sketch_chunk(chunk: pa.Array) -> ColumnArrays:
            sets = self._sets(chunk)
            return {"size": sets.lengths, "signature": self.index.sign(sets)}

        n_bytes = texts_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        duplicates_df = find_duplicate_fingerprints(
            texts_df.toDF("name", "value"),
            fingerprint_chunk,
            n_bytes // TYPICAL_WORD_BYTES,
        )
        shared_counts_df = duplicates_df.groupBy(F.col("name").alias("doc_id")).agg(
            F.max(F.size("places")).cast("bigint").alias("shared")
        )
        sketch_col = apply_in_chunks(
            sketch_chunk, "size bigint, signature binary", F.col("text")
        )
        sketches_df = with_struct_fields(
            texts_df.join(shared_counts_df, "doc_id"), sketch_col
        )
        threshold = F.col("size") * self.similarity.numerator
        eligible_df = sketches_df.where(
            F.col("shared") * self.similarity.denominator >= threshold
        )
        return scratch_table(eligible_df.select("doc_id", "text", "signature"))

    def compare(
        self, tiles_df: DataFrame, n_buckets: int, keep_cols: list[str] | None = None
    ) -> DataFrame:
        """Return each row's ``doc_id``, ``keep_cols`` and its component's ``leader`` in the tile.

        A tile with a single ``side`` is compared with itself; otherwise its two sides are compared
        with each other. A row with ``leads`` set becomes the leader of its component. Most tiles
        are tiny, so they are batched into ``n_buckets`` buckets.
        """
        keep_cols = ["doc_id", *(keep_cols or [])]

        def compare_bucket(table: pa.Table) -> pa.Table:
            sort_keys = [
                ("tile", "ascending"),
                ("leads", "descending"),
                ("doc_id", "ascending"),
            ]
            table = table.sort_by(sort_keys)
            root_ids = table["doc_id"].take(np.concatenate(list(self._leaders(table))))
            return table.select(keep_cols).append_column("leader", root_ids)

        input_cols = dict.fromkeys(
            [*keep_cols, "tile", "side", "leads", "text", "signature"]
        )
        bucketed_df = tiles_df.select(
            F.pmod("tile", F.lit(n_buckets)).cast("int").alias("load"), *input_cols
        )
        schema = ", ".join(f"{name} bigint" for name in [*keep_cols, "leader"])
        partitioned_df = bucketed_df.repartitionById(
            min(n_buckets, get_shuffle_partitions(tiles_df)), "load"
        )
        return partitioned_df.groupBy("load").applyInArrow(compare_bucket, schema)

    def _sets(self, texts: pa.Array) -> RaggedArray:
        return shingle_sets(
            Words.between_spaces(texts, lower=True).hashes(), self.shingle_words
        )

    def _leaders(self, table: pa.Table) -> Iterator[np.ndarray]:
        """Yield, per tile, the lowest row index in each row's connected component."""
        sets = self._sets(table["text"])
        shingles, shingle_ids = np.unique(sets.values, return_inverse=True)
        sets = sets.holding(shingle_ids)
        bitmap = np.zeros(len(shingles), bool)
        signatures = self.index.unpack(table["signature"])
        sides = table["side"].to_numpy()
        tile_starts = np.flatnonzero(mark_run_starts(table["tile"].to_numpy()))
        for tile in np.split(np.arange(len(table)), tile_starts[1:]):
            roots, is_right = tile.copy(), sides[tile] == 1
            for i in np.flatnonzero(~is_right):
                row = tile[i]
                is_candidate = (is_right if is_right.any() else tile > row) & (
                    roots != roots[i]
                )
                candidates = tile[is_candidate]
                distances = (signatures[candidates] != signatures[row]).sum(axis=1)
                matches = self._confirmed(
                    sets, bitmap, row, candidates[distances <= self.index.radius]
                )
                if len(matches):
                    merged_roots = np.append(roots[matches - tile[0]], roots[i])
                    roots[np.isin(roots, merged_roots)] = merged_roots.min()
            yield roots

    def _confirmed(
        self, sets: RaggedArray, bitmap: np.ndarray, row: int, candidates: np.ndarray
    ) -> np.ndarray:
        """Return the ``candidates`` whose exact Jaccard similarity to ``row`` meets the threshold."""
        if not len(candidates):
            return candidates
        row_set = sets.row(row)
        candidate_sets = sets.take(candidates)
        bitmap[row_set] = True
        overlap = candidate_sets.holding(bitmap[candidate_sets.values]).sums()
        bitmap[row_set] = False
        union = len(row_set) + candidate_sets.lengths - overlap
        return candidates[
            overlap * self.similarity.denominator >= union * self.similarity.numerator
        ]
