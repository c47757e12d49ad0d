"""Measure how each source's term distribution diverges from other sources in the same language.

Within a language, every source has a smoothed relative frequency (*share*) for every vocabulary
term, in integer parts per billion. The chi-squared distance of share p from share q is
``(p - q)^2 div q``. All arithmetic is integer, so results do not depend on summation order.

Storage is sparse: only terms that occur in a source have rows. All its other terms have the same
zero-count share, the source's *floor*.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartcast.llm.frequent_terms import frequent_terms, origin, count_terms_per_batch
from cartcast.llm.ragged import RaggedArray
from cartcast.llm.sieve import might_contain
from cartcast.operators.joins import broadcast_if_small
from cartcast.operators.ranking import top_k
from cartcast.operators.reshape import sum_by_key, union_all
from cartcast.workspace import scratch_table

MIN_DOCUMENTS = 3
SHARE_SCALE = 1_000_000_000

GROUP_COLUMNS = ["lang", "source"]


class SourceProfiles:
    """Per-language vocabularies and per-source term frequencies for a corpus.

    ``docs_df`` requires ``lang``, ``source`` and ``text``; other columns are ignored. Nulls in
    these three are treated as empty strings. Every row counts as a document, including duplicates,
    and is never truncated. Sources with no vocabulary terms are still included, and empty input
    produces empty reports.

    Args:
        docs_df: The corpus.
        min_documents: The minimum document frequency for a term to enter a language's vocabulary.
        smoothing: The pseudocount added to every vocabulary term of every source and language.

    Attributes:
        vocabulary: The retained terms, as returned by :func:`frequent_terms`.
    """

    def __init__(
        self, docs_df: DataFrame, min_documents: int = MIN_DOCUMENTS, smoothing: int = 1
    ):
        if min_documents < 1 or smoothing < 1:
            raise ValueError("min_documents and smoothing must be at least 1")
        self._smoothing = smoothing
        batch_counts_df = count_terms_per_batch(docs_df)
        self.vocabulary = frequent_terms(batch_counts_df, min_documents)
        source_counts_df = scratch_table(
            _count_terms_by_source(batch_counts_df, self.vocabulary)
        )
        self._groups = scratch_table(
            _compute_group_sizes(docs_df, source_counts_df, self.vocabulary)
        )
        cells_df = source_counts_df.join(
            broadcast_if_small(self._groups, self._groups.count()), GROUP_COLUMNS
        )
        self._cells = cells_df.withColumn("share", self._share("count", "total"))

    def telling_terms(self, k: int) -> DataFrame:
        """Return each source's top ``k`` overrepresented terms by ``distance`` from its language.

        Rows also include ``count``, ``share``, ``lang_share`` and a 1-based ``rank``. Ties are
        broken by term in UTF-8 byte order.
        """
        shares_df = self._cells.withColumn(
            "lang_share", self._share("occurrences", "lang_total")
        )
        overrepresented_df = shares_df.where("share > lang_share").selectExpr(
            *GROUP_COLUMNS,
            "string(term) AS term",
            "count",
            "share",
            "lang_share",
            "(share - lang_share) * (share - lang_share) div lang_share AS distance",
        )
        return top_k(overrepresented_df, GROUP_COLUMNS, [F.desc("distance"), "term"], k)

    def distances(self, tile_sources: int = 32, tile_cells: int = 1 << 15) -> DataFrame:
        """Compute each source's ``distance`` from every ``other`` source in the same language.

        Distances are summed over the full vocabulary. Sources are hashed into blocks of about
        ``tile_sources``, and terms into blocks that hold about ``tile_cells`` counts per source
        block. Each task compares two source blocks on one term block, which avoids exploding terms
        into a row per source pair. Tile sizes do not affect the result.
        """
        num_source_blocks = F.ceil(F.col("n_sources") / tile_sources)
        cells_per_block = F.greatest(
            "most_cells", F.col("lang_cells") / num_source_blocks, F.lit(1)
        )
        num_term_blocks = F.ceil(cells_per_block / tile_cells)
        source_block = F.pmod(F.xxhash64("source"), num_source_blocks).alias("block")
        common_cols = [
            *GROUP_COLUMNS,
            source_block,
            num_source_blocks.alias("blocks"),
            "term_block",
            "share",
        ]

        cells_df = self._cells.withColumn(
            "term_block", F.pmod(F.xxhash64("term"), num_term_blocks)
        )
        floors_df = self._groups.withColumn("share", self._share("0", "total"))
        floors_df = floors_df.withColumn(
            "term_block", F.explode(F.sequence(F.lit(0), num_term_blocks - 1))
        )
        first_block_n_terms = F.expr("if(term_block = 0, n_terms, 0) AS n_terms")
        entries_df = union_all(
            [
                cells_df.select(*common_cols, "term"),
                floors_df.select(*common_cols, first_block_n_terms),
            ]
        )
        # A numeric leading key lets Spark sort rows into tiles without string comparisons.
        tile_keys = ["lang", "term_block", "low", "high"]
        tiles = (
            entries_df.withColumn("partner", F.expr("explode(sequence(0, blocks - 1))"))
            .selectExpr(
                "*", "least(block, partner) AS low", "greatest(block, partner) AS high"
            )
            .withColumn("tile", F.xxhash64(*tile_keys))
            .drop("partner", "blocks")
            .groupBy("tile", *tile_keys)
        )
        schema = "lang string, source string, other string, distance bigint"
        return sum_by_key(
            [tiles.applyInArrow(_compute_tile_distances, schema)],
            [*GROUP_COLUMNS, "other"],
            ["distance"],
        )

    def _share(self, count_expr: str, total_expr: str) -> Column:
        """Return the smoothed share (at least 1), using a decimal to avoid 64-bit overflow."""
        numerator = (
            f"CAST({count_expr} + {self._smoothing} AS decimal(20, 0)) * {SHARE_SCALE}"
        )
        return F.expr(
            f"1 + {numerator} div greatest({total_expr} + {self._smoothing} * n_terms, 1)"
        )


def _count_terms_by_source(
    batch_counts_df: DataFrame, vocabulary_df: DataFrame
) -> DataFrame:
    """Return each vocabulary term's per-source ``count`` and language-wide ``occurrences``."""
    key = F.xxhash64("lang", "term")
    candidates_df = batch_counts_df.where(
        might_contain(vocabulary_df.select(key.alias("key")), "key", key)
    )
    # A term has one row per batch, so there are no hot keys, and the sum reuses the join's shuffle.
    matched_df = candidates_df.select("term", "lang", "sources").join(
        vocabulary_df, ["term", "lang"]
    )
    cells_df = matched_df.select("term", "lang", "occurrences", F.inline("sources"))
    return sum_by_key([cells_df], ["term", *GROUP_COLUMNS, "occurrences"], ["count"])


def _compute_group_sizes(
    docs_df: DataFrame, source_counts_df: DataFrame, vocabulary_df: DataFrame
) -> DataFrame:
    """Return each source's ``total`` vocabulary term occurrences, with language-level stats."""
    cells_df = source_counts_df.selectExpr(
        *GROUP_COLUMNS, "count AS total", "1 AS cells"
    )
    groups_df = scratch_table(
        sum_by_key(
            [docs_df.select(origin()), cells_df], GROUP_COLUMNS, ["total", "cells"]
        )
    )
    lang_stats_df = union_all(
        [groups_df, vocabulary_df.select("lang", "documents")]
    ).groupBy("lang")
    lang_stats_df = lang_stats_df.agg(
        F.count("documents").alias("n_terms"),
        F.count("source").alias("n_sources"),
        F.sum("total").alias("lang_total"),
        F.sum("cells").alias("lang_cells"),
        F.max("cells").alias("most_cells"),
    )
    return groups_df.join(lang_stats_df, "lang")


def _chi_square_term(share: np.ndarray, reference_share: np.ndarray) -> np.ndarray:
    return np.square(share - reference_share) // reference_share


def _compute_tile_distances(rows: pa.Table) -> pa.Table:
    """Compute one tile's contribution to the pairwise distances between its sources.

    Each source is first scored as if every term had its floor share, then corrected for the terms
    it contains. The cost is therefore O(sources * nonzero counts).
    """
    # Nulls sort last, so each source's floor row precedes its count rows.
    rows = rows.sort_by([("source", "ascending"), ("n_terms", "ascending")])
    is_cell = rows["term"].is_valid().to_numpy()
    sources = rows.filter(~is_cell)
    cells = rows.filter(is_cell)
    floors, n_terms, blocks = (
        sources[name].to_numpy() for name in ("share", "n_terms", "block")
    )
    shares = RaggedArray(
        rows["share"].to_numpy(), np.append(np.flatnonzero(~is_cell), len(rows))
    )
    shares = shares.where(is_cell)
    encoded_terms = cells["term"].combine_chunks().dictionary_encode()
    term_ids = shares.holding(encoded_terms.indices.to_numpy())
    share_matrix = np.tile(floors, (len(encoded_terms.dictionary), 1))
    share_matrix[term_ids.values, term_ids.owners()] = shares.values

    distances = np.empty((len(sources), len(sources)), np.int64)
    for source_idx, floor in enumerate(floors):
        baseline = shares.holding(_chi_square_term(floor, shares.values)).sums()
        baseline += (n_terms - shares.lengths) * _chi_square_term(floor, floors)
        other_shares = share_matrix[term_ids.row(source_idx)]
        correction = _chi_square_term(
            shares.row(source_idx)[:, None], other_shares
        ) - _chi_square_term(floor, other_shares)
        distances[source_idx] = baseline + correction.sum(axis=0)

    is_diagonal_tile = rows["low"][0] == rows["high"][0]
    pair_mask = (
        ~np.eye(len(sources), dtype=bool)
        if is_diagonal_tile
        else blocks[:, None] != blocks
    )
    source_idx, other_idx = pair_mask.nonzero()
    pairs = (
        sources.select(GROUP_COLUMNS)
        .take(source_idx)
        .append_column("other", sources["source"].take(other_idx))
    )
    return pairs.append_column("distance", pa.array(distances[pair_mask]))
