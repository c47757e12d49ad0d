"""Detect benchmark passages in training documents, tolerating word substitutions.

A spaced seed is a mask such as ``##-###``: it hashes the words at ``#`` and ignores those at
``-``, so a substitution does not always break the match (Ma, Tromp and Li, 2002). Documents and
benchmark items are joined on their seeds, each carrying a context window, and a candidate match is
accepted if the contexts show a long enough overlap. Case and punctuation are ignored.

Boilerplate such as "which of the following is true" produces hot seeds. For these, the join key is
extended with one context word that few items have at that position and that an overlap must include.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartcast.limits import FAN_OUT_ROWS
from cartcast.llm.batches import (
    iter_chunk_slices,
    temp_column_name,
    with_struct_fields,
    left_join_lookup,
)
from cartcast.llm.ragged import RaggedArray, mix64, odd_multipliers
from cartcast.llm.sieve import BloomFilter, might_contain, exclude_doc_ids
from cartcast.llm.words import Words, sanitised_text, window_hashes
from cartcast.operators.joins import KeySalter, broadcast_if_small, salted_join
from cartcast.operators.partitioning import get_shuffle_partitions
from cartcast.workspace import scratch_table

_SEED_BATCH_SIZE = 1 << 16

# Batches of (seed hashes, index of the word at which each seed starts).
_SeedBatches = Iterator[tuple[np.ndarray, np.ndarray]]


def _get_mask_positions(mask: str) -> list[int]:
    return [pos for pos, char in enumerate(mask) if char == "#"]


@dataclass(frozen=True)
class OverlapRule:
    """Overlap criteria and the seed masks guaranteed to detect such an overlap.

    Attributes:
        length: The window size, in consecutive aligned word positions.
        substitutions: How many positions may mismatch or fall outside either text.
        min_words: Items too short for the window rule must match in full. A match on an item with
            fewer words than this may be chance, so it is marked *incidental* unless the item is
            the entire document.
        masks: The spaced seed masks. Rejected unless every overlap is guaranteed a seed match.
    """

    length: int = 13
    substitutions: int = 3
    min_words: int = 8
    masks: Sequence[str] = ("###-##", "##-###", "##-#----##")

    def __post_init__(self) -> None:
        if any(
            mask[:1] + mask[-1:] != "##" or len(mask) > self.length
            for mask in self.masks
        ):
            raise ValueError(
                f"A mask starts and ends with # and spans up to {self.length} words"
            )
        placements = [
            {shift + pos for pos in _get_mask_positions(mask)}
            for mask in self.masks
            for shift in range(self.length - len(mask) + 1)
        ]
        for replaced in itertools.combinations(range(self.length), self.substitutions):
            if not any(placement.isdisjoint(replaced) for placement in placements):
                raise ValueError(
                    f"The masks miss an overlap with the words {replaced} replaced"
                )

    @property
    def needed(self) -> int:
        """The minimum number of matching words in an overlap."""
        return self.length - self.substitutions

    @property
    def context(self) -> np.ndarray:
        """Word offsets from a seed's start, covering every window that can contain the seed."""
        return np.arange(min(map(len, self.masks)) - self.length, self.length)


def find_overlaps(
    docs_df: DataFrame, benchmark_df: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Find overlaps between documents (``doc_id``, ``text``) and items (``item_id``, ``text``).

    Returns one row per document, item and alignment, with ``doc_id``, ``item_id``, the document's
    word range ``[start, stop)`` from the first to the last matching word of an overlap,
    ``item_start`` (the item's word index aligned with ``start``) and an ``incidental`` flag. For
    items that must match in full, only the first occurrence is reported. Items that share a passage
    each get a row, and duplicate item rows count once. Null and empty texts never match, documents
    with a null id are skipped, other columns are ignored, and the result is empty if either input
    is. Texts are never truncated.

    Neither table is broadcast and the documents are not shuffled: a bounded-size Bloom filter
    keeps only the seeds that may have a match.
    """
    item_hashes_df = scratch_table(
        benchmark_df.select("item_id", _text_hash().alias("wording")).distinct()
    )
    overlaps_df = salted_join(
        item_hashes_df,
        _find_overlaps_by_text_hash(docs_df, benchmark_df, rule),
        "wording",
        "item_id",
    )
    return overlaps_df.select(
        "doc_id", "item_id", "start", "stop", "item_start", "incidental"
    )


def flag_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Add ``contaminated``, ``n_items`` (items overlapped) and ``longest_overlap`` columns.

    Incidental matches count only towards ``n_short_items``. These four columns overwrite any with
    the same names. Each row is evaluated on its own text, even if its id is null or duplicated.
    See :func:`find_overlaps` for the other edge cases.
    """
    overlaps_df = find_overlaps(_key_by_content(docs_df), benchmark_df, rule).groupBy(
        "doc_id", "item_id"
    )
    overlaps_df = overlaps_df.agg(
        F.expr("max(if(incidental, NULL, stop - start)) AS words")
    ).groupBy("doc_id")
    overlaps_df = overlaps_df.agg(
        F.count("words").alias("n_items"),
        F.max("words").alias("longest_overlap"),
        F.count_if(F.col("words").isNull()).alias("n_short_items"),
    )
    key_col = temp_column_name()
    flagged_df = left_join_lookup(
        docs_df.withColumn(key_col, _content_id()),
        F.col(key_col),
        overlaps_df,
        "doc_id",
    )
    counts = {name: F.coalesce(name, F.lit(0)) for name in overlaps_df.columns[1:]}
    return flagged_df.withColumns(
        {"contaminated": counts["n_items"] > 0, **counts}
    ).drop(key_col)


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop the rows that :func:`flag_contaminated` would flag, leaving the rest unchanged."""
    keyed_df = _key_by_content(docs_df)
    contaminated_df = _find_overlaps_by_text_hash(keyed_df, benchmark_df, rule).where(
        "NOT incidental"
    )
    return exclude_doc_ids(keyed_df, contaminated_df).select("row.*")


def _find_overlaps_by_text_hash(
    docs_df: DataFrame, benchmark_df: DataFrame, rule: OverlapRule
) -> DataFrame:
    """Like :func:`find_overlaps`, but keyed by item text hash (``wording``), not ``item_id``."""

    def iter_item_seeds(words: RaggedArray) -> _SeedBatches:
        item_lengths = np.repeat(words.lengths, words.lengths)
        for ngram_size, seeds, starts in _iter_all_seeds(
            words, rule, range(1, rule.needed)
        ):
            is_eligible = (
                item_lengths[starts] == ngram_size
                if ngram_size
                else item_lengths[starts] >= rule.needed
            )
            yield seeds[is_eligible], starts[is_eligible]

    distinct_texts_df = benchmark_df.select(
        _text_hash().alias("id"), "text"
    ).dropDuplicates(["id"])
    item_seeds_df = _extract_seeds(distinct_texts_df, iter_item_seeds, rule, outside=1)
    item_seeds_df = item_seeds_df.toDF(
        "seed", "wording", "item_words", "item_place", "item_context"
    )
    item_seeds_df = scratch_table(
        item_seeds_df.withColumn("needed", F.least("item_words", F.lit(rule.needed)))
    )
    short_item_lengths = (
        item_seeds_df.where(F.col("needed") < rule.needed)
        .agg(F.collect_set("needed"))
        .first()[0]
    )
    bloom_filter = BloomFilter.of(item_seeds_df, F.col("seed"))

    def iter_doc_seeds(words: RaggedArray) -> _SeedBatches:
        return (
            batch[1:]
            for batch in _iter_all_seeds(words, rule, short_item_lengths, bloom_filter)
        )

    def verify_overlap(
        context: pa.Array, item_context: pa.Array, min_matches: pa.Array
    ) -> pa.Array:
        doc_hashes, item_hashes = (
            RaggedArray.of_bytes(side, np.uint32).values
            for side in (context, item_context)
        )
        return _detect_context_overlap(
            (doc_hashes == item_hashes).reshape(len(min_matches), -1),
            min_matches.to_numpy(),
            rule,
        )

    valid_docs_df = docs_df.select(
        F.col("doc_id").cast("bigint").alias("id"), "text"
    ).dropna(subset="id")
    candidates_df = _join_on_seeds(
        _extract_seeds(valid_docs_df, iter_doc_seeds, rule, outside=0),
        item_seeds_df,
        rule,
    )
    verify_udf = F.arrow_udf(
        verify_overlap, "verified boolean, first bigint, last bigint"
    ).asNondeterministic()
    incidental = F.expr(f"item_words < least({rule.min_words}, n_words) AS incidental")
    return (
        with_struct_fields(
            candidates_df, verify_udf("context", "item_context", "needed")
        )
        .where("verified")
        .groupBy("id", "wording", incidental, F.expr("item_place - place AS shift"))
        .agg(
            F.expr("min(place + first) AS start"),
            F.expr("max(place + last) + 1 AS stop"),
        )
        .withColumns({"doc_id": F.col("id"), "item_start": F.expr("start + shift")})
    )


def _join_on_seeds(
    doc_seeds_df: DataFrame, item_seeds_df: DataFrame, rule: OverlapRule
) -> DataFrame:
    """Join document seeds to equal item seeds to produce candidate overlaps.

    Hot seeds, which many items share, are joined on more selective keys. Any remaining skew comes
    from passages that the items really have in common, and is spread across tasks by salting.
    """
    seed_counts_df = item_seeds_df.groupBy("seed").count()
    hot_seeds_df = scratch_table(
        seed_counts_df.where(F.col("count") > FAN_OUT_ROWS.of(item_seeds_df)).select(
            "seed"
        )
    )
    if hot_seeds_df.isEmpty():
        # A broadcast join would run seed extraction and verification in the same task, each with
        # its own Python worker.
        return doc_seeds_df.join(item_seeds_df.hint("merge"), "seed")
    doc_seeds_df = scratch_table(doc_seeds_df)
    hot_seeds_df = broadcast_if_small(hot_seeds_df, hot_seeds_df.count())
    hot_items_df = scratch_table(
        _refine_join_keys(item_seeds_df.join(hot_seeds_df, "seed"), rule)
    )
    join_keys = F.explode(F.array_append(_context_keys("context", rule), F.col("seed")))
    hot_docs_df = doc_seeds_df.join(hot_seeds_df, "seed").withColumn("key", join_keys)
    hot_docs_df = scratch_table(
        hot_docs_df.where(might_contain(hot_items_df, "key", F.col("key")))
    )
    salter = KeySalter(
        hot_docs_df.withColumn("spot", F.struct("id", "place")), "key", "spot"
    )
    salted_docs_df, replicated_items_df = (
        df.repartition(get_shuffle_partitions(df), *salter.keys)
        for df in (salter.dealt(), salter.copied(hot_items_df.drop("seed")))
    )
    unskewed_df = doc_seeds_df.join(hot_seeds_df, "seed", "left_anti").join(
        item_seeds_df, "seed"
    )
    return unskewed_df.union(
        salted_docs_df.join(replicated_items_df, salter.keys).select(
            unskewed_df.columns
        )
    )


def _refine_join_keys(item_seeds_df: DataFrame, rule: OverlapRule) -> DataFrame:
    """Explode each item seed into one row per join ``key`` an overlapping document might have.

    If the context words common to many items cannot form an overlap on their own, every overlap
    must include a rarer word, so the rarer words supply the keys. Otherwise the key is the seed.
    """
    words_df = item_seeds_df.select(
        "*", F.posexplode(_context_keys("item_context", rule)).alias("at", "key")
    )
    words_df = words_df.where(
        f"item_place + at + {rule.context[0]} BETWEEN 0 AND item_words - 1"
    )
    is_shared = F.col("count") > FAN_OUT_ROWS.of(item_seeds_df)
    contexts_df = words_df.join(words_df.groupBy("key").count(), "key").groupBy(
        item_seeds_df.columns
    )
    contexts_df = contexts_df.agg(
        F.collect_list(F.when(is_shared, F.col("at"))).alias("shared"),
        F.collect_list(F.when(~is_shared, F.col("key"))).alias("own"),
    )
    in_window_expr = (
        f"filter(shared, other -> other BETWEEN at AND at + {rule.length - 1})"
    )
    keys_expr = (
        f"if(exists(shared, at -> size({in_window_expr}) >= needed), array(seed), own)"
    )
    return contexts_df.selectExpr(
        *item_seeds_df.columns, f"explode({keys_expr}) AS key"
    )


def _context_keys(context_col: str, rule: OverlapRule) -> Column:
    """Return an array with a hash of (seed, position, word) for each context position."""
    words = (
        F.substring(context_col, 4 * pos + 1, 4) for pos in range(len(rule.context))
    )
    return F.array(
        *(F.xxhash64("seed", F.lit(pos), word) for pos, word in enumerate(words))
    )


def _text_hash() -> Column:
    return F.xxhash64(sanitised_text())


def _content_id() -> Column:
    """Hash id and text, to distinguish texts that share an id and avoid skew on duplicate texts."""
    return F.xxhash64("doc_id", "text")


def _key_by_content(docs_df: DataFrame) -> DataFrame:
    return docs_df.select(
        _content_id().alias("doc_id"), "text", F.struct("*").alias("row")
    )


def _extract_seeds(
    texts_df: DataFrame,
    seed_fn: Callable[[RaggedArray], _SeedBatches],
    rule: OverlapRule,
    outside: int,
) -> DataFrame:
    """Return one row per ``seed`` produced by ``seed_fn``.

    Each row has the text's ``id`` and ``n_words``, and the seed's position (``place``) and
    ``context``. The context is one 32-bit hash per word, padded with ``outside`` beyond the ends
    of the text.
    """

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"]):
                ids = batch["id"][chunk]
                words = Words.normalised(batch["text"][chunk]).hashes()
                for seeds, starts in seed_fn(words):
                    for offset in range(0, len(starts), _SEED_BATCH_SIZE):
                        seed_slice = slice(offset, offset + _SEED_BATCH_SIZE)
                        yield _build_seed_batch(
                            ids,
                            words,
                            seeds[seed_slice],
                            starts[seed_slice],
                            rule,
                            outside,
                        )

    schema = "seed bigint, id bigint, n_words bigint, place bigint, context binary"
    return texts_df.select("id", sanitised_text().alias("text")).mapInArrow(
        extract_partition, schema
    )


def _iter_all_seeds(
    words: RaggedArray,
    rule: OverlapRule,
    ngram_sizes: Sequence[int],
    bloom_filter: BloomFilter | None = None,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(size, seeds, starts)`` for each mask (with size 0), then for each n-gram size.

    N-grams are deduplicated within each text, so an item that is a single common word stays cheap.
    """
    multipliers = odd_multipliers(len(rule.masks) * rule.length).reshape(
        -1, rule.length
    )
    for mask, mask_multipliers in zip(rule.masks, multipliers):
        num_windows = max(len(words.values) - len(mask) + 1, 0)
        seeds = sum(
            words.values[pos : pos + num_windows] * mask_multipliers[pos]
            for pos in _get_mask_positions(mask)
        )
        starts = bloom_filter.passing(seeds) if bloom_filter else np.arange(num_windows)
        text_ends = words.offsets[words.offsets.searchsorted(starts, "right")]
        starts = starts[starts + len(mask) <= text_ends]
        yield 0, seeds[starts], starts
    for size in ngram_sizes:
        ngrams = window_hashes(words, size)
        seeds = mix64(ngrams.values)
        positions = (
            bloom_filter.passing(seeds) if bloom_filter else np.arange(len(seeds))
        )
        text_idx = ngrams.offsets.searchsorted(positions, "right") - 1
        _, first_idx = np.unique(
            seeds[positions] + text_idx.astype(np.uint64), return_index=True
        )
        yield size, seeds[positions[first_idx]], (
            positions + (words.offsets - ngrams.offsets)[text_idx]
        )[first_idx]


def _build_seed_batch(
    ids: pa.Array,
    words: RaggedArray,
    seeds: np.ndarray,
    starts: np.ndarray,
    rule: OverlapRule,
    outside: int,
) -> pa.RecordBatch:
    text_idx = words.offsets.searchsorted(starts, "right") - 1
    text_starts = words.offsets[text_idx]
    text_ends = words.offsets[text_idx + 1]
    context_idx = starts[:, None] + rule.context
    # Set bit 1 of every word hash so it cannot collide with either side's padding value (0 or 1).
    context = words.values.take(context_idx, mode="clip").astype(np.uint32) | 2
    context[
        (context_idx < text_starts[:, None]) | (context_idx >= text_ends[:, None])
    ] = outside
    return pa.record_batch(
        {
            "seed": seeds.view(np.int64),
            "id": ids.take(text_idx),
            "n_words": text_ends - text_starts,
            "place": starts - text_starts,
            "context": RaggedArray.of_matrix(context).to_binary(),
        }
    )


def _detect_context_overlap(
    matches: np.ndarray, min_matches: np.ndarray, rule: OverlapRule
) -> pa.Array:
    """Return whether each context contains an overlap, and its first and last matching word.

    Word positions are relative to the start of the seed.
    """
    is_overlap = (
        sliding_window_view(matches, rule.length, axis=1).sum(axis=2)
        >= min_matches[:, None]
    )
    covered = np.zeros_like(matches)
    for shift in range(is_overlap.shape[1]):
        covered[:, shift : shift + rule.length] |= is_overlap[:, shift, None]
    covered &= matches
    first = covered.argmax(axis=1)
    last = -1 - covered[:, ::-1].argmax(axis=1)
    columns = [is_overlap.any(axis=1), rule.context[first], rule.context[last]]
    return pa.StructArray.from_arrays(columns, ["verified", "first", "last"])
