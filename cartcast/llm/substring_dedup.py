"""Exact substring deduplication across a corpus (based on Lee et al., 2022).

Each fixed-size sliding window of words gets a Rabin-Karp hash. The hashes are counted across the
corpus, and windows that occur more than once are merged into maximal intervals and removed.

Words are split on ASCII whitespace and compared without normalization. Every occurrence of a
duplicate passage is removed, including repeats within one document. Duplicates are detected on the
original input, before any removal.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartcast.llm.batches import (
    iter_chunk_slices,
    text_bytes,
    with_struct_fields,
    left_join_lookup,
)
from cartcast.llm.ragged import RaggedArray, concat_ranges
from cartcast.llm.repeats import find_duplicate_fingerprints
from cartcast.llm.sieve import might_contain
from cartcast.llm.words import TYPICAL_WORD_BYTES, Words, window_hashes
from cartcast.workspace import scratch_table

WINDOW_WORDS = 50

_INTERVALS_SCHEMA = "array<struct<start: int, stop: int>>"


def remove_repeated_passages(
    docs: DataFrame, window_size: int = WINDOW_WORDS
) -> DataFrame:
    """Remove every word covered by a duplicated sequence of ``window_size`` consecutive words.

    Returns all rows and columns of ``docs`` (which must have ``doc_id`` and ``text``), plus:

    - ``n_words`` and ``n_removed``: the original word count and the number of words removed.
    - ``removed``: the maximal intervals ``[start, stop)`` of removed words, zero-indexed.
    - ``kept_text``: the remaining words, joined by single spaces.

    Existing columns with these names are overwritten. Null and empty texts have no words, and
    nothing is removed from texts shorter than the window. Long texts are never truncated. Duplicate
    rows count as duplicates of each other, like any two documents; ids may be null or non-unique.
    Empty input produces empty output.
    """
    candidates, unaffected = _split_by_removals(docs, window_size)
    return _apply_removals(candidates.unionByName(unaffected))


def deduplicate_passages(docs: DataFrame, window_size: int = WINDOW_WORDS) -> DataFrame:
    """Remove duplicate passages from ``text``, preserving the columns of ``docs``.

    Texts without duplicates are unchanged, and rows whose words are all removed are dropped. Other
    texts keep their line breaks and indentation: a passage is removed with its leading whitespace
    if that is a single space, and otherwise with its trailing whitespace. At the start or end of
    the text, whitespace is removed on both sides.
    """
    rows = docs.select("doc_id", "text", F.struct("*").alias("row"))
    candidates, unaffected = _split_by_removals(rows, window_size)
    remaining_bytes = F.arrow_udf(_remove_intervals, "binary").asNondeterministic()(
        text_bytes(), "removed"
    )
    is_unchanged = F.size("removed") == 0
    deduplicated = candidates.withColumn("rest", remaining_bytes).where(
        is_unchanged | (F.octet_length("rest") > 0)
    )
    text = F.when(is_unchanged, F.col("text")).otherwise(F.col("rest").cast("string"))
    deduplicated = deduplicated.select(
        F.col("row").withField("text", text).alias("row")
    )
    return unaffected.select("row.*").union(deduplicated.select("row.*"))


def _split_by_removals(
    docs: DataFrame, window_size: int
) -> tuple[DataFrame, DataFrame]:
    """Add ``removed``, returning Bloom filter matches and rows that skip the join separately."""
    if window_size < 1:
        raise ValueError(f"A window needs at least one word, not {window_size}")
    intervals = scratch_table(_find_removal_intervals(docs, window_size))
    is_candidate = might_contain(intervals, "name", _row_fingerprint())
    empty_intervals = F.array().cast(_INTERVALS_SCHEMA)
    # Use a sort-merge join: a broadcast join would run the Bloom filter and removal UDFs in the
    # same task, each with its own Python worker.
    candidates = left_join_lookup(
        docs.where(is_candidate), _row_fingerprint(), intervals.hint("merge"), "name"
    )
    candidates = candidates.withColumn(
        "removed", F.coalesce("removed", empty_intervals)
    )
    return candidates, docs.where(~is_candidate).withColumn("removed", empty_intervals)


def _apply_removals(docs: DataFrame) -> DataFrame:
    trim_udf = F.arrow_udf(
        _trim_texts, "n_words bigint, n_removed bigint, kept_text binary"
    )
    docs = with_struct_fields(
        docs, trim_udf.asNondeterministic()(text_bytes(), "removed")
    )
    return docs.withColumn("kept_text", F.col("kept_text").cast("string"))


def _row_fingerprint() -> Column:
    """Build a 128-bit join key from the text, salted with ``doc_id`` so copies don't cause skew."""
    return F.concat_ws(
        ":", F.xxhash64(text_bytes()), F.xxhash64(F.lit(1), "doc_id", text_bytes())
    )


def _find_removal_intervals(docs: DataFrame, window_size: int) -> DataFrame:
    """Return the ``removed`` intervals of each affected row, keyed by its fingerprint ``name``."""

    def hash_windows(texts: pa.Array) -> tuple[RaggedArray, np.ndarray]:
        word_hashes = Words.between_spaces(texts).hashes()
        return (
            window_hashes(word_hashes, window_size),
            window_hashes(word_hashes, window_size, variant=1).values,
        )

    texts = docs.select(_row_fingerprint().alias("name"), text_bytes().alias("value"))
    total_bytes = texts.agg(F.sum(F.octet_length("value"))).first()[0] or 0
    duplicates = find_duplicate_fingerprints(
        texts, hash_windows, total_bytes // TYPICAL_WORD_BYTES
    )
    removed = _merge_windows(F.col("places"), window_size)
    return duplicates.select("name", removed.alias("removed")).dropDuplicates(["name"])


def _merge_windows(starts: Column, window_size: int) -> Column:
    """Merge overlapping or adjacent windows into maximal intervals. ``starts`` must be sorted."""

    def find_boundaries(direction: int) -> Column:
        def has_gap(start: Column, index: Column) -> Column:
            return F.coalesce(
                F.abs(F.get(starts, index + direction) - start) > window_size,
                F.lit(True),
            )

        return F.filter(starts, has_gap)

    def to_interval(first_start: Column, last_start: Column) -> Column:
        return F.struct(
            first_start.alias("start"), (last_start + window_size).alias("stop")
        )

    return F.zip_with(find_boundaries(-1), find_boundaries(1), to_interval).cast(
        _INTERVALS_SCHEMA
    )


def _trim_texts(texts: pa.Array, removed: pa.Array) -> pa.Array:
    """Return each text's word counts and remaining words after removing its intervals."""
    return pa.concat_arrays(
        [
            _trim_text_chunk(texts[chunk], removed[chunk])
            for chunk in iter_chunk_slices(texts)
        ]
    )


def _trim_text_chunk(texts: pa.Array, removed: pa.Array) -> pa.Array:
    words = Words.between_spaces(texts)
    start, stop = (bound.to_numpy() for bound in removed.flatten().flatten())
    word_offsets = np.repeat(
        words.offsets[:-1], pc.list_value_length(removed).to_numpy()
    )
    keep_mask = np.ones(len(words.starts), bool)
    keep_mask[concat_ranges(word_offsets + start, stop - start)] = False
    columns = [words.counts, words.by_text(~keep_mask).sums(), words.joined(keep_mask)]
    return pa.StructArray.from_arrays(columns, ["n_words", "n_removed", "kept_text"])


def _remove_intervals(texts: pa.Array, removed: pa.Array) -> pa.Array:
    """Return each text's bytes after removing its intervals and their associated whitespace."""
    return pa.concat_arrays(
        [
            _remove_intervals_in_chunk(texts[chunk], removed[chunk])
            for chunk in iter_chunk_slices(texts)
        ]
    )


def _remove_intervals_in_chunk(texts: pa.Array, removed: pa.Array) -> pa.Array:
    content = RaggedArray.of_bytes(texts)
    words = Words.between_spaces(texts)
    text_indices = np.repeat(
        np.arange(len(texts)), pc.list_value_length(removed).to_numpy()
    )
    start, stop = (
        words.offsets[text_indices] + bound.to_numpy()
        for bound in removed.flatten().flatten()
    )
    is_prefix = start == words.offsets[text_indices]
    is_suffix = stop == words.offsets[text_indices + 1]

    word_ends = words.starts + words.lengths
    byte_start = words.starts[start]
    byte_stop = word_ends[stop - 1]
    padded_start = np.where(
        is_prefix, content.offsets[text_indices], word_ends[start - 1]
    )
    padded_stop = np.where(
        is_suffix,
        content.offsets[text_indices + 1],
        words.starts.take(stop, mode="clip"),
    )
    follows_single_space = (byte_start - padded_start == 1) & (
        content.values[padded_start] == ord(" ")
    )
    byte_start = np.where(
        is_prefix | is_suffix | follows_single_space, padded_start, byte_start
    )
    byte_stop = np.where(
        is_prefix | is_suffix | ~follows_single_space, padded_stop, byte_stop
    )

    keep_mask = np.ones(len(content.values), bool)
    keep_mask[concat_ranges(byte_start, byte_stop - byte_start)] = False
    return content.where(keep_mask).to_binary()
