"""Find the terms that meet a per-language document frequency threshold, using prefix pruning.

This is an iceberg query (Fang et al., 1998): few of the distinct strings in a corpus pass the
threshold. A term's document frequency cannot exceed that of its prefix, so byte prefixes are counted
first, doubling in length at each level. Terms with an infrequent prefix are never shuffled again.

The texts are scanned once. Each document belongs to a single batch, where exactly one of its terms
per prefix receives a *credit*. A prefix's distinct document count is then the sum of its credits.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartcast.llm.batches import iter_chunk_slices
from cartcast.llm.ragged import RaggedArray, mark_run_starts
from cartcast.llm.sieve import might_contain
from cartcast.llm.words import Words, sanitised_text
from cartcast.operators.reshape import union_all
from cartcast.workspace import scratch_table

# Prefix length in bytes at each level; the last exceeds the longest string Spark can store.
PREFIX_LENGTHS = np.minimum(4 << np.arange(30), 2**31 - 1)

# A task flushes its buffer after this many postings (document-term pairs) or bytes of text.
_BATCH_POSTINGS = 3_000_000
_BATCH_BYTES = 64 << 20
_COUNTS_AT_ONCE = 100_000
_TERM_COUNTS_SCHEMA = (
    "lang string, term binary, levels int, credits array<int>, occurrences bigint, "
    "sources array<struct<source: string, count: bigint>>"
)


def origin() -> list[Column]:
    """Return the ``lang`` and ``source`` columns as strings, replacing nulls with empty strings."""
    names = ("lang", "source")
    return [
        F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in names
    ]


def count_terms_per_batch(docs_df: DataFrame) -> DataFrame:
    """Materialise one row per ``lang`` and ``term`` for each document batch, without a shuffle.

    Terms are runs of ASCII letters and non-ASCII characters, with A-Z lowercased. Each row has the
    term's ``credits`` for each of its prefix ``levels``, its total ``occurrences``, and their
    breakdown by source in ``sources``.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, num_postings, num_bytes = [], 0, 0
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"]):
                buffer.append(_build_postings(batch[chunk]))
                num_postings = num_postings + len(buffer[-1])
                num_bytes = num_bytes + batch[chunk].nbytes
                if num_postings >= _BATCH_POSTINGS or num_bytes >= _BATCH_BYTES:
                    yield from _aggregate_postings(buffer)
                    num_postings = num_bytes = 0
        if num_postings:
            yield from _aggregate_postings(buffer)
        # The Python worker outlives the task, and Arrow's pool would otherwise retain freed memory.
        pa.default_memory_pool().release_unused()

    texts_df = docs_df.select(*origin(), sanitised_text().alias("text"))
    return scratch_table(texts_df.mapInArrow(count_partition, _TERM_COUNTS_SCHEMA))


def find_frequent_prefixes(
    batch_counts_df: DataFrame, min_documents: int
) -> Iterator[DataFrame]:
    """Yield each level's prefixes that occur in at least ``min_documents`` of a ``lang``.

    Each result is materialised and has the ``prefix``, its exact ``documents`` and ``occurrences``,
    and ``is_whole``, which marks a complete term. Only terms under the incomplete prefixes advance
    to the next level. A Bloom filter selects them; its false positives are harmless because they
    also fall below the threshold at that level.
    """
    candidates_df = batch_counts_df
    for level in itertools.count():
        prefix_length = int(PREFIX_LENGTHS[level])
        prefix = F.substring("term", 1, prefix_length)
        prefix_counts_df = candidates_df.groupBy("lang", prefix.alias("prefix")).agg(
            F.sum(F.col("credits")[level]).alias("documents"),
            F.sum("occurrences").alias("occurrences"),
        )
        frequent_df = prefix_counts_df.where(F.col("documents") >= min_documents)
        prefixes_df = scratch_table(
            frequent_df.withColumn("is_whole", F.octet_length("prefix") < prefix_length)
        )
        yield prefixes_df
        incomplete_df = prefixes_df.where("NOT is_whole").select(
            F.xxhash64("lang", "prefix").alias("key")
        )
        if incomplete_df.isEmpty():
            return
        is_candidate = might_contain(incomplete_df, "key", F.xxhash64("lang", prefix))
        candidates_df = batch_counts_df.where(F.col("levels") > level + 1).where(
            is_candidate
        )


def frequent_terms(batch_counts_df: DataFrame, min_documents: int) -> DataFrame:
    """Return ``lang``, ``term``, ``documents`` and ``occurrences`` for each frequent term."""
    terms_df = union_all(find_frequent_prefixes(batch_counts_df, min_documents)).where(
        "is_whole"
    )
    return terms_df.selectExpr("lang", "prefix AS term", "documents", "occurrences")


def _aggregate_postings(buffer: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aggregate buffered postings into term counts, clearing ``buffer`` to free memory early."""
    columns = [column.combine_chunks() for column in pa.Table.from_batches(buffer)]
    buffer.clear()
    langs, terms, entry_ids = _entries(columns.pop(0), columns.pop(0))
    sources, is_doc_start, occurrences = columns
    pa.default_memory_pool().release_unused()
    credits = _count_prefix_documents(
        terms, entry_ids, np.cumsum(is_doc_start, dtype=np.int32)
    )
    source_ids, counts = _count_by_source(
        entry_ids, sources.indices.to_numpy(), occurrences.to_numpy()
    )
    term_counts = pa.record_batch(
        {
            "lang": langs,
            "term": terms,
            "levels": credits.lengths.astype(np.int32),
            "credits": credits.to_lists(),
            "occurrences": counts.sums(),
        }
    )
    # Source names dominate memory usage, so decode them in small chunks.
    for row_slice in iter_chunk_slices(counts.to_lists(), _COUNTS_AT_ONCE):
        offsets = counts.offsets[row_slice.start : row_slice.stop + 1]
        value_slice = slice(offsets[0], offsets[-1])
        fields = [
            sources.dictionary.take(source_ids[value_slice]),
            counts.values[value_slice],
        ]
        source_counts = pa.StructArray.from_arrays(fields, ["source", "count"])
        yield term_counts[row_slice].append_column(
            "sources", RaggedArray(source_counts, offsets - offsets[0]).to_lists()
        )


def _entries(langs: pa.Array, terms: pa.Array) -> tuple[pa.Array, pa.Array, np.ndarray]:
    """Return the distinct (language, term) entries and the entry id of each posting."""
    pairs = _pack_pairs(langs.indices.to_numpy(), terms.indices.to_numpy())
    encoded_pairs = pa.array(pairs).dictionary_encode()
    lang_ids, term_ids = _unpack_pairs(encoded_pairs.dictionary.to_numpy())
    return (
        langs.dictionary.take(lang_ids),
        terms.dictionary.take(term_ids),
        encoded_pairs.indices.to_numpy(),
    )


def _count_prefix_documents(
    terms: pa.Array, entry_ids: np.ndarray, doc_ids: np.ndarray
) -> RaggedArray:
    """Count, per entry and level, the documents where its term is the first with that prefix."""
    levels = (
        PREFIX_LENGTHS.searchsorted(pc.binary_length(terms).to_numpy(), "right") + 1
    )
    credits = RaggedArray.of_lengths(np.empty(levels.sum(), np.int32), levels)
    prefix_ids = np.empty(len(terms), np.int32)
    for level in range(levels.max(initial=0)):
        is_active = levels > level
        posting_mask = is_active[entry_ids]
        entry_ids = entry_ids[posting_mask]
        doc_ids = doc_ids[posting_mask]
        prefixes = pc.binary_slice(terms.filter(is_active), 0, PREFIX_LENGTHS[level])
        prefix_ids[is_active] = prefixes.dictionary_encode().indices.to_numpy()
        doc_counts = np.bincount(
            entry_ids[mark_run_starts(doc_ids, prefix_ids[entry_ids])],
            minlength=len(terms),
        )
        credits.values[credits.offsets[:-1][is_active] + level] = doc_counts[is_active]
    return credits


def _count_by_source(
    entry_ids: np.ndarray, source_ids: np.ndarray, occurrences: np.ndarray
) -> tuple[np.ndarray, RaggedArray]:
    """Return the flattened source ids of all entries, and a row of per-source counts per entry.

    Postings are sorted in place and counted once each. The extra occurrences of the few postings
    that have more than one are added afterwards.
    """
    pairs = _pack_pairs(entry_ids, source_ids)
    is_repeated = occurrences > 1
    repeated_pairs = pairs[is_repeated]
    pairs.sort()
    is_run_start = mark_run_starts(pairs)
    counts = np.diff(np.flatnonzero(np.append(is_run_start, True)))
    pairs = pairs[is_run_start]
    np.add.at(
        counts,
        pairs.searchsorted(repeated_pairs),
        occurrences[is_repeated] - np.int64(1),
    )
    offsets = pairs.searchsorted(
        np.arange(entry_ids.max(initial=-1) + 2, dtype=np.int64) << 32
    )
    return pairs.astype(np.int32), RaggedArray(counts, offsets)


def _build_postings(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Return each document's distinct terms in byte order, so that shared prefixes are adjacent."""
    words = Words.of_letters(batch["text"])
    encoded_words = words.spelled().dictionary_encode()
    sort_order = pc.sort_indices(encoded_words.dictionary).to_numpy()
    term_ids_by_doc = words.by_text(
        np.argsort(sort_order)[encoded_words.indices.to_numpy()]
    )
    pairs, occurrences = np.unique(
        term_ids_by_doc.owners() << 32 | term_ids_by_doc.values, return_counts=True
    )
    doc_ids, term_ids = _unpack_pairs(pairs)
    terms = pa.DictionaryArray.from_arrays(
        term_ids.astype(np.int32), encoded_words.dictionary.take(sort_order)
    )
    return pa.record_batch(
        {
            "lang": batch["lang"].dictionary_encode().take(doc_ids),
            "term": terms,
            "source": batch["source"].dictionary_encode().take(doc_ids),
            "opens_document": mark_run_starts(doc_ids),
            "occurrences": occurrences.astype(np.int32),
        }
    )


def _pack_pairs(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    pairs = np.left_shift(high, 32, dtype=np.int64)
    pairs |= low
    return pairs


def _unpack_pairs(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return pairs >> 32, pairs & (2**32 - 1)
