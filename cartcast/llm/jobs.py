"""Jobs that run the corpus operators over a folder of Parquet tables.

Each job reads whole tables and returns a report with a row per document, page or search result.
When an operator rewrites text, the report includes a digest of the output, so that two runs can be
compared without storing both outputs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartcast.llm.batches import ColumnArrays, apply_in_chunks, text_bytes
from cartcast.llm.bpe_codec import decoded_text, encode
from cartcast.llm.bulk_encoder import BulkEncoder
from cartcast.llm.corpus import in_fold, read_labels, read_table
from cartcast.llm.decontamination import OverlapRule, flag_contaminated
from cartcast.llm.divergence import GROUP_COLUMNS, MIN_DOCUMENTS, SourceProfiles
from cartcast.llm.near_dedup import find_near_duplicate_groups
from cartcast.llm.packing import split_into_pieces, pack_pieces
from cartcast.llm.quality import fit_quality_rules
from cartcast.llm.ragged import RaggedArray
from cartcast.llm.sharding import assign_shards, assign_slots
from cartcast.llm.spelling import SurfaceTokenizer
from cartcast.llm.substring_dedup import remove_repeated_passages
from cartcast.llm.token_alignment import (
    align_tokens,
    format_alignment_groups,
    count_links,
    with_link_support,
)
from cartcast.llm.token_counts import count_tokens
from cartcast.llm.toxicity import fit_toxicity
from cartcast.llm.url_filter import ALLOW, BLOCK, filter_urls
from cartcast.llm.vector_search import quantise, top_k_inner_products
from cartcast.llm.vocabulary import Vocabulary, get_tokenizer_path
from cartcast.workspace import scratch_table

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
DECISION_THRESHOLD = 0.7

URL_RULES = {
    "com/": ALLOW,
    "example.com/en/": BLOCK,
    "www.example.com/en/": ALLOW,
    "net/es/": BLOCK,
    "net/fr/": BLOCK,
}


def url_verdicts(
    spark: SparkSession, folder: str, rules: Mapping[str, str] = URL_RULES
) -> DataFrame:
    """Allow or block each URL by its longest matching rule, or infer a verdict if none matches."""
    return filter_urls(
        read_table(spark, folder, "pages").select("page_id", "url"), rules
    ).select("page_id", "host", "path", "rule", "verdict", "log_ratio", "block_chance")


def bpe_round_trip(
    spark: SparkSession, folder: str, tokenizer: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning the SHA-256 of its token ids and decoded text."""

    def hash_token_ids(id_lists: pa.Array) -> ColumnArrays:
        rows = (ids.astype("<u4") for ids in RaggedArray.of_lists(id_lists))
        return {"hex": pa.array([hashlib.sha256(ids).hexdigest() for ids in rows])}

    vocabulary = Vocabulary.load(tokenizer or get_tokenizer_path(BYTE_TOKENIZER))
    token_ids = F.col("token_ids")
    return encode(_read_texts(spark, folder), vocabulary).select(
        "doc_id",
        F.size(token_ids).cast("bigint").alias("n_tokens"),
        apply_in_chunks(hash_token_ids, "hex string", token_ids)["hex"].alias(
            "ids_sha256"
        ),
        F.sha2(decoded_text(token_ids, vocabulary), 256).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, folder: str, window: int = 35) -> DataFrame:
    """Count the words removed as duplicate passages per document, and hash the remaining text."""
    return remove_repeated_passages(_read_texts(spark, folder), window).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def document_token_counts(
    spark: SparkSession,
    folder: str,
    tokenizer: str | None = None,
    context_length: int = 2048,
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed the context length."""
    vocabulary = Vocabulary.load(tokenizer or get_tokenizer_path(WORD_TOKENIZER))
    return count_tokens(_read_texts(spark, folder), vocabulary).select(
        "doc_id",
        F.octet_length(text_bytes()).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > context_length).alias("over_limit"),
    )


def shard_layout(spark: SparkSession, folder: str, shards: int = 16) -> DataFrame:
    """Assign each document a shard and a slot, balancing the shards by size in bytes.

    A document's size includes one separator byte. The sharding dimensions are its length, bytes
    per character (a proxy for its script) and checksum. All are derived from the text, so
    duplicates share a shard unless that would cause skew, in which case they are marked as
    ``divided``. A byte-balanced layout cannot add a shard in place, so ``grown_shard`` is null.
    """
    features_df = _read_texts(spark, folder).select(
        "doc_id",
        (F.octet_length(text_bytes()).cast("bigint") + 1).alias("size"),
        F.crc32(text_bytes()).alias("text_crc32"),
        F.try_divide(F.octet_length("text"), F.char_length("text")).alias(
            "bytes_per_character"
        ),
    )
    dimensions = [F.log("size"), "bytes_per_character", "text_crc32"]
    sharded_df = assign_shards(
        features_df, dimensions, "size", shards, group="text_crc32"
    )
    return assign_slots(sharded_df).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "divided",
    )


def near_duplicates(
    spark: SparkSession, folder: str, similarity: float = 0.85
) -> DataFrame:
    """Return each document's near-duplicate group and whether the document is kept."""
    return find_near_duplicate_groups(_read_texts(spark, folder), similarity)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality, holding out a quarter of the labels for evaluation."""
    docs_df = _read_texts(spark, folder)
    is_held_out = in_fold(2, 4)
    rules = fit_quality_rules(
        docs_df, read_labels(spark, folder, "quality").where(~is_held_out)
    )
    return _select_predictions(rules.score(docs_df), is_held_out)


def benchmark_contamination(
    spark: SparkSession, folder: str, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Flag documents that contain a benchmark passage, even with some words substituted."""
    benchmark_df = read_table(spark, folder, "benchmark")
    result_df = flag_contaminated(_read_texts(spark, folder), benchmark_df, rule)
    return result_df.select(
        "doc_id", "contaminated", "n_items", "longest_overlap", "n_short_items"
    )


def nearest_vectors(
    spark: SparkSession,
    folder: str,
    k: int = 20,
    query_every: int = 20,
    scale: int = 64,
) -> DataFrame:
    """Find the exact top-k matches for each embedding whose id is divisible by ``query_every``."""
    embeddings_df = read_table(spark, folder, "embeddings")
    vectors_df = embeddings_df.select(
        "vec_id", quantise("embedding", scale).alias("vector")
    )
    return top_k_inner_products(
        vectors_df.where(F.col("vec_id") % query_every == 0), vectors_df, k
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity, holding out a third of the labels for evaluation."""
    docs_df = _read_texts(spark, folder)
    is_held_out = in_fold(1, 3)
    model = fit_toxicity(
        docs_df, read_labels(spark, folder, "toxic").where(~is_held_out)
    )
    return _select_predictions(model.score(docs_df), is_held_out)


def tokenizer_alignment(
    spark: SparkSession,
    folder: str,
    tokenizer_a: str | None = None,
    tokenizer_b: str | None = None,
) -> DataFrame:
    """Align two tokenizers' output per document and report the corpus frequency of its links.

    ``n_best`` counts the links that pair a B token with its most frequent A token in the corpus.
    """
    surface_a = SurfaceTokenizer.load(tokenizer_a or get_tokenizer_path(BYTE_TOKENIZER))
    surface_b = SurfaceTokenizer.load(
        tokenizer_b or get_tokenizer_path(PIECE_TOKENIZER)
    )
    aligned_df = scratch_table(
        align_tokens(_read_texts(spark, folder), surface_a, surface_b)
    )
    digest = F.when(
        F.col("n_groups") > 0, F.sha2(format_alignment_groups(), 256)
    ).otherwise("")
    return with_link_support(aligned_df, scratch_table(count_links(aligned_df))).select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        F.octet_length("moves").cast("bigint").alias("n_links"),
        "n_best",
        "count_sum",
        digest.alias("groups_sha256"),
    )


def source_divergence(
    spark: SparkSession,
    folder: str,
    min_documents: int = MIN_DOCUMENTS,
    top_terms: int = 200,
) -> DataFrame:
    """Report each source's distance from others in its language, and its overrepresented terms.

    Rows whose ``part`` is 'pair' rank the other sources by descending distance, and rows whose
    ``part`` is 'term' rank the terms.
    """
    profiles = SourceProfiles(read_table(spark, folder, "documents"), min_documents)
    distance_window = Window.partitionBy(GROUP_COLUMNS).orderBy(
        F.desc("distance"), "other"
    )
    pairs_df = profiles.distances().withColumn(
        "rank", F.row_number().over(distance_window)
    )

    def select_part(part_name: str, df: DataFrame, item_col: str) -> DataFrame:
        return df.select(*GROUP_COLUMNS, F.lit(part_name), item_col, "distance", "rank")

    terms_df = profiles.telling_terms(top_terms)
    report_df = select_part("pair", pairs_df, "other").union(
        select_part("term", terms_df, "term")
    )
    return report_df.toDF(*GROUP_COLUMNS, "part", "item", "value", "rank")


def sequence_packing(
    spark: SparkSession,
    folder: str,
    tokenizer: str | None = None,
    context_length: int = 1024,
    end_id: int = 2,
) -> DataFrame:
    """Return each piece's position in the training sequences and the CRC-32 of its token ids."""
    encoder = BulkEncoder.load(tokenizer or get_tokenizer_path(BYTE_TOKENIZER))
    pieces = split_into_pieces(
        encoder.encode(_read_texts(spark, folder)), context_length, end_id
    )
    crc = F.crc32("token_ids").alias("ids_crc32")
    return pack_pieces(
        pieces.select("doc_id", "piece", "start", "length", crc), context_length
    )


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")


def _select_predictions(scored_df: DataFrame, is_held_out: Column) -> DataFrame:
    predicted = (F.col("score") >= DECISION_THRESHOLD).cast("int").alias("predicted")
    return scored_df.select("doc_id", is_held_out.alias("held_out"), "score", predicted)
