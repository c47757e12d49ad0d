"""A five-stage pipeline that turns raw documents into training tokens.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the output of the previous stage and
``sf_dir`` is the folder with the ``documents``, ``labels`` and ``benchmark`` tables. Every stage
but the last preserves its input columns, whatever their names; the last overwrites any existing
``token_ids`` or ``n_tokens``.

Texts are never truncated. Null or empty texts pass every filter and encode to no tokens. Rows with
the same id and text are deduplicated, rows with a null id are never treated as near duplicates,
and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.llm.batches import temp_column_name
from cartcast.llm.bpe_codec import encode
from cartcast.llm.corpus import read_labels, read_table
from cartcast.llm.decontamination import drop_contaminated
from cartcast.llm.jobs import BYTE_TOKENIZER, DECISION_THRESHOLD
from cartcast.llm.near_dedup import drop_near_duplicates
from cartcast.llm.substring_dedup import deduplicate_passages
from cartcast.llm.toxicity import fit_toxicity
from cartcast.llm.vocabulary import Vocabulary, get_tokenizer_path
from cartcast.workspace import list_complete_folders, resolve_job_folder, store_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the toxicity classifier on ``docs`` and drop the documents classified as toxic."""
    model = fit_toxicity(docs, read_labels(spark, sf_dir, "toxic"))
    return model.drop_toxic(docs, DECISION_THRESHOLD)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove long passages that occur more than once, and drop documents left empty as a result.

    ``n_chars`` is recomputed where it matched the original text length, and is otherwise unchanged.
    """
    n_chars_type = dict(docs.dtypes).get("n_chars")
    if n_chars_type not in ("int", "bigint"):
        return deduplicate_passages(docs)
    length_match_col = temp_column_name()
    text_length = F.char_length("text").cast(n_chars_type)
    deduplicated = deduplicate_passages(
        docs.withColumn(length_match_col, F.col("n_chars") == text_length)
    )
    n_chars = F.when(F.col(length_match_col), text_length).otherwise(F.col("n_chars"))
    return deduplicated.withColumn("n_chars", n_chars).drop(length_match_col)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop the documents that overlap with a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with its losslessly encoded ``token_ids`` and their count, ``n_tokens``."""
    encoded = encode(docs, Vocabulary.load(get_tokenizer_path(BYTE_TOKENIZER)))
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("bigint")).drop(
        "text"
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("decontamination", remove_benchmark_leaks),
    ("bpe_encoding", tokenize),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    after: str | None = None,
) -> DataFrame:
    """Apply ``STAGES`` to the ``documents`` table and return the output of the last stage.

    Each stage's output is written as a Parquet table named after the stage, in ``output_dir`` or
    else the shared folder, and read back for the next stage. To resume an interrupted run, pass
    the same ``output_dir`` and set ``after`` to the last completed stage.
    """
    folder = resolve_job_folder(spark, "corpus_pipeline", output_dir)
    docs = read_table(spark, sf_dir, "documents")
    stages = STAGES
    if after:
        stage_names = [name for name, _ in STAGES]
        if after not in stage_names or after not in list_complete_folders(
            spark, folder
        ):
            raise ValueError(
                f"{folder} holds no completed stage {after!r}; the stages are {stage_names}"
            )
        docs = spark.read.parquet(f"{folder}/{after}")
        stages = STAGES[stage_names.index(after) + 1 :]
    for name, stage in stages:
        docs = store_table(stage(spark, docs, sf_dir), folder, name)
    return docs
