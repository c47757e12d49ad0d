"""Tests for token alignment against byte ranges computed with the reference tokenizer libraries."""

import hashlib
import random
import re
from bisect import bisect_left, bisect_right
from collections import Counter
from itertools import accumulate

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cartcast.llm.jobs import BYTE_TOKENIZER, PIECE_TOKENIZER, tokenizer_alignment
from cartcast.llm.spelling import SurfaceTokenizer
from cartcast.llm.token_alignment import (
    WindowAligner,
    align_tokens,
    format_alignment_groups,
    count_links,
    token_ids,
    token_links,
    with_link_support,
)
from cartcast.llm.vocabulary import get_tokenizer_path
from cartcast.workspace import scratch_table
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_table,
    add_extra_columns,
)
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_rows_equal,
    get_physical_plan,
    session_settings,
)


@pytest.fixture(scope="module")
def spellers():
    return [
        SurfaceTokenizer.load(get_tokenizer_path(name))
        for name in (BYTE_TOKENIZER, PIECE_TOKENIZER)
    ]


@pytest.fixture(scope="module")
def by_brute_force(byte_vocabulary):
    """Return a function that computes the expected report rows from ``(doc_id, text)`` rows."""
    byte_tokenizer = Tokenizer.from_file(get_tokenizer_path(BYTE_TOKENIZER))
    byte_tokenizer.encode_special_tokens = True
    piece_tokenizer = SentencePieceProcessor(
        model_file=get_tokenizer_path(PIECE_TOKENIZER)
    )

    def piece_to_bytes(piece):
        byte_match = re.fullmatch("<0x(..)>", piece)
        return (
            bytes.fromhex(byte_match[1])
            if byte_match
            else piece.replace("▁", " ").encode()
        )

    def align(text):
        a_ids = byte_tokenizer.encode(f" {text}", add_special_tokens=False).ids
        b_ids = piece_tokenizer.encode(text or "")
        a_bytes = [
            byte_vocabulary.spellings.row(token_id).tobytes() for token_id in a_ids
        ]
        b_bytes = [
            piece_to_bytes(piece_tokenizer.id_to_piece(token_id)) for token_id in b_ids
        ]
        if (
            not text
            or not b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode()
        ):
            return [], [], [], []
        a_ends, b_ends = (
            list(accumulate(map(len, side))) for side in (a_bytes, b_bytes)
        )
        byte_offsets = range(a_ends[-1])
        links = {
            (bisect_right(a_ends, offset), bisect_right(b_ends, offset))
            for offset in byte_offsets
        }
        shared_boundaries = sorted(set(a_ends) & set(b_ends))
        groups = [([], []) for _ in shared_boundaries]
        for side, (ids, ends) in enumerate([(a_ids, a_ends), (b_ids, b_ends)]):
            for token_id, end in zip(ids, ends):
                groups[bisect_left(shared_boundaries, end)][side].append(str(token_id))
        return a_ids, b_ids, groups, [(a_ids[i], b_ids[j]) for i, j in links]

    def generate_report_rows(rows):
        aligned = [(doc_id, *align(text)) for doc_id, text in rows]
        link_counts = Counter(link for row in aligned for link in row[-1])
        max_counts = Counter()
        for (_, b_id), count in link_counts.items():
            max_counts[b_id] = max(max_counts[b_id], count)
        for doc_id, a_ids, b_ids, groups, links in aligned:
            n_best = sum(link_counts[link] == max_counts[link[1]] for link in links)
            serialized = ";".join("|".join(map(",".join, group)) for group in groups)
            digest = serialized and hashlib.sha256(serialized.encode()).hexdigest()
            sizes = map(len, (a_ids, b_ids, groups, links))
            yield doc_id, *sizes, n_best, sum(map(link_counts.get, links)), digest

    return lambda rows: list(generate_report_rows(rows))


def test_job_matches_brute_force_on_sample_corpus(spark, sample, by_brute_force):
    rows = read_sample_table(sample, "documents")[["doc_id", "text"]].values.tolist()
    result_df = tokenizer_alignment(spark, sample)
    assert_rows_equal(result_df, by_brute_force(rows))
    assert get_physical_plan(result_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(result_df)


@pytest.mark.parametrize(
    "settings", [{}, LARGE_DATA_SETTINGS], ids=["looked up", "joined"]
)
def test_edge_case_long_and_duplicate_texts_match_brute_force(
    spark, by_brute_force, tmp_path, settings
):
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices("ab  \n.é7<s>", k=rng.randint(1, 40))) for _ in range(200)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        "un▁spellable",
        "<s> </s> <unk> <0x41>",
        generate_text(rng, 60_000),
    ]
    rows = [*enumerate(texts), (3, "x"), (3, "another text"), (None, "x"), (None, None)]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    with session_settings(spark, settings):
        assert_rows_equal(
            tokenizer_alignment(spark, str(tmp_path)), by_brute_force(rows)
        )


def test_links_and_groups_match_known_values_with_column_collisions(spark, spellers):
    docs_df = documents(spark, [(1, "the 42"), (2, None)])
    docs_df = add_extra_columns(docs_df, "moves", "a_ids", "count", "name", "n_best")
    aligned_df = scratch_table(align_tokens(docs_df, *spellers))
    link_counts_df = scratch_table(count_links(aligned_df))
    result_df = with_link_support(aligned_df, link_counts_df)
    assert set(docs_df.columns) < set(result_df.columns) and len(
        set(result_df.columns)
    ) == len(result_df.columns)
    actual = (
        result_df.orderBy("doc_id")
        .select(token_links(), format_alignment_groups(), "n_best", "name")
        .collect()
    )
    expected_links = [(0, 0, 0), (1, 1, 1), (1, 2, 1), (1, 3, 1)]
    assert actual == [
        (expected_links, "262|272;5433|28705,28781,28750", 4, "name"),
        ([], "", 0, "name"),
    ]
    expected_ids = [([262, 5433], [272, 28705, 28781, 28750]), ([], [])]
    assert_rows_equal(
        aligned_df.select(token_ids("a"), token_ids("b")).toDF("a", "b"), expected_ids
    )
    assert_rows_equal(
        with_link_support(aligned_df.limit(0), count_links(aligned_df.limit(0))), []
    )


def test_windows_split_on_spaces_only_at_shared_token_boundaries(spellers):
    texts = pa.array(["one two", "a    b"])
    a_windows, b_windows = WindowAligner(*spellers).windows(
        *(tokenizer.encode(texts) for tokenizer in spellers)
    )
    for tokenizer, windows in zip(spellers, (a_windows, b_windows)):
        window_bytes = [
            tokenizer.spellings.take(ids).values.tobytes() for ids in windows
        ]
        assert window_bytes == [b" one", b" two", b" a", b"   ", b" b"]


def test_each_distinct_window_is_aligned_once(spellers, monkeypatch):
    aligner = WindowAligner(*spellers)
    windows_per_call = []

    def spy_moves(a, b):
        windows_per_call.append(len(a))
        return WindowAligner.moves(aligner, a, b)

    monkeypatch.setattr(aligner, "moves", spy_moves)
    for texts in ["to be or not to be", "not to"], ["be not afraid"], ["or to be"]:
        aligner.align(pa.array(texts))
    assert windows_per_call == [4, 1]
