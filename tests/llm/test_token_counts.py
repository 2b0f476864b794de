"""Tests for token length histogram statistics, using per-document token counts as the reference."""

import math
import os
from pathlib import Path

import pytest
import sentencepiece
from tokenizers import Tokenizer

from roadbook.llm.queries import token_length_histogram
from roadbook.llm.token_counts import (
    default_vocabulary,
    length_histogram,
    length_quantiles,
    truncated_token_totals,
    with_token_counts,
)
from roadbook.workspace import materialize
from tests.helpers import assert_same_rows, load_rows, collect_tuples
from tests.llm.samples import prose, table

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "It's <|endoftext|>  naïve\n\n 😀\x1f x",
    prose(1, 60_000).replace(" b", "  \n b"),
]


@pytest.fixture(scope="module")
def vocabularies():
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="module")
def lengths_of(vocabularies):
    """Return a reference token counter that uses the default vocabulary with a different library and no chunking."""
    tokenizer = Tokenizer.from_file(str(vocabularies / "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return lambda texts: [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]


def test_sample_corpus_matches_reference(spark, sample_dir, lengths_of):
    lengths = sorted(
        lengths_of(row["text"] for row in load_rows(sample_dir, "documents"))
    )
    histogram_df = materialize(token_length_histogram(spark, sample_dir))
    n_docs = len(lengths)

    def count_truncated_tokens(limit):
        return sum(min(length, limit) for length in lengths)

    def build_expected_row(limit):
        tail_lengths = [length for length in lengths if length >= limit]
        n_equal = lengths.count(limit)
        cumulative_fraction = (n_docs - len(tail_lengths) + n_equal) / n_docs
        return (
            limit,
            n_equal,
            len(tail_lengths),
            sum(tail_lengths),
            count_truncated_tokens(limit),
            cumulative_fraction,
            n_docs,
            sum(lengths),
        )

    assert_same_rows(
        histogram_df, [build_expected_row(limit) for limit in set(lengths)]
    )
    limits = [0, 1, 512, 2048, lengths[-1], 10**9]
    assert truncated_token_totals(histogram_df, limits) == {
        limit: count_truncated_tokens(limit) for limit in limits
    }
    quantiles = {
        percent / 100: lengths[max(math.ceil(percent * n_docs / 100) - 1, 0)]
        for percent in (0, 7, 50, 99, 100)
    }
    assert length_quantiles(histogram_df, list(quantiles)) == quantiles


@pytest.mark.parametrize("name", ["byte_bpe_50k.tiktoken", "byte_bpe_50k.json"])
def test_edge_case_token_counts_match_reference(spark, vocabularies, lengths_of, name):
    counts_df = with_token_counts(
        table(spark, "documents", list(enumerate(EDGE_CASE_TEXTS))),
        str(vocabularies / name),
    )
    assert_same_rows(
        counts_df.select("doc_id", "n_tokens"),
        list(enumerate(lengths_of(EDGE_CASE_TEXTS))),
    )


def test_sentencepiece_token_counts_match_reference(spark, vocabularies):
    model_path = str(vocabularies / "piece_bpe_32k.model")
    token_ids = sentencepiece.SentencePieceProcessor(model_file=model_path).encode(
        [text or "" for text in EDGE_CASE_TEXTS]
    )
    counts_df = with_token_counts(
        table(spark, "documents", list(enumerate(EDGE_CASE_TEXTS))), model_path
    )
    assert_same_rows(
        counts_df.select("doc_id", "n_tokens"), list(enumerate(map(len, token_ids)))
    )


def test_handles_duplicates_nulls_and_long_whitespace_without_pretokenizer_overflow(
    spark,
):
    docs_df = table(
        spark,
        "documents",
        [(None, None), (1, "a"), (1, "a"), (2, " " * 1_200_000 + "x")],
    )
    histogram_df = length_histogram(docs_df, default_vocabulary()).select(
        "n_tokens", "n_docs", "truncated_tokens"
    )
    assert sorted(collect_tuples(histogram_df)) == [
        (0, 1, 0),
        (1, 2, 3),
        (1_200_000, 1, 1_200_002),
    ]


def test_handles_empty_input(spark):
    histogram_df = length_histogram(table(spark, "documents", []), default_vocabulary())
    assert histogram_df.isEmpty()
    assert (
        length_quantiles(histogram_df, [0.5]),
        truncated_token_totals(histogram_df, [8]),
    ) == ({0.5: None}, {8: 0})
