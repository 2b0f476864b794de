"""Test winnowing-based decontamination against a brute-force n-gram search."""

import random
import re
from itertools import groupby

import pytest

from roadbook.llm.decontamination import drop_contaminated, find_contamination, winnow
from roadbook.llm.queries import benchmark_contamination
from tests.helpers import assert_same_rows, make_table, collect_tuples
from tests.llm.samples import prose, run_reference_query, table


def tokenize_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def reference_contamination_search(text, items, window_words=10):
    words = tokenize_words(text)
    matched_positions = set()
    item_ids = set()
    for item_id, item in ((item_id, tokenize_words(item)) for item_id, item in items):
        length = min(len(item), window_words)
        ngrams = {
            tuple(item[i : i + length]) for i in range(len(item) - length + 1)
        } - {()}
        for i in range(len(words) - length + 1):
            if tuple(words[i : i + length]) in ngrams:
                matched_positions.update(range(i, i + length))
                item_ids.add(item_id)
    spans = [
        [pos for _, pos in span]
        for _, span in groupby(
            enumerate(sorted(matched_positions)), lambda pair: pair[1] - pair[0]
        )
    ]
    return (
        len(words),
        [{"start": span[0], "end": span[-1] + 1} for span in spans],
        sorted(item_ids - {None}),
    )


def test_sample_corpus_matches_reference_query(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    result = benchmark_contamination(spark, data_dir).toArrow()
    expected = run_reference_query(data_dir, "benchmark_contamination")
    assert (result.column_names, result.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(result, expected)


def test_handles_ties_short_items_and_edge_case_rows(spark, both_joins):
    long_item = prose(1, 30)
    ten_words, nine_words = (" ".join(long_item.split()[7 : 7 + n]) for n in (10, 9))
    items = [
        (1, long_item),
        (1, long_item),
        (20, ten_words),
        (None, "no id"),
        (3, None),
        (4, "?!"),
    ]
    items += [(5, "Éa"), (6, "x " * 12)]
    items += [(100 + n, prose(n, n, vocabulary=3)) for n in range(3, 16)]
    docs = [
        (1, ten_words),
        (1, ten_words),
        (1, nine_words),
        (None, ten_words.upper().replace(" ", ",\n")),
        (2, None),
        (3, ""),
        (4, "éa ÉA"),
    ]
    docs += [
        (5, "x " * 9),
        (6, "x " * 40),
        (7, "with no ID"),
        (8, f"{prose(2, 30_000)} {long_item}"),
    ]
    docs += [(100 + n, prose(50 + n, n * 3, vocabulary=3)) for n in range(60)]
    result = find_contamination(
        table(spark, "documents", docs), table(spark, "benchmark", items)
    )
    assert_same_rows(
        result,
        [
            (doc_id, *reference_contamination_search(text, items))
            for doc_id, text in docs
        ],
    )


def test_counts_words_without_lowercasing_corpus(spark, capsys):
    items = [(1, "a b"), (2, "AÉB")]
    docs = [
        (code, f"A{chr(code)}b")
        for code in (*range(0x180), 0x3A3, 0x2003, 0x212A, 0x1F600)
    ]
    docs += [(None, None), (None, ""), (1, " ,"), (1, "A B"), (1, "A B")]
    result = find_contamination(
        table(spark, "documents", docs), table(spark, "benchmark", items)
    )
    assert_same_rows(
        result,
        [
            (doc_id, *reference_contamination_search(text, items))
            for doc_id, text in docs
        ],
    )
    result.explain("extended")
    assert not re.search(r"lower\(|translate\(", capsys.readouterr().out)


@pytest.mark.parametrize("vocabulary", [2, 400])
def test_fingerprints_are_sparse_and_cover_each_window_exactly_once(spark, vocabulary):
    words = [
        str(word_id) for word_id in random.Random(1).choices(range(vocabulary), k=2000)
    ]
    ranges = collect_tuples(
        winnow(make_table(spark, "words array<string>", [{"words": words}]), 10).select(
            "first", "last"
        )
    )
    assert sorted(
        start for first, last in ranges for start in range(first, last + 1)
    ) == list(range(1991))
    assert len(ranges) < 0.35 * len(words)


def test_each_word_is_hashed_once(spark, capsys):
    winnow(
        make_table(spark, "words array<string>", [{"words": ["a"]}]).repartition(2), 10
    ).explain()
    (arguments,) = re.findall(r"xxhash64\((.*?), 42\)", capsys.readouterr().out)
    assert "," not in arguments


def test_texts_shorter_than_window_have_no_fingerprint(spark):
    texts = make_table(
        spark,
        "words array<string>",
        [{"words": words} for words in (None, [], ["a"], [None] * 9)],
    )
    assert winnow(texts, 10).isEmpty()
    assert winnow(texts, 1).count() == 10


@pytest.mark.parametrize("window_words", [13, 50])
def test_long_windows_are_matched_in_full(spark, window_words):
    words = prose(1, 80).split()
    items = [(1, " ".join(words)), (2, prose(2, 20)), (3, prose(3, 40))]
    docs = [
        (n, f"{prose(100 + n, n % 7)} {' '.join(words[n % 11 :][:n])}")
        for n in range(60)
    ]
    docs += [
        (None, None),
        (1, prose(2, 20)),
        (1, prose(2, 19)),
        (2, f"{prose(3, 40)} end"),
        (3, prose(3, 39)),
    ]
    result = find_contamination(
        table(spark, "documents", docs), table(spark, "benchmark", items), window_words
    )
    assert_same_rows(
        result,
        [
            (doc_id, *reference_contamination_search(text, items, window_words))
            for doc_id, text in docs
        ],
    )


def test_drops_only_contaminated_rows(spark):
    item, clean = prose(1, 12), prose(2, 40)
    docs = table(
        spark,
        "documents",
        [(1, item), (1, clean), (1, clean), (None, f"see {item}"), (None, None)],
    )
    result = drop_contaminated(docs, table(spark, "benchmark", [(0, item)]))
    assert_same_rows(
        result, table(spark, "documents", [(1, clean), (1, clean), (None, None)])
    )


def test_empty_tables(spark):
    empty_benchmark = table(spark, "benchmark", [])
    docs = table(spark, "documents", [(1, "a b")])
    assert collect_tuples(find_contamination(docs, empty_benchmark)) == [(1, 2, [], [])]
    assert find_contamination(
        table(spark, "documents", []), table(spark, "benchmark", [(1, "a")])
    ).isEmpty()
