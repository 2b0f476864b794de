"""Tests for SimHash near-duplicate grouping, using all-pairs comparison as the reference."""

import random
import re
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from roadbook.llm.queries import simhash_groups
from roadbook.llm.simhash import (
    find_hamming_pairs,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.helpers import assert_same_rows, load_rows, make_table, collect_tuples
from tests.llm.samples import prose, table


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    bit_columns = zip(
        *(
            f"{xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
            for shingle in shingles
        )
    )
    return int(
        "0"
        + "".join(
            str(int(2 * column.count("1") > len(shingles))) for column in bit_columns
        ),
        2,
    )


def reference_duplicate_groups(docs):
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in docs}
    groups = {doc_id: {doc_id} for doc_id in fingerprints}
    for a, b in combinations(fingerprints, 2):
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2:
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, fingerprints[doc_id], min(groups[doc_id])) for doc_id in fingerprints
    ]


def signed(bits):
    return bits - 2**64 * (bits >> 63)


def test_sample_corpus_matches_reference(spark, sample_dir):
    expected = reference_duplicate_groups(
        (row["doc_id"], row["text"]) for row in load_rows(sample_dir, "documents")
    )
    assert_same_rows(
        simhash_groups(spark, sample_dir),
        [
            (doc_id, f"{fingerprint:016x}", group_id)
            for doc_id, fingerprint, group_id in expected
        ],
    )


def test_edge_case_texts_and_chained_edits_match_reference(spark, both_joins):
    texts = [
        None,
        "",
        " \t\r\n",
        "one",
        "ONE",
        "one two",
        "É é a",
        "é É A",
        "a b c\x1fd",
        prose(1, 70_000),
    ]
    words = prose(2, 1500).split()
    for edit in range(40):
        words[edit * 30] = "changed"
        texts.append(" ".join(words))
    docs = list(enumerate(texts * 2))
    expected = [
        (doc_id, signed(fingerprint), group_id)
        for doc_id, fingerprint, group_id in reference_duplicate_groups(docs)
    ]
    assert len({row[1] for row in expected}) > len({row[2] for row in expected})
    assert_same_rows(
        find_near_duplicate_groups(table(spark, "documents", docs)), expected
    )


@pytest.mark.parametrize(
    ("max_distance", "crowd"), [(1, 30), (2, 256), (2, 3), (3, 30)]
)
def test_finds_all_hamming_pairs_in_skewed_buckets(spark, max_distance, crowd):
    rng = random.Random(3)
    base_fingerprint = 0xF0E1D2C3B4A59687
    bit_ranges = [range(64), range(32), range(32, 64), range(56, 64), range(6)]
    bit_flips = (
        rng.sample(rng.choice(bit_ranges), rng.randint(0, 4)) for _ in range(500)
    )
    fingerprints = {
        base_fingerprint ^ sum(1 << bit for bit in positions) for positions in bit_flips
    }
    expected_pairs = (
        pair
        for pair in combinations(fingerprints, 2)
        if (pair[0] ^ pair[1]).bit_count() <= max_distance
    )
    fingerprints_df = make_table(
        spark,
        "fingerprint bigint",
        [{"fingerprint": signed(fingerprint)} for fingerprint in fingerprints],
    )
    assert set(
        collect_tuples(find_hamming_pairs(fingerprints_df, max_distance, crowd))
    ) == {tuple(sorted(map(signed, pair))) for pair in expected_pairs}


def test_deduplication_keeps_one_row_per_group_and_preserves_schema(spark, both_joins):
    a, b, c, d = (prose(seed, 60) for seed in range(4))
    rows = [
        (5, a),
        (3, a),
        (3, a),
        (None, a),
        (None, b),
        (None, b),
        (3, c),
        (7, d),
        (8, None),
        (9, ""),
    ]
    docs_df = table(spark, "documents", rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_same_rows(
        deduplicated_df,
        table(spark, "documents", [(3, a), (None, b), (3, c), (7, d), (8, None)]),
    )


def test_handles_empty_input(spark):
    assert find_near_duplicate_groups(table(spark, "documents", [])).isEmpty()
