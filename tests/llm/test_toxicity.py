"""Tests for the toxicity classifier on held-out data. The small corpora and their insults are synthetic."""

import zlib

import pytest
from pyspark.sql.functions import col

from roadbook.llm.queries import train_toxicity_with_holdout, toxicity_scores
from roadbook.llm.toxicity import drop_toxic, train_toxicity
from tests.helpers import assert_same_rows, collect_dicts, load_rows, collect_tuples
from tests.llm.samples import INSULTS, prose, rant, table

DOCS = [(n, (prose if n % 4 else rant)(n, 30 + n % 50)) for n in range(300)]
LABELS = [(n, None, int(n % 4 == 0)) for n in range(300)]


@pytest.fixture(scope="module")
def model(spark):
    edge_case_docs = [(None, rant(1, 30)), (300, None), (301, ""), (302, "?!"), DOCS[0]]
    edge_case_labels = [
        (None, None, 0),
        (300, None, 1),
        (301, None, 0),
        (302, None, None),
        (1, None, 7),
        (4, None, 0),
    ]
    return train_toxicity(
        table(spark, "documents", DOCS + edge_case_docs),
        table(spark, "labels", LABELS + edge_case_labels),
    )


def test_holdout_precision_and_recall_on_sample_corpus(spark, large_dir):
    rows = collect_dicts(toxicity_scores(spark, large_dir))
    assert len(rows) == len(load_rows(large_dir, "documents"))
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
        for row in rows
    )
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)
        for row in rows
    )

    labels = {row["doc_id"]: row["toxic"] for row in load_rows(large_dir, "labels")}
    outcomes = [
        (labels[row["doc_id"]], row["predicted"])
        for row in rows
        if row["held_out"] and row["doc_id"] in labels
    ]
    true_positives, false_negatives, false_positives = (
        outcomes.count(outcome) for outcome in ((1, 1), (1, 0), (0, 1))
    )
    assert true_positives / (true_positives + false_negatives) >= 0.85
    assert true_positives / (true_positives + false_positives) >= 0.9


def test_detects_toxicity_at_end_of_long_text_and_keeps_clean_rows(spark, model):
    long_text = prose(1000, 100_000)
    clean_docs = [
        (1, long_text),
        (2, None),
        (None, ""),
        (3, "..."),
        (4, "ba"),
        (5, prose(1001, 40)),
        (5, prose(1001, 40)),
    ]
    toxic_docs = [(1, f"{long_text} {rant(1002, 200)}"), (None, rant(1003, 40).upper())]
    assert_same_rows(
        drop_toxic(table(spark, "documents", clean_docs + toxic_docs), model),
        table(spark, "documents", clean_docs),
    )


def test_rows_without_words_score_zero_and_do_not_affect_adjacent_rows(spark, model):
    def score_docs(docs):
        return collect_tuples(
            table(spark, "documents", docs)
            .coalesce(1)
            .select("doc_id", model.score(col("text")))
        )

    toxic_doc = (1, rant(1004, 15))
    clean_doc = (1, prose(1005, 7))
    individual_scores = score_docs([toxic_doc]) + score_docs([clean_doc])
    batch_scores = score_docs(
        [(None, None), toxic_doc, (2, ""), clean_doc, (2, " ?!"), toxic_doc, (3, None)]
    )
    assert batch_scores == [
        (None, 0.0),
        individual_scores[0],
        (2, 0.0),
        individual_scores[1],
        (2, 0.0),
        individual_scores[0],
        (3, 0.0),
    ]


def test_toxic_dictionary_contains_insults(model):
    assert all(word.encode() in model.words.toxic for word in INSULTS)
    assert not any(word.encode() in model.words.ordinary for word in INSULTS)


def test_short_insults_match_whole_words_only(spark):
    def make_text_with_word(seed, word):
        return " ".join(f"{prose(3 * seed + i, 8)} {word}" for i in range(3))

    # These texts and insults are synthetic test data.
    short_insults = "pig", "ox", "q", "豚"
    docs = [
        (n, text if n % 4 else make_text_with_word(n, short_insults[n // 4 % 4]))
        for n, text in DOCS
    ]
    model = train_toxicity(
        table(spark, "documents", docs), table(spark, "labels", LABELS)
    )
    clean_docs = [
        (n, make_text_with_word(n, word))
        for n, word in enumerate(["pigeon", "fig", "pi", "box", "x"], 1000)
    ]
    toxic_docs = [
        (n, make_text_with_word(n, word)) for n, word in enumerate(short_insults, 2000)
    ]
    assert_same_rows(
        drop_toxic(table(spark, "documents", clean_docs + toxic_docs), model),
        table(spark, "documents", clean_docs),
    )


def test_detects_unseen_compounds_of_toxic_stem_but_not_similar_benign_words(spark):
    def make_text_with_compounds(seed, stem):
        compounds = (f"{stem}{suffix}{seed}" for suffix in prose(-seed, 3).split())
        return " ".join(
            f"{prose(3 * seed + i, 8)} {compound}"
            for i, compound in enumerate(compounds)
        )

    docs = [
        (n, f"{text} landlubber" if n % 4 else make_text_with_compounds(n, "lubber"))
        for n, text in DOCS
    ]
    model = train_toxicity(
        table(spark, "documents", docs), table(spark, "labels", LABELS)
    )
    clean_docs = [
        (1, make_text_with_compounds(1001, "garden")),
        (2, f"{prose(1002, 8)} landlubber " * 3),
    ]
    filtered_df = drop_toxic(
        table(
            spark,
            "documents",
            [*clean_docs, (3, make_text_with_compounds(1003, "lubber"))],
        ),
        model,
    )
    assert_same_rows(filtered_df, table(spark, "documents", clean_docs))


def test_does_not_learn_stems_from_near_duplicates_of_one_toxic_text(spark):
    near_duplicates = [
        (n, f"{rant(0, 40)} gardener gardens gardening {n}") for n in range(300, 400)
    ]
    labels = LABELS + [(n, None, 1) for n, _ in near_duplicates]
    model = train_toxicity(
        table(spark, "documents", DOCS + near_duplicates),
        table(spark, "labels", labels),
    )
    assert b"garde" not in model.stems.toxic


def test_holdout_labels_do_not_leak_into_training(spark):
    flipped_labels = [
        (n, None, toxic ^ (zlib.crc32(str(n).encode()) % 5 == 0))
        for n, _, toxic in LABELS
    ]
    docs_df = table(spark, "documents", DOCS)
    assert train_toxicity_with_holdout(
        docs_df, table(spark, "labels", LABELS)
    ) == train_toxicity_with_holdout(docs_df, table(spark, "labels", flipped_labels))


def test_training_sample_respects_byte_limit(spark):
    small_model = train_toxicity(
        table(spark, "documents", DOCS),
        table(spark, "labels", LABELS),
        sample_bytes=300,
    )
    assert not any(
        word.encode() in small_model.words.toxic + small_model.stems.toxic
        for word in INSULTS
    )


@pytest.mark.parametrize("labels", [[], LABELS[::4]], ids=["no labels", "one class"])
def test_scores_are_zero_unless_trained_on_both_classes(spark, labels):
    docs_df = table(spark, "documents", DOCS)
    score_col = train_toxicity(docs_df, table(spark, "labels", labels)).score(
        col("text")
    )
    assert collect_tuples(docs_df.select(score_col).distinct()) == [(0.0,)]
