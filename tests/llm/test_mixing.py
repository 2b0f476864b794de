"""Test the sampling exponent against its entropy target and epoch limit, and the samples against source quotas."""

from collections import Counter, defaultdict
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql.functions import col

from roadbook.llm.mixing import Mixture, choose_exponent, mix_sources, plan_mixture
from roadbook.llm.queries import source_mixture
from tests.helpers import assert_same_rows, collect_dicts, collect_tuples
from tests.llm.samples import prose, table

SIZES = np.array([10.0, 10.0, 300.0, 5000.0])


def weights(exponent):
    return SIZES**exponent / (SIZES**exponent).sum()


def entropy(exponent):
    return -(weights(exponent) * np.log2(weights(exponent))).sum()


def choose_exponent_for_settings(**settings):
    return choose_exponent(*np.unique(SIZES, return_counts=True), Mixture(**settings))


def test_exponent_meets_target_entropy():
    assert entropy(
        choose_exponent_for_settings(entropy_gain=0.5, max_epochs=1000)
    ) == pytest.approx((entropy(1) + 2) / 2)
    assert choose_exponent_for_settings(entropy_gain=0) == pytest.approx(1)
    assert choose_exponent_for_settings(
        entropy_gain=1, max_epochs=1000
    ) == pytest.approx(0, abs=1e-6)


def test_max_epochs_takes_precedence_over_target_entropy():
    assert (
        2
        * SIZES.sum()
        * weights(choose_exponent_for_settings(budget=2, max_epochs=5))
        / SIZES
    ).max() == pytest.approx(5)
    with pytest.raises(ValueError, match="budget"):
        Mixture(budget=2, max_epochs=1)


def test_sources_meet_quotas_with_block_shuffling_and_even_interleaving(
    spark, both_joins
):
    sources = [*["hot"] * 7, None, None, "rare"]
    docs = [(n, prose(n, 5 + n % 11), "en", sources[n % 10]) for n in range(2000)]
    sizes = Counter()
    samples_by_source = defaultdict(list)
    for _, text, _, source in docs:
        sizes[source] += len(text.split())
    samples = collect_dicts(
        plan_mixture(table(spark, "documents", docs), Mixture(block_ids=50)).orderBy(
            "position"
        )
    )
    assert [sample["position"] for sample in samples] == list(range(len(samples)))
    for sample in samples:
        samples_by_source[sample["source"]].append(sample)

    exponent = samples[0]["exponent"]
    for source, source_samples in samples_by_source.items():
        weight = sizes[source] ** exponent / sum(
            size**exponent for size in sizes.values()
        )
        assert source_samples[0]["weight"] == pytest.approx(weight)
        assert sum(sample["n_tokens"] for sample in source_samples) == pytest.approx(
            weight * sizes.total(), abs=8
        )
        first_quarter_tokens = sum(
            sample["n_tokens"]
            for sample in source_samples
            if sample["position"] < len(samples) / 4
        )
        assert first_quarter_tokens == pytest.approx(
            weight * sizes.total() / 4, rel=0.05
        )
        blocks = [
            block
            for block, _ in groupby(
                (sample["epoch"], sample["doc_id"] // 50) for sample in source_samples
            )
        ]
        assert len(blocks) == len(set(blocks)) and blocks != sorted(blocks)

    ids_by_epoch = [
        [
            sample["doc_id"]
            for sample in samples_by_source["rare"]
            if sample["epoch"] == epoch
        ]
        for epoch in (0, 1)
    ]
    assert (
        sorted(ids_by_epoch[0]) == list(range(9, 2000, 10))
        and ids_by_epoch[0][:50] != ids_by_epoch[1][:50]
    )
    assert {sample["epoch"] for sample in samples_by_source["hot"]} == {0}


def test_mixed_rows_match_sampling_plan(spark):
    rows = [(n, "a b c", "x", "large") for n in range(60)] + [
        (n, "a b c", "x", "small") for n in range(60, 66)
    ]
    docs = table(spark, "documents", rows)
    mixed = mix_sources(docs)
    assert mixed.dtypes == docs.dtypes
    assert_same_rows(
        mixed.select("doc_id"), plan_mixture(docs.repartition(3)).select("doc_id")
    )


def test_proportional_mix_with_double_budget_handles_edge_case_rows(spark):
    eligible_rows = [
        (1, "a b", None, "s"),
        (1, "a b", None, "s"),
        (1, "c", None, None),
        (None, "w " * 500_000, None, "s"),
    ]
    eligible_rows += [(2, None, None, "s"), (3, "", None, None)]
    docs = table(spark, "documents", [*eligible_rows, (4, " ", None, "silent")])
    assert_same_rows(
        mix_sources(docs, Mixture(budget=2, entropy_gain=0)),
        table(spark, "documents", eligible_rows * 2),
    )


def test_custom_token_counts_and_empty_table(spark):
    docs = table(
        spark, "documents", [(1, "a", None, "s", 700), (2, "b", None, "s", None)]
    )
    assert_same_rows(
        plan_mixture(docs, tokens=col("n_chars")).select("doc_id", "n_tokens"),
        [(1, 700), (2, 0)],
    )
    assert plan_mixture(docs.limit(0)).isEmpty()


def test_sample_corpus_is_rebalanced(spark, sample_dir):
    sources = collect_tuples(
        source_mixture(spark, sample_dir)
        .groupBy("source", "weight", "exponent")
        .sum("n_tokens")
    )
    total = sum(row[3] for row in sources)
    assert len(sources) == 20
    for _, weight, exponent, tokens in sources:
        assert tokens / total == pytest.approx(weight, rel=0.15) and 0 < exponent < 1
