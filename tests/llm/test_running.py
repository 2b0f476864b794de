"""Tests for exclusive prefix sums and maxima, using a plain Python loop as the reference."""

import random

from pyspark.sql.functions import col, floor

from roadbook.llm.mixing import Mixture, plan_mixture
from roadbook.llm.running import (
    with_exclusive_prefix_maxima,
    choose_bucket_bits,
    with_exclusive_prefix_sums,
)
from roadbook.llm.sharding import assign_shards, build_uniform_layout
from tests.helpers import assert_same_rows, make_table
from tests.llm.samples import prose, table


def test_bucketed_prefix_aggregates_match_reference(spark, both_joins):
    rng = random.Random(1)
    keys = ["hot", "hot", "hot", "rare", None]
    values = [None, 1, 5, 9, 30]
    rows = [
        {"key": rng.choice(keys), "at": position, "value": rng.choice(values)}
        for position in range(-40, 160)
    ]
    expected = []
    for row in rows:
        preceding_values = [
            r["value"]
            for r in rows
            if r["key"] == row["key"] and r["at"] < row["at"] and r["value"]
        ]
        expected.append(
            (*row.values(), sum(preceding_values), max(preceding_values, default=None))
        )

    window_args = (["key"], floor(col("at") / 7), ["at"])
    sums_df = with_exclusive_prefix_sums(
        make_table(spark, "key string, at int, value int", rows),
        *window_args,
        total=col("value"),
    )
    assert_same_rows(
        with_exclusive_prefix_maxima(sums_df, *window_args, greatest=col("value")),
        expected,
    )


def test_higher_parallelism_adds_buckets_without_changing_results(spark, monkeypatch):
    docs_df = table(
        spark,
        "documents",
        [(n, prose(n, n % 9), "en", "hot" if n % 3 else None) for n in range(300)],
    )

    def build_results():
        return assign_shards(docs_df, build_uniform_layout(1, 1, 2)), plan_mixture(
            docs_df, Mixture(block_ids=4)
        )

    baseline_dfs = build_results()
    monkeypatch.setattr("roadbook.llm.running.parallelism", lambda spark: 400_000)
    assert 2 ** choose_bucket_bits(spark) >= 4 * 400_000
    for actual_df, expected_df in zip(build_results(), baseline_dfs):
        assert_same_rows(actual_df, expected_df)
