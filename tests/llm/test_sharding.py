"""Tests for hash tree sharding: load balance and key reassignment when the layout changes."""

import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from roadbook.llm.queries import SHARD_LAYOUT, document_shards
from roadbook.llm.sharding import (
    Shard,
    assign_shards,
    shard_for_key,
    add_shard,
    write_shards,
)
from tests.helpers import (
    assert_same_rows,
    collect_dicts,
    group_rows,
    load_rows,
    collect_tuples,
)
from tests.llm.samples import table

N_KEYS = 60_000


def compute_shard_assignments(spark, *layouts):
    columns = (
        shard_for_key(col("id"), layout).alias(f"layout{index}")
        for index, layout in enumerate(layouts)
    )
    return collect_tuples(spark.range(N_KEYS).select(*columns))


def test_shard_sizes_are_proportional_to_weights(spark):
    layout = [
        shard._replace(weight=shard.number % 4 * (1 + shard.number // 8))
        for shard in SHARD_LAYOUT
    ]
    shard_sizes = Counter(
        shard for (shard,) in compute_shard_assignments(spark, layout)
    )
    total_weight = sum(shard.weight for shard in layout)
    for shard in layout:
        expected = N_KEYS * shard.weight / total_weight
        assert abs(shard_sizes[shard.number] - expected) <= 4 * expected**0.5


def test_adding_shard_reassigns_only_its_share_of_keys(spark):
    expanded_layout = add_shard(SHARD_LAYOUT)
    assignments = compute_shard_assignments(
        spark, SHARD_LAYOUT, expanded_layout, add_shard(expanded_layout)
    )
    assert all(
        second in (first, 24) and third in (second, 25)
        for first, second, third in assignments
    )
    assert sum(second == 24 for _, second, _ in assignments) == pytest.approx(
        N_KEYS / 25, rel=0.08
    )


def test_keys_move_only_to_subtrees_with_increased_weight(spark):
    expanded_layout = [
        *reversed(SHARD_LAYOUT),
        Shard("region-1", "rack-0", 24, weight=3),
    ]
    paths = {shard.number: shard[:3] for shard in expanded_layout}
    moves = [
        (paths[old], paths[new])
        for old, new in compute_shard_assignments(spark, SHARD_LAYOUT, expanded_layout)
        if old != new
    ]
    assert len(moves) > N_KEYS / 10
    for old, new in moves:
        depth = next(depth for depth in (1, 2, 3) if old[:depth] != new[:depth])
        assert new[:depth] == paths[24][:depth]


def test_builds_manifest_for_sample_corpus(spark, sample_dir):
    rows = collect_dicts(document_shards(spark, sample_dir))
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in load_rows(sample_dir, "documents")
    }
    entries = [
        (row["doc_id"], row["size"], row["text_crc32"], row["law"]) for row in rows
    ]
    assert_same_rows(
        entries,
        [
            (doc_id, len(text) + 8, zlib.crc32(text), "key")
            for doc_id, text in texts.items()
        ],
    )
    rows_by_shard = group_rows(rows, "shard", "slot")
    assert list(rows_by_shard) == list(range(24))
    assert all(
        [row["slot"] for row in shard_rows] == list(range(len(shard_rows)))
        for shard_rows in rows_by_shard.values()
    )
    assert all(row["grown_shard"] in (row["shard"], 24) for row in rows)


def test_edge_case_rows_get_same_slots_regardless_of_partitioning(spark, both_joins):
    rows = [
        (None, "a"),
        (None, None),
        (1, ""),
        (1, ""),
        (2, "x" * 2_000_000),
        *((n, "b") for n in range(3, 200)),
    ]
    docs_df = table(spark, "documents", rows)
    sharded_df = assign_shards(docs_df.withColumn("slot", lit("old")), SHARD_LAYOUT[:2])
    assert_same_rows(sharded_df.drop("shard", "slot"), docs_df)
    assignments = collect_dicts(sharded_df.select("doc_id", "shard", "slot"))
    for shard_rows in group_rows(assignments, "shard", "slot").values():
        assert [row["slot"] for row in shard_rows] == list(range(len(shard_rows)))
    repartitioned_df = assign_shards(docs_df.repartition(5), SHARD_LAYOUT[:2]).select(
        "doc_id", "shard", "slot"
    )
    assert_same_rows(repartitioned_df, [row.values() for row in assignments])


def test_custom_shard_key_colocates_rows_with_same_key(spark):
    docs_df = table(
        spark, "documents", [(n, "copy" if n % 2 else str(n)) for n in range(200)]
    )
    sharded_rows = collect_dicts(assign_shards(docs_df, SHARD_LAYOUT, key="text"))
    assert len({row["shard"] for row in sharded_rows if row["text"] == "copy"}) == 1
    assert len({(row["shard"], row["slot"]) for row in sharded_rows}) == 200


def test_writes_assigned_shards_and_handles_empty_input(spark, tmp_path):
    docs_df = table(spark, "documents", [(n, "text") for n in range(100)])
    write_shards(docs_df, SHARD_LAYOUT[:3], str(tmp_path / "shards"), rows_per_file=20)
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_same_rows(
        written_df, assign_shards(docs_df, SHARD_LAYOUT[:3]).select(*written_df.columns)
    )
    assert assign_shards(docs_df.limit(0), SHARD_LAYOUT).isEmpty()


@pytest.mark.parametrize(
    "layout", [[], [Shard("a", "b", 0, -1)], [Shard("a", "b", 0), Shard("c", "d", 0)]]
)
def test_rejects_invalid_layout(spark, layout):
    with pytest.raises(ValueError):
        shard_for_key(col("id"), layout)
