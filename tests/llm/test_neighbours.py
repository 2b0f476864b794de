"""Tests for collision-counting LSH, using brute-force search as the reference."""

import math

import numpy as np
import pytest

from roadbook.llm.neighbours import (
    LshConfig,
    SearchBlock,
    build_index,
    nearest_neighbours,
)
from roadbook.llm.queries import nearest_embeddings
from tests.helpers import (
    assert_same_rows,
    collect_dicts,
    group_rows,
    load_rows,
    make_table,
)
from tests.llm.samples import table


def compute_recall(neighbours_df, vectors, query_ids, k=5):
    """Validate ranks and scores and return recall@k. Vector IDs must be row indices into `vectors`."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    rows_by_query = group_rows(collect_dicts(neighbours_df), "query_id", "rank")
    n_hits = 0
    assert list(rows_by_query) == list(query_ids)
    for query_id, rows in rows_by_query.items():
        similarities = unit_vectors @ unit_vectors[query_id]
        similarities[query_id] = -2
        ids = [row["vec_id"] for row in rows]
        scores = [row["score"] for row in rows]
        assert [row["rank"] for row in rows] == list(range(1, k + 1))
        assert (
            scores
            == sorted(scores, reverse=True)
            == pytest.approx(similarities[ids], abs=1e-12)
        )
        n_hits += len(set(ids) & set(np.argsort(-similarities)[:k]))
    return n_hits / k / len(rows_by_query)


def test_recall_on_sample_embeddings(spark, large_dir):
    rows = sorted(load_rows(large_dir, "embeddings"), key=lambda row: row["vec_id"])
    vectors = np.array([row["embedding"] for row in rows])
    assert (
        compute_recall(
            nearest_embeddings(spark, large_dir), vectors, range(0, len(rows), 50)
        )
        >= 0.97
    )


@pytest.mark.parametrize("dims", [3, 300])
def test_recall_on_clustered_vectors_across_blocks(spark, dims):
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(20, dims))
    vectors = (
        centroids[rng.integers(20, size=900)] + rng.normal(size=(900, dims))
    ).astype("float32")
    embeddings_df = table(spark, "embeddings", list(enumerate(vectors.tolist())))
    config = LshConfig(block_rows=200)
    neighbours_df = nearest_neighbours(
        build_index(embeddings_df, config),
        embeddings_df.where("vec_id % 3 = 0"),
        5,
        config,
    )
    assert (
        compute_recall(neighbours_df, vectors.astype(float), range(0, 900, 3)) >= 0.97
    )


def test_prunes_most_candidates_on_unclustered_vectors(spark):
    vectors = np.random.default_rng(2).normal(size=(4000, 64))
    (index_row,) = collect_dicts(
        build_index(table(spark, "embeddings", list(enumerate(vectors.tolist()))))
    )
    block = SearchBlock(
        {name: np.array(value) for name, value in index_row.items()}, 64, LshConfig()
    )
    assert (
        np.mean(
            [
                len(block.verified(query_id, vectors[query_id], 5)[0])
                for query_id in range(30)
            ]
        )
        < 0.15 * 4000
    )


def test_handles_ties_invalid_vectors_and_fewer_than_k_candidates(spark, both_joins):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows = [(n, [3.0, 4.0]) for n in range(10, 50)] + list(
        enumerate(invalid_vectors, 100)
    )
    rows += [(10, [3.0, 4.0]), (None, [3.0, 4.0])]
    rows += [
        (1, [1.0, 0.0, 0.0]),
        (2, [-2.0, 0.0, 0.0]),
        (2, [5.0, 0.0, 0.0]),
        (3, [1.0]),
    ]
    embeddings_df = table(spark, "embeddings", rows)
    config = LshConfig(block_rows=8)
    neighbours_df = nearest_neighbours(
        build_index(embeddings_df, config),
        embeddings_df.where("vec_id NOT BETWEEN 12 AND 99"),
        3,
        config,
    )
    expected = [(10, 1, 11, 1.0), (10, 2, 12, 1.0), (10, 3, 13, 1.0)]
    expected += [(11, 1, 10, 1.0), (11, 2, 12, 1.0), (11, 3, 13, 1.0)]
    assert_same_rows(neighbours_df, [*expected, (1, 1, 2, -1.0), (2, 1, 1, -1.0)])


def test_saved_index_is_compact_and_returns_same_neighbours(spark, tmp_path):
    vectors = np.random.default_rng(3).normal(size=(600, 16)).astype("float32")
    embeddings_df = table(spark, "embeddings", list(enumerate(vectors.tolist())))
    build_index(embeddings_df).write.parquet(str(tmp_path / "index"))
    index_df = spark.read.parquet(str(tmp_path / "index"))
    queries_df = embeddings_df.where("vec_id % 20 = 0")
    assert ("vectors", "array<float>") in index_df.dtypes
    assert len(index_df.first().sorted_places) == 2 * LshConfig().projections * len(
        vectors
    )
    assert_same_rows(
        nearest_neighbours(index_df, queries_df, 5),
        nearest_neighbours(build_index(embeddings_df), queries_df, 5),
    )


def test_handles_extreme_doubles_and_empty_input(spark):
    rows = [
        {"vec_id": 0, "embedding": [3e200, 4e200]},
        {"vec_id": 1, "embedding": [1e-200, 0.0]},
    ]
    embeddings_df = make_table(spark, "vec_id int, embedding array<double>", rows)
    assert_same_rows(
        nearest_neighbours(build_index(embeddings_df), embeddings_df, 5),
        [(0, 1, 1, 0.6), (1, 1, 0, 0.6)],
    )
    assert nearest_neighbours(
        build_index(embeddings_df.limit(0)), embeddings_df, 5
    ).isEmpty()
    assert nearest_neighbours(
        build_index(embeddings_df), embeddings_df.limit(0), 5
    ).isEmpty()
