"""Tests for nearest neighbour search, checked against brute force."""

import numpy as np
import pytest

from hypocaust.llm import queries
from hypocaust.llm.multi_index import MultiIndex
from hypocaust.llm.neighbours import SearchConfig, nearest_neighbours
from tests.llm.corpus import sample_data_dir

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_knn(vectors: dict[int, list[float]], query_ids, k: int) -> list[tuple]:
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    rows = []
    for query_id in query_ids:
        scores = np.cumsum(matrix * vectors[query_id], axis=1)[:, -1]
        top_k = [i for i in np.lexsort((ids, -scores)) if ids[i] != query_id][:k]
        rows += [(query_id, rank, ids[i], scores[i]) for rank, i in enumerate(top_k, 1)]
    return rows


def test_traverse_yields_all_cells_ordered_by_summed_distance():
    points = np.random.default_rng(1).normal(size=(300, 7))
    index = MultiIndex.fit(points, 9)
    query = points[0]
    distances = -np.add.outer(index.first @ query[:4], index.second @ query[4:])
    assert list(index.traverse(query)) == np.argsort(distances.ravel()).tolist()


@pytest.mark.side_by_side
def test_recall_and_exact_scores_on_sample_data(spark):
    data_dir = sample_data_dir("sf0.1")
    vectors = dict(
        queries.read_table(spark, data_dir, "embeddings").drop("label").collect()
    )
    query_ids = [key for key in vectors if key % 20 == 0]
    ground_truth = {
        (q, key): (rank, score)
        for q, rank, key, score in brute_force_knn(vectors, query_ids, 10**6)
    }
    actual = queries.embedding_neighbours(spark, data_dir).collect()
    assert len(actual) == 20 * len(query_ids)
    assert all(row.score == ground_truth[row.query_id, row.vec_id][1] for row in actual)
    assert (
        np.mean([ground_truth[row.query_id, row.vec_id][0] <= 20 for row in actual])
        >= 0.95
    )


@pytest.mark.side_by_side
def test_shards_skewed_cell_with_ties_without_missing_neighbours(spark):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(600, 5)) * rng.uniform(0.1, 10, size=(600, 1))
    points[::3] = points[0] * 20
    vectors = dict(enumerate(points.tolist()))
    vectors_df = spark.createDataFrame(list(vectors.items()), VECTOR_SCHEMA)
    config = SearchConfig(target_recall=1, shard_rows=40, block_queries=25)
    result_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id < 60"), 7, config
    )
    assert sorted(result_df.collect()) == brute_force_knn(vectors, range(60), 7)


@pytest.mark.side_by_side
def test_handles_edge_case_rows_and_column_collisions(spark):
    valid_vectors = {1: [2.0], 2: [-1.0], 3: [2.0]}
    invalid_vectors = [
        None,
        [],
        [0.0],
        [None],
        [float("nan")],
        [float("-inf")],
        [1.0, 1.0],
    ]
    rows = [
        *valid_vectors.items(),
        (1, [2.0]),
        (None, [9.0]),
        *enumerate(invalid_vectors, 10),
    ]
    vectors_df = spark.createDataFrame(
        [(*row, 0, 0) for row in rows], f"{VECTOR_SCHEMA}, id int, rank int"
    )
    assert sorted(
        nearest_neighbours(vectors_df, vectors_df, 20).collect()
    ) == brute_force_knn(valid_vectors, valid_vectors, 20)


@pytest.mark.side_by_side
@pytest.mark.parametrize("rows", [[], [(1, [1.0, 2.0])]])
def test_returns_no_rows_without_candidates(spark, rows):
    vectors_df = spark.createDataFrame(rows, VECTOR_SCHEMA)
    assert nearest_neighbours(vectors_df, vectors_df, 3).collect() == []
