import math

import numpy as np
import pyarrow as pa
import pytest

from orderstar.llm import queries
from orderstar.llm.vector_search import (
    PivotSpace,
    build_index,
    search_shard,
    search_top_k,
)
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import read_table, with_conflicting_columns, write_corpus


def brute_force_knn(
    vectors: list[tuple], query_vectors: list[tuple], k: int
) -> list[tuple]:
    matches = []
    for query_id, query in query_vectors:
        scores = (
            (-sum(x * y for x, y in zip(query, vector)), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        )
        top_k = enumerate(sorted(scores)[:k], 1)
        matches += [(query_id, rank, vec_id, -score) for rank, (score, vec_id) in top_k]
    return sorted(matches)


def get_expected_neighbors(embeddings: list[dict]) -> list[tuple]:
    vectors = [
        (row["vec_id"], [math.floor(256 * x) for x in row["embedding"]])
        for row in embeddings
        if row["embedding"] is not None
        and all(x is not None and math.isfinite(x) for x in row["embedding"])
    ]
    return brute_force_knn(vectors, [row for row in vectors if row[0] % 50 == 0], 5)


def test_sample_dataset_matches_brute_force(spark, sample_dir):
    expected = get_expected_neighbors(read_table(sample_dir, "embeddings"))
    assert collect_sorted_rows(queries.nearest_vectors(spark, sample_dir)) == expected


EDGE_CASE_VECTORS = [
    *(
        (0, [1, -0.001]),
        (50, None),
        (100, [math.nan, 1]),
        (-50, [0, 0]),
        (150, []),
        (1, [0.5]),
    ),
    *((2, [None, 1]), (3, [math.inf, 0]), (4, [-3, 2, 7]), (4, [-3, 2, 7])),
]


@pytest.mark.parametrize(
    "vectors", [EDGE_CASE_VECTORS, EDGE_CASE_VECTORS[:4], EDGE_CASE_VECTORS[:1], []]
)
def test_handles_edge_case_vectors_and_small_or_empty_input(spark, tmp_path, vectors):
    corpus_dir = write_corpus(tmp_path, vectors=vectors)
    expected = get_expected_neighbors(read_table(corpus_dir, "embeddings"))
    assert collect_sorted_rows(queries.nearest_vectors(spark, corpus_dir)) == expected


@pytest.mark.parametrize("scale", [1, 300_001])
def test_sharded_search_handles_clusters_duplicates_and_varying_norms(
    spark, as_if_large, scale
):
    rng = np.random.default_rng(5)
    points = rng.integers(-900, 900, (12, 4))[rng.integers(12, size=1500)]
    points = (points + rng.integers(-9, 9, points.shape)) * scale
    points[::3] = points[0]
    arrow_table = pa.table({"vec_id": range(1500), "vector": [*points]})
    vectors_df = with_conflicting_columns(spark.createDataFrame(arrow_table))
    index = build_index(vectors_df, pivots=6, sample_size=200, shard_size=100)
    vectors = list(enumerate(points.tolist()))
    neighbors_df = search_top_k(index, vectors_df.filter("vec_id % 20 = 0"), k=7)
    assert collect_sorted_rows(neighbors_df) == brute_force_knn(
        vectors, vectors[::20], 7
    )


def test_search_prunes_annuli_outside_search_radius():
    angles = np.linspace(0, np.pi, 20_000)
    points = np.round(
        10**6 * np.column_stack([np.cos(angles), np.sin(angles)])
    ).astype(int)
    space = PivotSpace(np.array([[1e6, 0, 0]]), float((points**2).sum(axis=1).max()))
    radii = space.radii(space.lifted(points))[:, 0]
    shard = pa.record_batch(
        {"vec_id": range(20_000), "vector": [*points], "radius": radii}
    )
    query = points[[12_345]]
    query_batch = pa.record_batch(
        {
            "vec_id": [-1],
            "vector": [*query],
            "radius": space.radii(query)[0],
            "floor": [-(2**62)],
        }
    )
    top_k, scored_count = search_shard(space, shard.sort_by("radius"), query_batch, 3)
    expected = brute_force_knn(
        list(enumerate(points.tolist())), [(-1, query[0].tolist())], 3
    )
    assert top_k[:, 1:].tolist() == [list(row[2:]) for row in expected]
    assert scored_count <= 512
