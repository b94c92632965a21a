import hashlib
import math
import random
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.samples import to_multiset, run_sql, write_table
from tiltyard.llm import queries, sql
from tiltyard.llm.centroids import (
    QUANTIZATION_SCALE,
    MAX_SHORT_VECTOR_NORM,
    Bisectors,
    cluster_vectors,
)


def make_vectors_df(spark, rows, num_partitions=3):
    df = spark.createDataFrame(
        rows, "vec_id long, embedding array<double>"
    ).repartition(num_partitions)
    return df.withColumns(
        {name: F.lit("extra") for name in ("point", "cluster", "distance", "cell")}
    )


def reference_nearest(point, centroids):
    distances = [
        sum((x - c) ** 2 for x, c in zip(point, centroid)) for centroid in centroids
    ]
    return distances.index(min(distances)), min(distances)


def reference_clustering(rows, dimensions, k, rounds):
    points = [
        (vec_id, [math.floor(QUANTIZATION_SCALE * Fraction(x)) for x in vector])
        for vec_id, vector in rows
        if len(vector or []) == dimensions
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    seed_candidates = sorted(
        points,
        key=lambda row: (
            row[0] is None,
            hashlib.sha256(f"0:{row[0]}".encode()).hexdigest(),
        ),
    )
    centroids = [point for _, point in seed_candidates[:k]]
    for _ in range(rounds):
        clusters = [[] for _ in centroids]
        for _, point in points:
            clusters[reference_nearest(point, centroids)[0]].append(point)
        centroids = [
            [sum(xs) // len(xs) for xs in zip(*members)] or previous
            for members, previous in zip(clusters, centroids)
        ]
    return [
        (vec_id, *reference_nearest(point, centroids)) for vec_id, point in points
    ], centroids


def assert_matches_reference(spark, rows, dimensions, k, rounds):
    clustering = cluster_vectors(make_vectors_df(spark, rows), dimensions, k, rounds)
    assignments, centroids = reference_clustering(rows, dimensions, k, rounds)
    distances = [
        [row[2] for row in assignments if row[1] == cluster]
        for cluster in range(len(centroids))
    ]
    expected = [
        (vec_id, cluster, distance if distance < 2**63 else None)
        for vec_id, cluster, distance in assignments
    ]
    assert to_multiset(clustering.assignments.collect()) == to_multiset(expected)
    assert clustering.centroids == centroids
    assert (clustering.sizes, clustering.inertias) == (
        list(map(len, distances)),
        list(map(sum, distances)),
    )
    return clustering


POINTS = st.lists(
    st.lists(st.integers(-2, 2), min_size=3, max_size=3), min_size=1, max_size=9
)


@given(
    POINTS,
    POINTS,
    st.sampled_from([1, MAX_SHORT_VECTOR_NORM // 4, MAX_SHORT_VECTOR_NORM * 99]),
)
def test_finds_nearest_centroid_and_breaks_ties_by_lowest_index(
    points, centroids, scale
):
    points, centroids = scale * np.array(points), scale * np.array(centroids)
    actual = zip(
        *Bisectors(centroids).nearest(
            points if scale < MAX_SHORT_VECTOR_NORM else points.astype(object)
        )
    )
    assert list(actual) == [
        reference_nearest(point, centroids.tolist()) for point in points.tolist()
    ]


def test_drops_invalid_vectors_and_counts_duplicates(spark):
    rng = random.Random(3)
    rows = [(vec_id, [rng.gauss(0, 1) for _ in range(3)]) for vec_id in range(-20, 100)]
    invalid_vectors = [
        None,
        [],
        [1.0] * 2,
        [1.0] * 50_000,
        [1.0, None, 1.0],
        [math.nan, 0.0, 0.0],
        [0.0, -math.inf, 0.0],
    ]
    skewed_rows = [(1_000 + i, [-0.0001, 0.0, 2.5]) for i in range(60)]
    assert_matches_reference(
        spark,
        [
            *rows,
            *rows[:5],
            *enumerate(invalid_vectors, 200),
            *skewed_rows,
            (None, [9.0, 9.0, 9.0]),
        ],
        3,
        5,
        3,
    )


def test_duplicate_centroids_stay_empty_and_unchanged(spark):
    clustering = assert_matches_reference(
        spark, [(vec_id, [0.5, -0.5]) for vec_id in range(6)], 2, 3, 10
    )
    assert clustering.sizes == [6, 0, 0]


def test_sums_beyond_64_bits_stay_exact(spark):
    max_norm = MAX_SHORT_VECTOR_NORM / QUANTIZATION_SCALE
    clustering = assert_matches_reference(
        spark,
        [(vec_id, [max_norm if vec_id % 3 else -max_norm]) for vec_id in range(40)],
        1,
        1,
        2,
    )
    assert sum(clustering.inertias) > 2**63


def test_vectors_of_any_finite_magnitude_are_clustered_exactly(spark):
    rng = random.Random(4)
    centers = [0.0, 0.0, 2e6, -3e38, 1.7e308]
    rows = [
        (vec_id, [centers[vec_id % 5] + rng.random(), rng.random()])
        for vec_id in range(50)
    ]
    clustering = assert_matches_reference(spark, rows, 2, 6, 4)
    assert sum(clustering.sizes) == 50


@pytest.mark.parametrize("count", [0, 30])
def test_query_returns_null_inertia_on_int64_overflow(spark, tmp_path, count):
    rows = [(vec_id, [1e30 * vec_id] * 64) for vec_id in range(count)]
    write_table(make_vectors_df(spark, rows), tmp_path, "embeddings")
    actual = queries.embedding_clusters(spark, str(tmp_path)).collect()
    assert len(actual) == count and all(
        row.inertia is None and len(row.centroid_sha256) == 64 for row in actual
    )


@pytest.mark.parametrize("rows", [[], [(1, None)], [(None, [1.0]), (7, [-3.0])]])
def test_fewer_vectors_than_clusters(spark, rows):
    assert_matches_reference(spark, rows, 1, 8, 10)


def test_query_matches_reference_sql(spark, small_tables):
    result_df = queries.embedding_clusters(spark, small_tables)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
        "bigint",
        "string",
    ]
    assert to_multiset(result_df.collect()) == to_multiset(
        run_sql(small_tables, "embeddings", sql.EMBEDDING_CLUSTERS)
    )
