"""Exact k-means on integer vectors, using pairwise bisector tests to find the nearest centroid.

A vector ``x`` is closer to centroid ``c`` than to ``h`` if and only if ``2 (c - h) . x > |c|^2 - |h|^2``. The normal and
threshold are precomputed for each pair of centroids. Starting from centroid 0, each candidate is compared with the best
so far using one such test. All arithmetic is on integers, so results do not depend on row or summation order.

Vectors are materialized once and never shuffled. In each iteration, a task emits one partial sum per cluster and
component. Most vectors use int64; those whose norm could overflow it fall back to arbitrary-precision Python integers.
"""

import json
import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tiltyard.llm.arrays import to_binary_array, flat_bytes
from tiltyard.sinks.scratch import materialize

QUANTIZATION_SCALE = 1024
# For quantized vectors up to this norm, every bisector test and squared distance fits in 64 bits.
MAX_SHORT_VECTOR_NORM = 1 << 30
_COMPONENT_DTYPE = np.dtype("<i4")
_DIGIT_BITS = 32
# Short (small-norm) vectors are stored as packed int32 in ``point``, and all others as JSON in ``long_point``.
_POINTS_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "point": pa.binary(), "long_point": pa.string()}
)


@dataclass(frozen=True)
class ClusteringResult:
    """Assignments (``vec_id``, ``cluster``, squared ``distance``), plus centroids, sizes and inertias by cluster index.

    Inertia is the sum of squared distances. All values are exact, but a ``distance`` that overflows int64 is null.
    """

    assignments: DataFrame
    centroids: list[list[int]]
    sizes: list[int]
    inertias: list[int]


class Bisectors:
    """Bisecting hyperplanes for all pairs of integer centroids, indexed by candidate and current best centroid."""

    def __init__(self, centroids: np.ndarray):
        exact = centroids.astype(object)
        self.centroids = (
            exact.astype(np.int64)
            if (_rowwise_dot(exact, exact) <= MAX_SHORT_VECTOR_NORM**2).all()
            else exact
        )
        squared_norms = _rowwise_dot(self.centroids, self.centroids)
        self.normals = 2 * (self.centroids[:, None] - self.centroids)
        self.thresholds = squared_norms[:, None] - squared_norms

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's nearest centroid index and squared distance. Ties go to the lower index."""
        best = np.zeros(len(points), np.int32)
        for candidate in range(1, len(self.centroids)):
            is_closer = (
                _rowwise_dot(points, self.normals[candidate, best])
                > self.thresholds[candidate, best]
            )
            best[is_closer] = candidate
        residuals = points - self.centroids[best]
        return best, _rowwise_dot(residuals, residuals)


def cluster_vectors(
    vectors: DataFrame,
    dimensions: int,
    k: int,
    rounds: int,
    seed: int = 0,
    scale: int = QUANTIZATION_SCALE,
) -> ClusteringResult:
    """Run k-means on rows of ``vec_id`` and ``embedding``, quantizing each component ``x`` to ``floor(scale * x)``.

    The initial centroids are the ``k`` vectors with the smallest SHA-256 of ``<seed>:<vec_id>``. Each round assigns all
    vectors and updates every centroid to the floor of its cluster's mean; an empty cluster keeps its centroid. A final
    pass then assigns the vectors again. Ties go to the lower cluster index. Only ``k`` vectors and the per-cluster sums
    are collected to the driver.

    An embedding is dropped if it is null, does not have exactly ``dimensions`` components, or has a null or non-finite
    component. Duplicate rows each count. During initialization, null ids sort last and duplicate ids are ordered by
    their stored bytes. With fewer than ``k`` vectors there is one cluster per vector, and empty input returns no rows.
    Other columns are ignored.
    """
    if min(dimensions, k) < 1 or rounds < 0:
        raise ValueError(
            "dimensions and k must be positive, and rounds must not be negative"
        )
    embedding = F.col("embedding").cast("array<double>").alias("embedding")
    valid_df = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), embedding)
    valid_df = valid_df.where(F.size("embedding") == dimensions)
    points = materialize(
        valid_df.mapInArrow(
            partial(_quantize_vectors, dimensions, scale),
            from_arrow_schema(_POINTS_SCHEMA),
        )
    )

    sample_key = F.sha2(
        F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256
    )
    sampled_rows = (
        points.orderBy(sample_key.asc_nulls_last(), "point", "long_point")
        .limit(k)
        .collect()
    )
    initial_centroids = [
        json.loads(long) if long else np.frombuffer(short, _COMPONENT_DTYPE).tolist()
        for _, short, long in sampled_rows
    ]
    centroids = np.array(initial_centroids, object).reshape(-1, dimensions)
    sums, sizes, inertias = _cluster_totals(points, centroids)
    for _ in range(rounds):
        new_centroids = centroids.copy()
        new_centroids[sizes > 0] = sums[sizes > 0] // sizes[sizes > 0, None]
        if np.array_equal(new_centroids, centroids):
            break
        centroids = new_centroids
        sums, sizes, inertias = _cluster_totals(points, centroids)

    assignments = points.mapInArrow(
        partial(_assign_clusters, centroids), "vec_id long, cluster int, distance long"
    )
    return ClusteringResult(
        assignments, centroids.tolist(), sizes.tolist(), inertias.tolist()
    )


def _cluster_totals(
    points: DataFrame, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each cluster's vector sum, size and inertia. Spark sums them as base-2^32 digits to avoid overflow."""
    digits = points.drop("vec_id").mapInArrow(
        partial(_partial_cluster_sums, centroids), "cell long, shift long, digit long"
    )
    totals = np.zeros((len(centroids), centroids.shape[1] + 2), object)
    for cell, shift, digit in digits.groupBy("cell", "shift").sum("digit").collect():
        totals.flat[cell] += digit << shift
    return totals[:, :-2], totals[:, -2], totals[:, -1]


def _partial_cluster_sums(
    centroids: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one partition's partial totals, split into signed base-2^32 digits."""
    bisectors = Bisectors(centroids)
    totals = np.zeros((len(centroids), centroids.shape[1] + 2), object)
    for _, points in _iter_matrices(batches, centroids.shape[1]):
        clusters, distances = bisectors.nearest(points)
        for cluster in np.unique(clusters):
            members = np.flatnonzero(clusters == cluster)
            batch_totals = [
                *points[members].sum(axis=0).tolist(),
                len(members),
                sum(distances[members].tolist()),
            ]
            totals[cluster] += np.array(batch_totals, object)
    digits = [
        (
            cell,
            shift,
            (abs(total) >> shift) % (1 << _DIGIT_BITS) * (1 if total > 0 else -1),
        )
        for cell, total in enumerate(totals.flat)
        for shift in range(0, total.bit_length(), _DIGIT_BITS)
    ]
    yield pa.record_batch(
        list(np.array(digits, np.int64).reshape(-1, 3).T), ["cell", "shift", "digit"]
    )


def _assign_clusters(
    centroids: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    bisectors = Bisectors(centroids)
    for rows, points in _iter_matrices(batches, centroids.shape[1]):
        clusters, distances = bisectors.nearest(points)
        fits_int64 = distances <= np.iinfo(np.int64).max
        nullable_distances = pa.array(
            np.where(fits_int64, distances, 0).astype(np.int64), mask=~fits_int64
        )
        yield pa.record_batch(
            {
                "vec_id": rows["vec_id"],
                "cluster": clusters,
                "distance": nullable_distances,
            }
        )


def _quantize_vectors(
    dimensions: int, scale: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = (
            batch["embedding"]
            .flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(-1, dimensions)
        )
        scaled = np.floor(
            scale * values.clip(-2 * MAX_SHORT_VECTOR_NORM, 2 * MAX_SHORT_VECTOR_NORM)
        )
        is_short = _rowwise_dot(scaled, scaled) <= MAX_SHORT_VECTOR_NORM**2
        ids = batch["vec_id"].filter(is_short)
        offsets = np.arange(len(ids) + 1) * dimensions * _COMPONENT_DTYPE.itemsize
        points = to_binary_array(
            scaled[is_short].astype(_COMPONENT_DTYPE).ravel(), offsets
        )
        yield pa.record_batch(
            [ids, points, pa.nulls(len(ids), pa.string())], _POINTS_SCHEMA
        )

        is_long = np.isfinite(values).all(axis=1) & ~is_short
        json_points = [
            json.dumps([math.floor(scale * Fraction(x)) for x in row])
            for row in values[is_long].tolist()
        ]
        yield pa.record_batch(
            [
                batch["vec_id"].filter(is_long),
                pa.nulls(len(json_points), pa.binary()),
                json_points,
            ],
            _POINTS_SCHEMA,
        )


def _iter_matrices(
    batches: Iterator[pa.RecordBatch], dimensions: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield ``(rows, vector matrix)`` for each batch's short vectors, then for its long vectors if there are any."""
    for batch in batches:
        short_rows = batch.filter(batch["point"].is_valid())
        long_rows = batch.filter(batch["point"].is_null())
        yield short_rows, flat_bytes(short_rows["point"])[0].view(
            _COMPONENT_DTYPE
        ).reshape(-1, dimensions).astype(np.int64)
        if len(long_rows):
            yield long_rows, np.array(
                list(map(json.loads, long_rows["long_point"].to_pylist())), object
            )


def _rowwise_dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", left, right)
