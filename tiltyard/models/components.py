"""Connected components of a graph of any size and shape.

In each iteration, every task computes the local components of its partition and labels each with its minimum node.
A node that appears in several local components links their labels, and those links form the much smaller graph for
the next iteration. Long chains shrink by a constant factor per iteration, and a high-degree node costs one row per task.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiltyard.operators.skew import join_skewed_lookup
from tiltyard.sinks.scratch import (
    release_materialized,
    materialize,
    materialize_and_measure,
)

MAX_EDGES_IN_MEMORY = 1 << 20


def connected_components(
    edges: DataFrame, max_edges_in_memory: int = MAX_EDGES_IN_MEMORY
) -> DataFrame:
    """Return ``node``, ``component`` and ``size`` for edges with string or numeric columns ``a`` and ``b``.

    Each component is labeled with its minimum node. An isolated node needs a self-loop to be included.
    A task buffers at most ``max_edges_in_memory`` edges plus one Arrow batch.
    """
    iterations = []
    remaining_edges = edges.select("a", "b")
    while True:
        merged = _merge_locally(
            _partition_by_endpoint(remaining_edges.distinct(), seed=len(iterations)),
            max_edges_in_memory,
        )
        local_labels, metrics = materialize_and_measure(
            merged, ties=F.count_if(F.expr("piece != component"))
        )
        iterations.append(local_labels)
        if not metrics["ties"]:
            break
        remaining_edges = local_labels.filter("piece != component").selectExpr(
            "piece AS a", "component AS b"
        )

    materialized = iterations.pop()
    labels = materialized.filter("is_first").select("node", "component")
    for previous in reversed(iterations):
        relabeled = previous.filter("is_first").join(
            labels.toDF("component", "merged"), "component", "left"
        )
        labels = materialize(
            relabeled.select(
                "node", F.coalesce("merged", "component").alias("component")
            )
        )
        release_materialized(materialized, previous)
        materialized = labels
    sizes = labels.groupBy("component").agg(F.count("*").alias("size"))
    return join_skewed_lookup(labels, sizes, "component").select(
        "node", "component", "size"
    )


def union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return each node's root (the minimum node of its component) after adding the edges between ``a`` and ``b``."""
    while not np.array_equal(left := roots[a], right := roots[b]):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
    return roots


def _partition_by_endpoint(edges: DataFrame, seed: int) -> DataFrame:
    """Partition edges by one endpoint, chosen by a per-iteration hash; Spark splits any skewed partitions."""
    partition_key = F.least(F.xxhash64("a", F.lit(seed)), F.xxhash64("b", F.lit(seed)))
    return (
        edges.withColumn("home", partition_key).hint("rebalance", "home").drop("home")
    )


def _merge_locally(edges: DataFrame, max_edges_in_memory: int) -> DataFrame:
    node_type = edges.schema["a"].dataType.simpleString()
    local_labels = edges.mapInArrow(
        partial(_label_local_components, max_edges_in_memory),
        f"a {node_type}, b {node_type}",
    ).toDF("node", "piece")
    node_window = Window.partitionBy("node").orderBy("piece")
    return local_labels.withColumns(
        {
            "component": F.first("piece").over(node_window),
            "is_first": F.row_number().over(node_window) == 1,
        }
    )


def _label_local_components(
    limit: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compact buffered edges to one per node at the limit, and flush the buffer if it is still over half full."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= limit:
            buffer = [_to_star_edges(buffer)]
            if 2 * len(buffer[0]) > limit:
                yield buffer.pop()
    if buffer:
        yield _to_star_edges(buffer)


def _to_star_edges(edges: list[pa.RecordBatch]) -> pa.RecordBatch:
    endpoints = pa.chunked_array(
        [batch[column] for column in ("a", "b") for batch in edges]
    )
    nodes = endpoints.unique().sort()
    roots = union_components(
        np.arange(len(nodes)), *np.split(pc.index_in(endpoints, nodes).to_numpy(), 2)
    )
    return pa.record_batch({"a": nodes, "b": nodes.take(roots)})
