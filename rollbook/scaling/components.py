"""Connected components by iterative graph contraction.

Each iteration assigns every vertex a pseudo-random priority and merges it into the minimum-priority
vertex reachable within one task's edges. The resulting self-loops are dropped, so the graph never
grows, and it shrinks by a constant factor in expectation however the edges are partitioned.
Even a long chain therefore takes a logarithmic number of iterations (Boegeholz, Brand and Todor,
"In-database connected component analysis", ICDE 2020). No step collects a vertex's adjacency list.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from contextlib import ExitStack
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.scaling.joins import splittable_join
from rollbook.storage import materialize, temporary_copy

MAX_EDGES_IN_MEMORY = 500_000

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def connected_components(
    edges: DataFrame, edges_in_memory: int = MAX_EDGES_IN_MEMORY
) -> DataFrame:
    """Return a ``(vertex, component)`` row for each vertex in a ``(source, target)`` edge list.

    Two vertices share a label if and only if a path connects them. Vertices may be string, binary or
    numeric, but not null. Each task buffers at most about ``edges_in_memory`` edges. Once the remaining
    graph fits within that limit, a final iteration labels it in a single task.
    """
    spark = edges.sparkSession
    mappings = []
    with ExitStack() as stack:
        edges = stack.enter_context(
            temporary_copy(spark, edges.select("source", "target"))
        )
        while edges.count() > edges_in_memory:
            roots = _local_roots(edges, len(mappings), edges_in_memory)
            mappings.append(
                materialize(
                    roots.groupBy("vertex").agg(
                        F.min_by("root", "priority").alias("component")
                    )
                )
            )
            with stack.pop_all():
                edges = stack.enter_context(
                    temporary_copy(spark, _contract_edges(edges, mappings[-1]))
                )
        roots = _local_roots(edges.coalesce(1), len(mappings), edges_in_memory)
        labels = materialize(roots.selectExpr("vertex", "root AS component"))

    for mapping in reversed(mappings):
        final_labels = labels.toDF("component", "final")
        resolved = splittable_join(mapping, final_labels, ["component"], "left")
        labels = materialize(
            resolved.select(
                "vertex", F.coalesce("final", "component").alias("component")
            )
        )
    return labels


def _local_roots(edges: DataFrame, seed: int, edges_in_memory: int) -> DataFrame:
    vertex_type = edges.schema["source"].dataType.simpleString()
    priorities = [
        F.xxhash64(F.lit(seed), endpoint).alias(f"{endpoint}_priority")
        for endpoint in ("source", "target")
    ]
    return edges.select("source", "target", *priorities).mapInArrow(
        partial(_find_local_roots, edges_in_memory=edges_in_memory),
        f"vertex {vertex_type}, root {vertex_type}, priority bigint",
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    edges = splittable_join(edges, mapping.toDF("source", "a"), ["source"])
    edges = splittable_join(edges, mapping.toDF("target", "b"), ["target"])
    return (
        edges.where("a <> b")
        .selectExpr("least(a, b) AS source", "greatest(a, b) AS target")
        .distinct()
    )


def _find_local_roots(
    batches: Iterable[pa.RecordBatch], edges_in_memory: int
) -> Iterator[pa.RecordBatch]:
    buffer, edge_count = [], 0
    for batch in batches:
        buffer.append(batch)
        edge_count += batch.num_rows
        if edge_count >= edges_in_memory:
            yield _compute_roots(pa.concat_batches(buffer))
            buffer, edge_count = [], 0
    if edge_count:
        yield _compute_roots(pa.concat_batches(buffer))


def _compute_roots(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Map each vertex to the minimum-priority vertex it is connected to within this batch."""
    endpoints = pa.concat_arrays([edges["source"], edges["target"]]).dictionary_encode()
    codes = endpoints.indices.to_numpy()
    priority = np.empty(len(endpoints.dictionary), np.int64)
    priority[codes] = np.concatenate(
        [edges["source_priority"], edges["target_priority"]]
    )
    priority_order = np.argsort(priority)
    sources, targets = np.split(np.argsort(priority_order)[codes], 2)

    root = np.arange(len(priority))
    while (root[sources] != root[targets]).any():
        source_roots = root[sources]
        target_roots = root[targets]
        np.minimum.at(
            root,
            np.maximum(source_roots, target_roots),
            np.minimum(source_roots, target_roots),
        )
        while (root != root[root]).any():
            root = root[root]

    vertices = endpoints.dictionary.take(priority_order)
    return pa.record_batch(
        {
            "vertex": vertices,
            "root": vertices.take(root),
            "priority": priority[priority_order][root],
        }
    )
