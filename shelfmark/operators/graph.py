"""Graph traversal to arbitrary depth in O(log depth) iterations."""

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from shelfmark.operators.joins import lookup_join
from shelfmark.sources.scratch import materialise, stage_table

# Pickle this module's functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Target number of edges held in memory by each task.
EDGES_PER_TASK = 1_000_000


class UnionFind:
    """Vectorised union-find over the integers in `range(size)`. Each set's root is its smallest element."""

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets containing `left[i]` and `right[i]`, for every i."""
        while (disjoint := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[disjoint]]
            right = self.roots[right[disjoint]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents


def _normalise_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(col("a") != col("b"))
    return non_loop_edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _compute_local_labels(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Label each node with the node that has the lowest hash (`draw`) in its partition-local component."""
    if not (batch_list := list(batches)):
        return
    edges = pa.Table.from_batches(batch_list)
    endpoints = pa.concat_arrays(
        edges["a"].chunks + edges["b"].chunks
    ).dictionary_encode()
    hashes = np.empty(len(endpoints.dictionary), np.int64)
    hashes[endpoints.indices] = np.concatenate((edges["draw_a"], edges["draw_b"]))
    hash_order = np.argsort(hashes)
    union_find = UnionFind(len(hashes))
    union_find.link(*np.split(np.argsort(hash_order)[endpoints.indices], 2))
    nodes = endpoints.dictionary
    labels = hash_order[union_find.roots]
    yield pa.record_batch(
        {
            "node": nodes.take(hash_order),
            "component": nodes.take(labels),
            "draw": hashes[labels],
        }
    )


def _choose_labels(edges: DataFrame, seed: int) -> DataFrame:
    """For each node, choose the partition-local label with the lowest seeded hash."""
    hashed_edges = edges.withColumns(
        {f"draw_{endpoint}": xxhash64(lit(seed), endpoint) for endpoint in "ab"}
    )
    node_type = edges.schema["a"].dataType.simpleString()
    local_labels = hashed_edges.mapInArrow(
        _compute_local_labels, f"node {node_type}, component {node_type}, draw bigint"
    )
    return local_labels.groupBy("node").agg(
        min_by("component", "draw").alias("component")
    )


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    joined = lookup_join(df, labels.toDF(column, "_label"), [column], "left")
    return joined.withColumn(column, coalesce("_label", column)).select(*df.columns)


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return a materialised table of `node` and `component` for the edges (`a`, `b`), ignoring self-loops.

    Each component is labelled with one of its nodes. Every iteration finds local components in partitions
    of about `edges_per_task` edges, then gives each node the local label that ranks first in a random order. This
    contracts both stars and long chains by a constant factor (Bögeholz, Brand and Todor, "In-database
    connected component analysis", 2020). Iteration ends once the remaining edges fit in a single task.
    """
    label_history: list[DataFrame] = []
    while True:
        edges = stage_table(_normalise_edges(edges), "edges")
        num_partitions = max(1, math.ceil(edges.count() / edges_per_task))
        label_history.append(
            stage_table(
                _choose_labels(
                    edges.repartition(num_partitions), seed=len(label_history)
                ),
                "merges",
            )
        )
        if num_partitions == 1:
            break
        edges = _relabel(
            _relabel(edges, "a", label_history[-1]), "b", label_history[-1]
        )
    components = label_history.pop()
    for labels in reversed(label_history):
        components = stage_table(
            _relabel(labels, "component", components), "components"
        )
    return components


def trace_to_roots(edges: DataFrame) -> DataFrame:
    """Given one `parent` per `node`, find each node's `root` and the number of `steps` to it.

    Both are null if the node is in, or leads to, a cycle. Pointer jumping doubles the distance covered in each
    iteration. Once an iteration resolves no new nodes, no deeper chain exists and the rest lead to cycles.
    """
    state = materialise(
        edges.withColumns(
            {
                "root": col("parent"),
                "steps": lit(1).cast("bigint"),
                "arrived": lit(False),
            }
        )
    )
    unresolved_count = state.count()
    previous_count = None
    while unresolved_count and unresolved_count != previous_count:
        next_hops = state.select(
            col("node").alias("root"), struct("root", "steps", "arrived").alias("next")
        )
        advanced = lookup_join(
            state.filter(~col("arrived")), next_hops, ["root"], "left"
        ).select(
            "node",
            "parent",
            coalesce("next.root", "root").alias("root"),
            (col("steps") + zeroifnull("next.steps")).alias("steps"),
            coalesce("next.arrived", lit(True)).alias("arrived"),
        )
        state = stage_table(state.filter("arrived").unionByName(advanced), "chains")
        unresolved_count, previous_count = (
            state.filter(~col("arrived")).count(),
            unresolved_count,
        )
    result_cols = (
        when(col("arrived"), col(name)).alias(name) for name in ("root", "steps")
    )
    return state.select("node", "parent", *result_cols)
