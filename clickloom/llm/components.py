"""Connected components of a near-duplicate graph."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lit,
    min_by,
    xxhash64,
)

from clickloom.operators.joins import lookup, memoize_hot_keys
from clickloom.sources.workspace import drop_materialized, materialize

EDGE_FIELDS = "node bigint, other bigint"


def spanning_edges(sources: np.ndarray, targets: np.ndarray) -> pa.RecordBatch:
    """Reduce edges to at most one per node, preserving connectivity. Runs union-find locally within a task."""
    node_ids, endpoints = np.unique(
        np.concatenate([sources, targets]), return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(node_ids))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    non_roots = np.flatnonzero(roots != np.arange(len(node_ids)))
    return pa.record_batch(
        {"node": node_ids[non_roots], "other": node_ids[roots[non_roots]]}
    )


def sparsify_edges(edges: DataFrame) -> DataFrame:
    """Reduce edges to about one per node, preserving connectivity. Only ``other`` may contain hot keys."""

    def sparsify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            spanning_edges(batch["node"].to_numpy(), batch["other"].to_numpy())
            for batch in batches
        )

    # Sort on both columns so that a retried task gets the same batches and emits the same edges.
    sorted_edges = (
        edges.select("node", "other")
        .repartition("node")
        .sortWithinPartitions("node", "other")
    )
    return sorted_edges.mapInArrow(sparsify_batches, EDGE_FIELDS)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return a materialized table mapping each non-isolated ``node`` to a ``label``, its component's representative."""
    directed = _materialize_edges(edges.select("node", "other"))
    symmetric = _materialize_edges(directed.unionByName(directed.toDF("other", "node")))
    drop_materialized(directed)
    return _label_components(symmetric)


def with_component_min(
    members: DataFrame, edges: DataFrame, value: Column
) -> DataFrame:
    """Add ``smallest``, the minimum ``value`` among the members in the connected component of each row's ``node``."""
    components = connected_components(edges)
    labelled = lookup(members, components, ["node"], "left").withColumn(
        "label", coalesce("label", "node")
    )
    labelled = materialize(labelled, "components")
    drop_materialized(components)
    component_mins = (
        labelled.groupBy("label")
        .agg(F.min(value).alias("smallest"), count("*").alias("size"))
        .filter("size > 1")
    )
    joined = lookup(labelled, component_mins.drop("size"), ["label"], "left")
    return joined.withColumn("smallest", coalesce("smallest", value)).drop("label")


def _materialize_edges(edges: DataFrame) -> DataFrame:
    return materialize(edges.filter("node != other").distinct(), "edges")


def _label_components(edges: DataFrame, level: int = 0) -> DataFrame:
    """Assign each ``node`` its component's ``label``. ``edges`` must be symmetric, and its table is dropped after use.

    Each level ranks the nodes randomly and contracts those that share the same lowest-ranked node within two hops.
    This shrinks any graph by a constant factor, so a long chain takes O(log n) levels and a star takes one.
    """
    hot_keys = memoize_hot_keys(edges, ["node"])

    def select_min_hash_label(candidates: DataFrame) -> DataFrame:
        return candidates.groupBy("node").agg(
            min_by("label", xxhash64("label", lit(level))).alias("label")
        )

    def propagate_labels(edges_df: DataFrame, node_labels: DataFrame) -> DataFrame:
        """Return each edge's target as ``node``, with the label of its source."""
        return lookup(edges_df, node_labels, ["node"], probe=hot_keys).select(
            col("other").alias("node"), "label"
        )

    one_hop_labels = select_min_hash_label(
        edges.select("node", explode(array("node", "other")).alias("label"))
    )
    two_hop_labels = materialize(
        select_min_hash_label(propagate_labels(edges, one_hop_labels)), "merged-nodes"
    )
    half_relabelled = propagate_labels(edges, two_hop_labels).toDF("node", "other")
    contracted_edges = _materialize_edges(
        propagate_labels(half_relabelled, two_hop_labels).toDF("node", "other")
    )
    drop_materialized(edges)
    if contracted_edges.isEmpty():
        drop_materialized(contracted_edges)
        return two_hop_labels
    contracted_labels = _label_components(contracted_edges, level + 1)
    joined = lookup(
        two_hop_labels, contracted_labels.toDF("label", "final"), ["label"], "left"
    )
    labels = materialize(
        joined.select("node", coalesce("final", "label").alias("label")), "labels"
    )
    drop_materialized(two_hop_labels, contracted_labels)
    return labels
