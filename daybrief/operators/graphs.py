"""Connected components and tree roots for graphs of arbitrary depth.

Both algorithms contract the graph locally in bounded chunks, then merge the chunks through
shuffles. This takes a logarithmic number of iterations at worst, and each one is materialized.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    get,
    greatest,
    least,
    size,
    sort_array,
    struct,
)

from daybrief.storage.scratch import materialize

# Arrow batches per chunk: a million rows at Spark's default batch size.
BATCHES_PER_CHUNK = 100


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (vertex, component) for undirected edges (a, b). A component's ID is its minimum vertex.

    Vertex IDs should be hashes: with random ordering, each iteration eliminates a constant fraction of them.
    """
    vertex_type = edges.schema["a"].dataType.simpleString()
    levels = []
    while True:
        # Sort so that a retried task produces the same chunks as an attempt whose output was already consumed.
        local_roots = (
            edges.select(greatest("a", "b").alias("high"), least("a", "b").alias("low"))
            .hint("rebalance", "high")
            .sortWithinPartitions("high", "low")
            .mapInArrow(_contract_chunks, f"vertex {vertex_type}, root {vertex_type}")
        )
        # A vertex has one root per chunk it appears in. Differing roots form the next iteration's edges.
        roots = materialize(
            local_roots.groupBy("vertex").agg(
                sort_array(collect_set("root")).alias("roots")
            )
        )
        levels.append(roots.select("vertex", get("roots", 0).alias("component")))
        edges = roots.filter(size("roots") > 1).select(
            get("roots", 0).alias("a"), explode("roots").alias("b")
        )
        if edges.isEmpty():
            return reduce(_propagate_components, reversed(levels))
        edges = edges.distinct()


def _propagate_components(coarse: DataFrame, fine: DataFrame) -> DataFrame:
    """Propagate component IDs from a contracted graph back to the vertices of the previous level."""
    joined = fine.join(coarse.toDF("component", "merged_into"), "component", "left")
    return materialize(
        joined.select("vertex", coalesce("merged_into", "component").alias("component"))
    )


def _contract_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in _iter_chunks(batches):
        vertices = pc.unique(
            pa.chunked_array(chunk["high"].chunks + chunk["low"].chunks)
        ).sort()
        high, low = (
            pc.index_in(chunk[endpoint], vertices).to_numpy()
            for endpoint in ("high", "low")
        )
        root = np.arange(len(vertices))
        while (root[high] != root[low]).any():
            np.minimum.at(
                root,
                np.maximum(root[high], root[low]),
                np.minimum(root[high], root[low]),
            )
            root, _ = _resolve_pointers(root)
        yield pa.record_batch([vertices, vertices.take(root)], names=["vertex", "root"])


def find_tree_roots(nodes: DataFrame) -> DataFrame:
    """Add `root` and `depth` to rows of (forest, node, parent), all of type bigint.

    A root has a null parent. Every other parent is a smaller node in the same forest, so sorting puts
    most of a path in one chunk, and only cross-chunk links need to be resolved with joins.
    """
    schema = "forest bigint, node bigint, parent bigint, root bigint, depth bigint, is_final boolean"
    sorted_nodes = nodes.repartitionByRange("forest", "node").sortWithinPartitions(
        "forest", "node"
    )
    pointers = materialize(sorted_nodes.mapInArrow(_resolve_chunk_roots, schema))
    while not pointers.filter("not is_final").isEmpty():
        next_hops = pointers.select(
            col("node").alias("root"), struct("root", "depth", "is_final").alias("next")
        )
        advanced_pointers = (
            pointers.filter("not is_final")
            .join(next_hops, "root")
            .select(
                *nodes.columns,
                "next.root",
                col("depth") + col("next.depth"),
                "next.is_final",
            )
        )
        pointers = materialize(pointers.filter("is_final").union(advanced_pointers))
    return pointers.drop("is_final")


def _resolve_chunk_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Resolve each node to its root, or to its nearest ancestor outside the chunk."""
    for chunk in _iter_chunks(batches):
        node = chunk["node"].combine_chunks()
        parent = chunk["parent"].combine_chunks()
        parent_index = pc.index_in(parent, node).fill_null(-1).to_numpy()
        local_root_index, depth = _resolve_pointers(
            np.where(parent_index < 0, np.arange(len(node)), parent_index)
        )
        external_ancestor = parent.take(local_root_index)
        yield from (
            chunk.append_column(
                "root", pc.coalesce(external_ancestor, node.take(local_root_index))
            )
            .append_column(
                "depth", pc.add(depth, external_ancestor.is_valid().cast(pa.int64()))
            )
            .append_column("is_final", external_ancestor.is_null())
            .to_batches()
        )


def _resolve_pointers(pointers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each entry's root index and depth, using pointer jumping. A root points to itself."""
    depths = (pointers != np.arange(len(pointers))).astype(np.int64)
    while (pointers != pointers[pointers]).any():
        depths = depths + depths[pointers]
        pointers = pointers[pointers]
    return pointers, depths


def _iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    while chunk := list(islice(batches, BATCHES_PER_CHUNK)):
        yield pa.Table.from_batches(chunk)
