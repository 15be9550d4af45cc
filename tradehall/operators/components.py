"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

In each iteration, every node merges into the node with the lowest hash among itself and its
neighbours. This shrinks any graph, including long chains and large stars, by a constant factor on
average. Once the remaining edges fit in one block, they are resolved with union-find.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from tradehall.operators.joins import aggregate, lookup
from tradehall.settings import block_rows
from tradehall.sources.scratch import checkpoint, scratch_table


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` with its `component`, identified by a representative node.

    `edges` must have bigint columns `a` and `b` and contain no self-loops.
    """
    edges, mappings = checkpoint(edges), []
    while edges.count() > block_rows(edges.sparkSession):
        neighbours = edges.selectExpr(
            "stack(4, a, a, a, b, b, a, b, b) as (node, neighbour)"
        )
        representative_sql = f"min_by(neighbour, xxhash64({len(mappings)}, neighbour))"
        mapping = scratch_table(
            aggregate(neighbours, "node", component=representative_sql)
        )
        mappings.append(mapping)
        edges = scratch_table(_contract(edges, mapping))

    # At most one block of edges remains after the loop, so a single partition is safe.
    labels = checkpoint(
        edges.repartition(1).mapInArrow(_union_find, "node bigint, component bigint")
    )
    for mapping in reversed(mappings):
        labels = lookup(
            mapping, labels, {"component": "node"}, final="component"
        ).selectExpr("node", "coalesce(final, component) as component")
    return labels


def _contract(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    edges = lookup(edges, mapping, {"a": "node"}, "inner", x="component")
    edges = lookup(edges, mapping, {"b": "node"}, "inner", y="component")
    return (
        edges.where("x != y")
        .selectExpr("least(x, y) as a", "greatest(x, y) as b")
        .distinct()
    )


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parent: dict[int, int] = {}

    def find_root(node: int) -> int:
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for batch in batches:
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
            parent[find_root(a)] = find_root(b)
    nodes = list(parent)
    columns = [pa.array(nodes, pa.int64()), pa.array(map(find_root, nodes), pa.int64())]
    yield pa.record_batch(columns, ["node", "component"])
