"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from area_analytics.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every linked node but the smallest of its component.

    ``links`` has two columns of node numbers; ``component`` is the smallest node that can be
    reached. Alternating star steps (Kiveris et al., 2014) hang each node's neighbours on its
    smallest neighbour until only stars are left; long chains shrink by half or more in a round.
    Each round is written to the shared folder. Nulls and links of a node to itself are ignored.
    """
    a, b = links.columns
    edges = stored(
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component")).distinct(),
        "links",
    )
    before = None
    while (now := _digest(edges)) != before:
        before = now
        edges = stored(_small_star(_large_star(edges)), "stars")
    return edges


def spanning(links: DataFrame) -> DataFrame:
    """As few of ``links`` as connect the same nodes, within each task.

    A group of n nodes that are all linked to each other has n * (n - 1) / 2 links; n - 1 of them are left.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        above: dict[int, int] = {}

        def top(node: int) -> int:
            while (up := above.get(node, node)) != node:
                above[node] = node = above.get(up, up)
            return node

        for batch in batches:
            kept = []
            for a, b in zip(*(column.to_pylist() for column in batch.columns)):
                a, b = top(a), top(b)
                kept.append(a != b)
                above[a] = b
            yield batch.filter(pa.array(kept, pa.bool_()))

    return links.mapInArrow(run, links.schema)


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("node", "component") % 1_000_003)).first())


def _large_star(edges: DataFrame) -> DataFrame:
    """Hang each node's larger neighbours on the smallest of the node and its neighbours."""
    both = edges.union(edges.select("component", "node"))
    low = both.groupBy("node").agg(F.min("component").alias("low"))
    return (
        both.where("component > node").join(low, "node")
        .select(F.col("component").alias("node"), F.least("node", "low").alias("component"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Hang each node and its smaller neighbours on the smallest of them."""
    low = edges.groupBy("node").agg(F.min("component").alias("low"))
    hung = F.explode(F.array("node", "component")).alias("node")
    return (
        edges.join(low, "node").select(hung, F.col("low").alias("component"))
        .where("node != component").distinct()
    )
