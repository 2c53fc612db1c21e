"""Connected components of a large undirected graph."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.common import cut_lineage

# Graphs of up to this many links fit into one task, which takes them in one pass.
TASK_LINKS = 2_000_000
# A node with very many neighbours is joined in this many parts.
SALTS = 8


def _merge_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Union-find over all links of a task; the smaller root wins."""
    parent: dict[int, int] = {}

    def root(node: int) -> int:
        top = node
        while (above := parent.setdefault(top, top)) != top:
            top = above
        while parent[node] != top:
            parent[node], node = top, parent[node]
        return top

    for batch in batches:
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            a, b = root(a), root(b)
            if a != b:
                parent[max(a, b)] = min(a, b)
    nodes = list(parent)
    for start in range(0, len(nodes), 100_000):
        part = nodes[start:start + 100_000]
        yield pa.RecordBatch.from_arrays([pa.array(part, pa.int64()), pa.array(map(root, part), pa.int64())],
                                         ["node", "component"])


def _join_minimum(edges: DataFrame, minimum: DataFrame) -> DataFrame:
    """``edges`` (node, other) with the smallest neighbour of ``node``; the join is salted by ``other``."""
    salted = minimum.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return (edges.withColumn("salt", F.pmod(F.xxhash64("other"), F.lit(SALTS)).cast("int"))
            .join(salted, ["node", "salt"]))


def _shrink_to_stars(links: DataFrame) -> DataFrame:
    """(node, component) by joins alone, for graphs that no task could hold.

    Alternates two steps until nothing changes: every node links its larger
    neighbours to its smallest one, then its smaller neighbours to the
    smallest. The links never grow in number and end as one star per component.
    """
    state = None
    while True:
        both = links.union(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
        smallest = both.groupBy("node").agg(F.min("other").alias("low")).select(
            "node", F.least("node", "low").alias("low"))
        large = (_join_minimum(both, smallest).where("other > node")
                 .select(F.col("other").alias("node"), F.col("low").alias("other")).distinct())
        smallest = large.groupBy("node").agg(F.min("other").alias("low"))
        small = (_join_minimum(large, smallest).where("other <> low")
                 .select(F.col("other").alias("node"), F.col("low").alias("other")))
        links = cut_lineage(small.union(smallest.select("node", F.col("low").alias("other"))).distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = links.select(F.col("other").alias("node")).distinct()
    return links.select("node", F.col("other").alias("component")).union(
        roots.select("node", F.col("node").alias("component")))


def connected_components(edges: DataFrame, task_links: int = TASK_LINKS) -> DataFrame:
    """(node, component) for every node of ``edges`` (a long, b long); a component is named by its smallest node.

    Up to ``task_links`` distinct links are merged by one task; more are
    joined until every component is a star, with the same result. Nothing is
    gathered per node, so a node may have any number of neighbours. Self-links
    and rows with a null end are ignored.
    """
    links = cut_lineage(
        edges.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).distinct())
    if links.count() <= task_links:
        return links.repartition(1).mapInArrow(_merge_links, "node long, component long")
    return _shrink_to_stars(links)
