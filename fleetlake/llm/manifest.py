"""A hash tree over rows, with a proof for every row, by time-forward processing.

Nodes are labelled so that children come before their parents. A sweep in label
order takes the digests that wait for a node from a priority queue and sends its
own digest on to its parent's label; a sweep in reverse order sends every node's
proof on to its children. Trees are too large for one queue in memory, so a sweep
covers ``BLOCK_LEVELS`` levels of one stretch of nodes. What crosses the border of a
block waits in a table in the shared folder and is delivered by Spark's sort.
"""

from __future__ import annotations

import hashlib
import heapq

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from fleetlake.llm.common import store

FANOUT = 3
BLOCK_LEVELS = 7
BLOCK_NODES = FANOUT ** BLOCK_LEVELS

_PROOF = ArrayType(StructType([StructField("left", StringType()), StructField("right", StringType())]))
_PROOF_TYPE = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))
# A node of one level: its tree, its place there, how many nodes the level has, and its digest.
_NODE = "tree string, place long, nodes long, digest string"


def digest_of(*columns: Column | str) -> Column:
    """Lower-case hex SHA-256 of column values: `-` for null, else the UTF-8 byte count, `:` and the value."""
    texts = [(F.col(column) if isinstance(column, str) else column).cast("string") for column in columns]
    fields = [F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]
    return F.sha2(F.concat(*fields).cast("binary"), 256)


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _levels(nodes: int) -> int:
    """Levels between ``nodes`` nodes and the last one that remains, at most those of a block."""
    levels = 0
    while nodes > 1 and levels < BLOCK_LEVELS:
        nodes, levels = -(-nodes // FANOUT), levels + 1
    return levels


def sweep_up(digests: list[str], levels: int) -> tuple[list[list[int]], list[str]]:
    """Children and digest of every node above a stretch of nodes; labels count on from theirs, level by level.

    The queue holds (label of the parent, label of the child). A node is due
    when its label is the smallest in the queue.
    """
    starts, width = [0], len(digests)
    for _ in range(levels):
        starts.append(starts[-1] + width)
        width = -(-width // FANOUT)
    end = starts[-1] + width
    digests = list(digests)
    children: list[list[int]] = [[] for _ in digests]
    queue: list[tuple[int, int]] = []
    level = 0
    for label in range(end):
        while level < levels and label >= starts[level + 1]:
            level += 1
        if level:
            family = []
            while queue and queue[0][0] == label:
                family.append(heapq.heappop(queue)[1])
            children.append(family)
            digests.append(_sha256("".join(digests[child] for child in family)))
        if level < levels:
            heapq.heappush(queue, (starts[level + 1] + (label - starts[level]) // FANOUT, label))
    return children, digests


def sweep_down(children: list[list[int]], digests: list[str], count: int, above: list[dict]) -> list[list[dict]]:
    """Proofs of the first ``count`` nodes: their siblings level by level, then ``above``, the proof of the top node."""
    queue = [(-(len(digests) - 1), above)]
    proofs: list[list[dict]] = [[]] * count
    for label in range(len(digests) - 1, -1, -1):
        _, proof = heapq.heappop(queue)
        if label < count:
            proofs[label] = proof
        family = children[label]
        for at, child in enumerate(family):
            siblings = {"left": "".join(digests[c] for c in family[:at]),
                        "right": "".join(digests[c] for c in family[at + 1:])}
            heapq.heappush(queue, (-child, [siblings, *proof]))
    return proofs


def _block_top(table: pa.Table) -> pa.Table:
    """The node that a block's nodes lead to; it belongs to the next table of nodes."""
    table = table.sort_by("place")
    nodes = table["nodes"][0].as_py()
    _, digests = sweep_up(table["digest"].to_pylist(), _levels(nodes))
    return pa.table({"tree": [table["tree"][0].as_py()], "place": [table["place"][0].as_py() // BLOCK_NODES],
                     "nodes": [-(-nodes // BLOCK_NODES)], "digest": [digests[-1]]},
                    pa.schema([("tree", pa.string()), ("place", pa.int64()), ("nodes", pa.int64()), ("digest", pa.string())]))


def _block_proofs(table: pa.Table, tops: pa.Table) -> pa.Table:
    """A block's rows with their proofs, given the proof of the node they lead to."""
    if not table.num_rows:
        return table.append_column("proof", pa.array([], _PROOF_TYPE)).append_column("top", pa.array([], pa.string()))
    table = table.sort_by("place")
    children, digests = sweep_up(table["digest"].to_pylist(), _levels(table["nodes"][0].as_py()))
    proofs = sweep_down(children, digests, table.num_rows, tops["proof"][0].as_py())
    top = pa.array([tops["top"][0].as_py()] * table.num_rows, pa.string())
    return table.append_column("proof", pa.array(proofs, _PROOF_TYPE)).append_column("top", top)


def _number_nodes(rows: DataFrame, order: list[str]) -> DataFrame:
    """Rows with their ``place`` in their tree, from 0 in the given order, and the tree's number of ``nodes``.

    Rows are sorted by range, so a tree may fill many partitions; the number of
    rows that a tree has in the partitions before gives the rest of the place.
    """
    numbered = store(rows.withColumn("copy", F.monotonically_increasing_id()), "manifest-rows")
    ordered = store(numbered.repartitionByRange("tree", *order, "copy").sortWithinPartitions("tree", *order, "copy")
                    .drop("copy").withColumn("part", F.spark_partition_id())
                    .withColumn("at", F.monotonically_increasing_id()), "manifest-order")
    parts = ordered.groupBy("tree", "part").agg(F.count("*").alias("held"), F.min("at").alias("first"))
    tree = Window.partitionBy("tree")
    before = F.sum("held").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = parts.select("tree", "part", F.sum("held").over(tree).alias("nodes"),
                           (F.coalesce(before, F.lit(0)) - F.col("first")).alias("offset"))
    return (ordered.join(offsets, ["tree", "part"]).withColumn("place", F.col("at") + F.col("offset"))
            .drop("part", "at", "offset"))


def _tops(nodes: DataFrame) -> list[DataFrame]:
    """Tables of nodes from the given one up to one with a single node for each tree."""
    tables = [nodes]
    while (tables[-1].agg(F.max("nodes")).first()[0] or 0) > 1:
        blocks = tables[-1].select("tree", "place", "nodes", "digest").groupBy(
            "tree", F.floor(F.col("place") / BLOCK_NODES).alias("block"))
        tables.append(store(blocks.applyInArrow(_block_top, _NODE), "manifest-nodes"))
    return tables


def _prove(tables: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The first table with the proof of every row, from (tree, place 0, proof, top) of every tree's last node."""
    for table in reversed(tables[:-1]):
        block = F.floor(F.col("place") / BLOCK_NODES)
        schema = StructType([*table.schema.fields, StructField("proof", _PROOF), StructField("top", StringType())])
        tops = (table.groupBy("tree", block.alias("block"))
                .cogroup(tops.select("tree", "place", "proof", "top").groupBy("tree", "place"))
                .applyInArrow(_block_proofs, schema))
    return tops


def build_manifest(rows: DataFrame, digest: Column, group: Column, order: Column) -> DataFrame:
    """All rows with ``leaf``, ``subroot``, ``root`` and ``proof``.

    Every group is a tree over its rows in ascending order; three neighbouring
    digests at a time, the last ones perhaps fewer, become the digest of their
    joined text until one is left, the subroot. Subroots, ordered by group with
    null first, become the root in the same way. ``proof`` lists, level by level
    up to the root, the joined digests left and right of the row's ancestor;
    ``fold_proof`` turns it and a leaf into a root.

    ``order`` is a number; null comes first, rows with equal order are sorted by
    their digest, and rows equal in both are alike. An empty table gives an empty
    one. Columns of the input called leaf, subroot, root or proof are replaced.
    A group of any size is spread over tasks of 2,187 rows.
    """
    kept = [F.col(f"`{name}`") for name in rows.columns if name not in ("leaf", "subroot", "root", "proof")]
    # A prefix keeps null apart from the empty text and before it.
    tree = F.coalesce(F.concat(F.lit("="), group.cast("string")), F.lit(""))
    leaves = _number_nodes(rows.select(F.struct(*kept).alias("row"), tree.alias("tree"), order.alias("rank"),
                                       digest.alias("digest")), ["rank", "digest"]).drop("rank")
    tables = _tops(leaves)
    subroots = tables[-1].select(F.lit("").alias("tree"), F.col("tree").alias("member"), "digest")
    upper = _tops(_number_nodes(subroots, ["member"]))
    empty_proof = F.array().cast(_PROOF).alias("proof")
    root = upper[-1].select("tree", "place", "digest", empty_proof, F.col("digest").alias("top"))
    members = upper[0].select("tree", "place", "digest", "member")
    proved = _prove(upper, root) if len(upper) > 1 else members.withColumn("proof", empty_proof).withColumn(
        "top", F.col("digest"))
    # From here on ``top`` holds both roots, as no digest has a blank.
    tops = proved.select(F.col("member").alias("tree"), F.lit(0).cast("long").alias("place"), "proof",
                         F.concat_ws(" ", "digest", "top").alias("top"))
    proofs = _prove(tables, tops) if len(tables) > 1 else leaves.join(tops.drop("place"), "tree")
    roots = F.split("top", " ")
    return proofs.select("row.*", F.col("digest").alias("leaf"), roots[0].alias("subroot"), roots[1].alias("root"), "proof")


def fold_proof(leaf: Column | str, proof: Column | str) -> Column:
    """The root that a leaf and the digests around its ancestors lead to."""
    return F.aggregate(proof, F.col(leaf) if isinstance(leaf, str) else leaf, lambda node, around: F.sha2(
        F.concat(around["left"], node, around["right"]).cast("binary"), 256))
