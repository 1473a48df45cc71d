"""Cutting a corpus into shards of near equal bytes by a k-d tree over its metadata.

The tree is split again and again at the weighted median of the dimension in which a node is widest,
until every leaf is one shard. Documents that are alike in their metadata so lie in few shards. All
nodes of a level are split together, in two passes over narrow rows: one finds candidate cuts by
quantile sketches, one sums the exact bytes between them. Only these sums, at most ``CUTS`` per node,
reach Spark's driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seasonvault.llm.tables import corpus_table, numbered, settled

SHARDS = 40
ROW_BYTES = 16
# Candidate cuts per node: a cut is off by at most this share of the node, or by half a document.
CUTS = 1000


@dataclass
class Node:
    """``shards`` shards from number ``first`` on; if split, rows up to ``cut`` in ``dimension`` go left."""

    first: int
    shards: int
    dimension: str | None = None
    cut: float = 0.0
    left: Node | None = None
    right: Node | None = None

    def leaf_of(self, row) -> Column:
        """The number of the first shard of the leaf that holds a row; ``row`` gives a dimension's column."""
        if self.dimension is None:
            return F.lit(self.first)
        return F.when(row(self.dimension) <= self.cut, self.left.leaf_of(row)).otherwise(self.right.leaf_of(row))


def spread(value: Column, tie: Column) -> Column:
    """A number ordered by ``value`` (an integer below 2^32) and, among equals, by a hash of ``tie``.

    So even a value that a third of all rows share can be cut anywhere. 21 bits of hash still fit a double.
    """
    return F.coalesce(value, F.lit(0)).cast("double") + F.pmod(F.xxhash64(tie), F.lit(1 << 20)) / float(1 << 20)


def split_level(rows: DataFrame, root: Node, nodes: list[Node], dimensions: list[str]) -> None:
    """Split every node of ``nodes`` at the cut that best divides its bytes by its numbers of shards."""
    placed = rows.withColumn("node", root.leaf_of(F.col)).where(F.col("node").isin([n.first for n in nodes]))
    steps = F.array(*(F.lit(i / CUTS) for i in range(CUTS + 1)))
    quantiles = placed.groupBy("node").agg(*(F.percentile_approx(d, steps, 10 * CUTS).alias(d) for d in dimensions))
    found = {r["node"]: r for r in quantiles.collect()}  # CUTS numbers per node and dimension
    ends = {d: [r[d][i] for r in found.values() for i in (0, -1)] for d in dimensions}
    whole = {d: max(e, default=0) - min(e, default=0) or 1 for d, e in ends.items()}
    cuts = {}
    for node in nodes:
        node.dimension = dimensions[0]
        if quantile := found.get(node.first):
            width = {d: (quantile[d][-1] - quantile[d][0]) / whole[d] for d in dimensions}
            node.dimension = max(dimensions, key=width.get)
            cuts[node.first] = np.array(sorted(set(quantile[node.dimension])))
    chosen = {n.first: 2 + dimensions.index(n.dimension) for n in nodes}

    def between(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            for k in np.unique(columns[0]):
                own = columns[0] == k
                at = np.searchsorted(cuts[k], columns[chosen[k]][own])
                sizes = np.bincount(at, columns[1][own]).astype(np.int64)
                used = np.flatnonzero(sizes)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(used), k, np.int32)), pa.array(used.astype(np.int32)), pa.array(sizes[used])],
                    ["node", "at", "size"],
                )

    sums = placed.select("node", "size", *dimensions).mapInArrow(between, "node int, at int, size long")
    sums = sums.groupBy("node", "at").agg(F.sum("size").alias("size")).collect()
    for node in nodes:
        half = node.shards // 2
        node.left = Node(node.first, half)
        node.right = Node(node.first + half, node.shards - half)
        own = sorted((r["at"], r["size"]) for r in sums if r["node"] == node.first)
        wanted, before = sum(s for _, s in own) * half / node.shards, 0
        best = (wanted, -1.0)
        for at, size in own:
            before += size
            best = min(best, (abs(before - wanted), cuts[node.first][at] if at < len(cuts[node.first]) else float("inf")))
        node.cut = best[1]


def sharded(
    docs: DataFrame,
    dimensions: dict[str, Column],
    shards: int = SHARDS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Deal documents to ``shards`` shards of near equal bytes: id, size, text_crc32, shard and slot.

    ``dimensions`` names the metadata to split by, as whole numbers below 2^32; nulls count as 0. Size is the
    text's UTF-8 bytes plus 16 per row. Slots number the rows of a shard from 0 without gaps. Null and
    empty texts have crc32 0. A table with fewer rows than shards leaves shards empty.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    keys = {f"_d{i}": spread(c, F.col(id_column)) for i, c in enumerate(dimensions.values())}
    rows = docs.select(
        F.col(id_column).alias("_id"),
        (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        *(c.alias(k) for k, c in keys.items()),
    )
    rows = settled(rows, "metadata")
    root = Node(0, shards)
    level = [root]
    while level := [n for n in level if n.shards > 1]:
        split_level(rows, root, level, list(keys))
        level = [child for n in level for child in (n.left, n.right)]
    placed = rows.select("_id", "size", "text_crc32", root.leaf_of(F.col).cast("int").alias("shard"))
    placed = numbered(placed, ["shard"], ["_id", "text_crc32"], "slot", rows.count())
    return placed.select(F.col("_id").alias(id_column), "size", "text_crc32", "shard", F.col("slot").cast("long"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of a corpus folder in 40 shards of near equal bytes, split by language, source and length."""
    docs = corpus_table(spark, folder, "documents")
    code = lambda c: F.crc32(F.coalesce(F.col(c).cast("string"), F.lit("")).cast("binary"))
    found = sharded(docs, {"lang": code("lang"), "source": code("source"), "length": F.length("text")})
    none = F.lit(None).cast("int")
    return found.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", none.alias("grown_shard")
    )
