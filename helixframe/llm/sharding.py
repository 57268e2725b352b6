"""Dealing documents into shards of near-equal bytes by Karmarkar-Karp differencing."""

from __future__ import annotations

import heapq
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from helixframe.session import cut_lineage


def differencing(loads: list[list[int]], shards: int) -> list[list[int]]:
    """For every partial partition, the final shard of each of its slots.

    ``loads[i]`` holds up to ``shards`` sums; missing ones are 0.  The two partial
    partitions with the largest spread are combined again and again, the
    heaviest slot of one with the lightest of the other, until one is left.
    """
    order = count()
    heap, slots = [], []
    for i, sums in enumerate(loads):
        # The slots of a partial partition, lightest first, each a node of the tree of merged slots.
        row = sorted((s, (i, k)) for k, s in enumerate([*sums, *[0] * (shards - len(sums))]))
        heap.append((row[0][0] - row[-1][0], next(order), row))
        slots.append([0] * shards)
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, _, p), (_, _, q) = heapq.heappop(heap), heapq.heappop(heap)
        row = sorted(((x[0] + y[0], (x[1], y[1])) for x, y in zip(p, reversed(q))), key=lambda s: s[0])
        heapq.heappush(heap, (row[0][0] - row[-1][0], next(order), row))
    for shard, (_, node) in enumerate(heap[0][2] if heap else []):
        todo = [node]
        while todo:
            x, y = todo.pop()
            if isinstance(x, tuple):
                todo += (x, y)
            else:
                slots[x][y] = shard
    return slots


def _level(items: DataFrame, fan_in: int, shards: int) -> tuple[DataFrame, DataFrame]:
    """Combine partial partitions ``(id, sums)`` in blocks: where each slot goes, and the blocks' own sums."""
    blocks = max(1, -(-items.count() // fan_in))

    def combine(key: tuple, table: pa.Table) -> pa.Table:
        sums = table["sums"].to_pylist()
        to = differencing(sums, shards)
        total = np.zeros(shards, np.int64)
        for s, t in zip(sums, to):
            np.add.at(total, t[:len(s)], s)
        n = len(sums)
        return pa.table({"block": pa.array([key[0].as_py()] * n, pa.int64()), "id": table["id"],
                         "slots": pa.array([t[:len(s)] for s, t in zip(sums, to)], pa.list_(pa.int32())),
                         "total": pa.array([total.tolist()] + [None] * (n - 1), pa.list_(pa.int64()))})

    dealt = items.select(F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"), "id", "sums")
    done = cut_lineage(dealt.groupBy("block").applyInArrow(
        combine, f"block long, id {items.schema['id'].dataType.simpleString()}, slots array<int>, total array<long>"))
    return done, done.where("total is not null").select(F.col("block").alias("id"), F.col("total").alias("sums"))


def shard_groups(groups: DataFrame, shards: int = 24, fan_in: int = 20_000) -> DataFrame:
    """``(id, shard)`` of indivisible ``groups(id, size)`` so that the shards' sums of sizes are near equal.

    Blocks of ``fan_in`` groups are differenced side by side; each leaves one
    partial partition of ``shards`` sums, and these are differenced in turn.
    """
    done, above = _level(groups.select("id", F.array("size").alias("sums")), fan_in, shards)
    placed = done.select("id", "block", F.col("slots")[0].alias("shard"))
    while above.count() > 1:
        done, above = _level(above, fan_in, shards)
        moves = done.select(F.col("id").alias("block"), F.col("block").alias("up"), "slots")
        placed = placed.join(moves, "block").select("id", F.col("up").alias("block"),
                                                    F.get("slots", "shard").alias("shard"))
    return placed.select("id", "shard")


def numbered(rows: DataFrame, group: str, order: str, as_name: str, bucket_rows: int = 10_000) -> DataFrame:
    """Number the rows of each ``group`` from 0 without a gap; a group of any size is split over many tasks."""
    buckets = max(1, rows.count() // bucket_rows)
    rows = rows.withColumn("_bucket", F.pmod(F.xxhash64(order), F.lit(buckets)))
    before = F.sum("_n").over(Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))
    starts = (rows.groupBy(group, "_bucket").agg(F.count("*").alias("_n"))
              .select(group, "_bucket", F.coalesce(before, F.lit(0)).alias("_start")))
    within = F.row_number().over(Window.partitionBy(group, "_bucket").orderBy(order)) - 1
    return (rows.withColumn("_within", within).join(starts, [group, "_bucket"])
            .withColumn(as_name, F.col("_start") + F.col("_within")).drop("_bucket", "_within", "_start"))


def shard_documents(docs: DataFrame, shards: int = 24) -> DataFrame:
    """``doc_id, size, text_crc32, law, shard, slot, grown_shard`` for every row of ``docs(doc_id, text)``.

    The law is ``bytes``: a document counts its UTF-8 bytes plus 8, equal texts
    stay together, and the shards' sums are as equal as these groups allow.  A
    null text counts as an empty one.  ``slot`` numbers a shard's rows from 0.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = cut_lineage(docs.select(F.col("doc_id").cast("long"), (F.octet_length(text) + 8).cast("long").alias("size"),
                                   F.crc32(text.cast("binary")).alias("text_crc32"),
                                   F.unhex(F.md5(text.cast("binary"))).alias("id")))
    groups = cut_lineage(rows.groupBy("id").agg(F.sum("size").alias("size")))
    placed = cut_lineage(rows.join(shard_groups(groups, shards), "id").drop("id"))
    return numbered(placed, "shard", "doc_id", "slot").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), F.col("shard").cast("int"), "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def write_shards(docs: DataFrame, plan: DataFrame, path: str) -> None:
    """Write the documents into one folder per shard, ``path/shard=N``, by a plan of unique ``doc_id``."""
    docs.join(plan.select("doc_id", "shard"), "doc_id").write.partitionBy("shard").parquet(path)
