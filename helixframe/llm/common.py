"""Helpers that several corpus operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from helixframe.session import cut_lineage

#: A word is a run of characters other than the space and the controls from tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str) -> Column:
    """Number of words of a text column; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def placed(rows: DataFrame, key: str, order: list[str]) -> DataFrame:
    """``rows`` with ``place``, the number of rows before each one of the same ``key`` by ``order``, nulls first.

    Rows are dealt by ranges of key and order, so many tasks place a key that
    holds many rows.  Rows that tie in all of ``order`` get places one after
    the other.
    """
    dealt = rows.repartitionByRange(key, *order).sortWithinPartitions(key, *order)
    dealt = cut_lineage(dealt.select("*", F.spark_partition_id().alias("_range"),
                                     F.monotonically_increasing_id().alias("_at")))
    ranges = dealt.groupBy(key, "_range").agg(F.min("_at").alias("_first"), F.count("*").alias("_rows"))
    before = Window.partitionBy(key).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select(F.col(key).alias("_key"), F.col("_range").alias("_of"), "_first",
                           F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    return (dealt.join(ranges, F.col(key).eqNullSafe(F.col("_key")) & (F.col("_range") == F.col("_of")))
            .withColumn("place", F.col("_at") - F.col("_first") + F.col("_before"))
            .select(*rows.columns, "place"))


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` of every node of ``links(a, b)``; a component is named after its smallest node.

    Each pass maps every node to the smallest node next to it and replaces
    the links by those between the mapped nodes.  A star of any size needs one
    pass and a chain a logarithmic number, and no task holds a component.
    Null ends and links of a node to itself are left out.
    """
    links = links.select("a", "b").where("a <> b")
    edges = cut_lineage(links.union(links.select("b", "a")).distinct())
    passes = []
    while not edges.isEmpty():
        parent = cut_lineage(edges.groupBy(F.col("a").alias("node"))
                             .agg(F.min("b").alias("near"))
                             .select("node", F.least("node", "near").alias("parent")))
        passes.append(parent)
        moved = (edges.join(parent.select(F.col("node").alias("a"), F.col("parent").alias("pa")), "a")
                 .join(parent.select(F.col("node").alias("b"), F.col("parent").alias("pb")), "b"))
        edges = cut_lineage(moved.where("pa <> pb").select(F.col("pa").alias("a"), F.col("pb").alias("b")).distinct())
    if not passes:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    labels = passes.pop().withColumnRenamed("parent", "component")
    while passes:
        above = labels.select(F.col("node").alias("parent"), "component")
        labels = (passes.pop().join(above, "parent", "left")
                  .select("node", F.coalesce("component", "parent").alias("component")))
    return cut_lineage(labels)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """At most ``rows`` labelled documents, drawn by a hash of their id, with the label as ``y``."""
    known = (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
             .groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max(F.col(label).cast("int")).alias("y")))
    drawn = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    # The broadcast holds two numbers for each of at most ``rows`` documents.
    return docs.join(F.broadcast(cut_lineage(drawn)), "doc_id")


def fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray | None = None, ridge: float = 1.0) -> np.ndarray:
    """Weights of a logistic regression by Newton's method, the intercept last; ``ridge`` shrinks the others."""
    x = np.column_stack([x, np.ones(len(x))])
    weight = np.ones(len(x)) if weight is None else weight
    shrink = np.full(x.shape[1], ridge)
    shrink[-1] = 1e-3
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = probability(x @ w)
        step = np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + np.diag(shrink),
                               x.T @ (weight * (p - y)) + shrink * w)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    return w


def probability(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def chosen_rows(docs: DataFrame, judge: Callable[[], Callable[[pa.RecordBatch], np.ndarray]]) -> DataFrame:
    """The rows of ``docs`` that pass, with all their columns, chosen where they are read instead of by a join.

    ``judge`` is called once in each task and returns the test of a batch.
    """
    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passes = judge()
        for batch in batches:
            yield batch.filter(pa.array(passes(batch), pa.bool_()))

    return docs.mapInArrow(choose, docs.schema)
