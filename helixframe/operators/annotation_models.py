"""Cell annotation with a linear gene-weight model and a majority vote per cluster.

A model is a table ``(model, class, gene_id, weight)`` plus a bias per class.
``train_centroid_model`` builds one from labelled cells: the nearest-centroid
rule written as a linear score, weight = class mean of the gene, bias =
−½ · squared norm of the class mean, so the best-scoring class is the closest
centroid.  Scoring only touches a cell's present genes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def train_centroid_model(norm: DataFrame, observations: DataFrame, model: str) -> tuple[DataFrame, DataFrame]:
    """``(weights, biases)`` learned from every labelled cell of ``norm`` (absent values are 0)."""
    labels = (observations.where(F.col("cell_type").isNotNull())
              .select("dataset_id", "observation_id", F.col("cell_type").alias("class"))
              .dropDuplicates(["dataset_id", "observation_id"]))
    n = labels.groupBy("class").agg(F.count("*").alias("n"))
    sums = (norm.join(labels, ["dataset_id", "observation_id"])
            .groupBy("class", "gene_id").agg(F.sum("value").alias("s")))
    weights = sums.join(n, "class").select(F.lit(model).alias("model"), "class", "gene_id",
                                           (F.col("s") / F.col("n")).alias("weight"))
    biases = (weights.groupBy("model", "class").agg((-0.5 * F.sum(F.col("weight") ** 2)).alias("bias")))
    return weights, biases


def score_cells(norm: DataFrame, weights: DataFrame, biases: DataFrame) -> DataFrame:
    """``(dataset_id, observation_id, model, predicted, score)``: best class of every cell."""
    part = (norm.join(weights, "gene_id")
            .groupBy("dataset_id", "observation_id", "model", "class")
            .agg(F.sum(F.col("value") * F.col("weight")).alias("dot")))
    cells = norm.select("dataset_id", "observation_id").distinct()
    # A class that shares no gene with a cell scores its bias alone.  A model has a few dozen classes.
    dots = part.groupBy("dataset_id", "observation_id", "model").agg(
        F.map_from_entries(F.collect_list(F.struct("class", "dot"))).alias("dots"))
    classes = biases.groupBy("model").agg(F.collect_list(F.struct("class", "bias")).alias("classes"))
    scores = F.transform("classes", lambda c: F.struct(
        (c["bias"] + F.coalesce(F.try_element_at("dots", c["class"]), F.lit(0.0))).alias("score"), c["class"].alias("class")))
    best = dots.join(F.broadcast(classes), "model").withColumn("b", F.array_max(scores))
    out = best.select("dataset_id", "observation_id", "model", F.col("b.class").alias("predicted"),
                      F.col("b.score").alias("score"))
    return cells.join(out, ["dataset_id", "observation_id"], "left")


def majority_by_cluster(predictions: DataFrame, clusters: DataFrame) -> DataFrame:
    """Adds ``cluster`` and ``majority``: the most frequent prediction of the cell's cluster (ties by name)."""
    j = predictions.join(clusters.select("dataset_id", "observation_id", "cluster"), ["dataset_id", "observation_id"])
    votes = j.where(F.col("predicted").isNotNull()).groupBy("dataset_id", "cluster", "predicted").agg(
        F.count("*").alias("v"))
    w = Window.partitionBy("dataset_id", "cluster").orderBy(F.col("v").desc(), F.col("predicted"))
    top = (votes.withColumn("r", F.row_number().over(w)).where(F.col("r") == 1)
           .select("dataset_id", "cluster", F.col("predicted").alias("majority")))
    return j.join(top, ["dataset_id", "cluster"], "left")
