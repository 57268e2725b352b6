"""Doublet detection: simulated doublets in the embedding, and a vote across methods.

A doublet is a droplet holding two cells.  Simulated doublets are made by
adding the counts of two real cells of the same dataset; real cells whose
neighbourhood in component space is dominated by simulated doublets look like
doublets themselves.  The vote combines such per-method calls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from helixframe.operators import cells
from helixframe.operators import embedding as emb
from helixframe.session import cut_lineage

SIM_PREFIX = "doublet_sim_"


def simulate_doublets(counts: DataFrame, seed: int = 11) -> DataFrame:
    """``(dataset_id, observation_id, gene_id, count)`` of simulated doublets, about one per two cells.

    Cells are spread over n/2 buckets by a seeded hash; the two cells of a
    bucket with the lowest second hash form one doublet.  Pairing is a
    group-by on (dataset, bucket), so no task sees a whole dataset.
    """
    c = cells.present_counts(counts)
    obs = c.select("dataset_id", "observation_id").distinct()
    n = obs.groupBy("dataset_id").agg(F.count("*").alias("n"))
    b = obs.join(n, "dataset_id").withColumn(
        "bucket", F.pmod(F.xxhash64(F.lit(seed), "observation_id"), F.greatest(F.floor(F.col("n") / 2), F.lit(1))))
    w = Window.partitionBy("dataset_id", "bucket").orderBy(F.xxhash64(F.lit(seed + 1), "observation_id"), "observation_id")
    b = b.withColumn("r", F.row_number().over(w)).where(F.col("r") <= 2)
    full = b.groupBy("dataset_id", "bucket").agg(F.count("*").alias("m")).where(F.col("m") == 2)
    members = b.join(full, ["dataset_id", "bucket"], "left_semi").select(
        "dataset_id", "observation_id", F.concat(F.lit(SIM_PREFIX), F.col("bucket").cast("string")).alias("sim_id"))
    return (c.join(members, ["dataset_id", "observation_id"])
            .groupBy("dataset_id", "sim_id", "gene_id").agg(F.sum("count").alias("count"))
            .select("dataset_id", F.col("sim_id").alias("observation_id"), "gene_id", "count"))


def doublet_score(counts: DataFrame, k: int = 15, threshold: float = 0.5, seed: int = 11) -> DataFrame:
    """``(dataset_id, observation_id, score, doublet)``: share of simulated doublets among k neighbours.

    Real and simulated profiles are normalised together; the components come
    from the real cells' variable genes only, and simulated doublets are
    projected onto them.  ``doublet`` is true when the share exceeds
    ``threshold``.
    """
    real = cells.present_counts(counts)
    both = real.unionByName(simulate_doublets(counts, seed))
    norm = cut_lineage(cells.log_normalize(both))
    simulated = F.col("observation_id").startswith(SIM_PREFIX)
    real_norm = norm.where(~simulated)
    hvg = cells.highly_variable_genes(real_norm)
    scores = cut_lineage(emb.pca_scores(real_norm, hvg, norm.where(simulated)))
    points = scores.where(~F.col("observation_id").startswith(SIM_PREFIX))
    nn = emb.knn(points, scores, k=k)
    share = nn.groupBy("dataset_id", F.col("src").alias("observation_id")).agg(
        F.avg(F.col("dst").startswith(SIM_PREFIX).cast("double")).alias("score"))
    out = points.select("dataset_id", "observation_id").join(share, ["dataset_id", "observation_id"], "left")
    out = out.fillna(0.0, subset=["score"])
    return out.select("dataset_id", "observation_id", "score", (F.col("score") > threshold).alias("doublet"))


def library_size_calls(counts: DataFrame, genes: DataFrame, nmads: float = 3.0) -> DataFrame:
    """``(dataset_id, observation_id, doublet)``: cells far above the dataset's typical depth and complexity.

    A cell is called when both log total counts and log detected genes lie
    more than ``nmads`` median absolute deviations above the dataset median.
    """
    qc = cells.cell_qc(counts, genes)
    m = qc.select("dataset_id", "observation_id", F.log1p("total").alias("lc"),
                  F.log1p(F.col("genes").cast("double")).alias("lg"))
    med = m.groupBy("dataset_id").agg(F.percentile("lc", 0.5).alias("mc"), F.percentile("lg", 0.5).alias("mg"))
    j = m.join(med, "dataset_id")
    dev = j.groupBy("dataset_id").agg(F.percentile(F.abs(F.col("lc") - F.col("mc")), 0.5).alias("dc"),
                                      F.percentile(F.abs(F.col("lg") - F.col("mg")), 0.5).alias("dg"))
    j = j.join(dev, "dataset_id")
    call = (F.col("lc") - F.col("mc") > nmads * F.col("dc")) & (F.col("lg") - F.col("mg") > nmads * F.col("dg"))
    return j.select("dataset_id", "observation_id", F.coalesce(call, F.lit(False)).alias("doublet"))


def doublet_vote(calls: DataFrame, threshold: int = 1) -> DataFrame:
    """``(dataset_id, observation_id, calls, methods, removed)``: removed when at least ``threshold`` methods call it.

    ``calls`` is ``(method, dataset_id, observation_id, doublet)``, one row per
    method and cell; a cell missing from a method counts as not called.
    """
    return (calls.groupBy("dataset_id", "observation_id")
            .agg(F.count_if("doublet").alias("calls"),
                 F.array_sort(F.collect_set(F.when(F.col("doublet"), F.col("method")))).alias("methods"))
            .withColumn("removed", F.col("calls") >= threshold))
