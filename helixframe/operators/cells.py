"""Single-cell and spatial quality control, normalisation and group statistics.

Cells and spots are observations whose id carries a barcode suffix (``-n``).
Counts are long and sparse: an absent ``(observation, gene)`` pair is a zero.
Group statistics therefore come from per-group sums of the present values plus
the group sizes taken from the observation table — never from densifying the
matrix.  The gene annotation is a fixed-size table and is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from helixframe.functions.stats import (average_rank, bh_adjust, nan_to_null, normal_pvalue, sample_variance, t_pvalue,
                                        welch)
from helixframe.operators.bulk import unique_counts


def present_counts(counts: DataFrame) -> DataFrame:
    """Distinct rows with a non-null count: ``(dataset_id, observation_id, gene_id, count)``."""
    c = unique_counts(counts.select("dataset_id", "observation_id", "gene_id", "count"))
    return c.where(F.col("count").isNotNull())


def gene_flags(genes: DataFrame) -> DataFrame:
    """``(gene_id, mito, ribo, hb)`` from gene-name prefixes (case-sensitive)."""
    n = F.col("gene_name")
    return genes.select("gene_id",
                        F.coalesce(n.startswith("MT-"), F.lit(False)).alias("mito"),
                        F.coalesce(n.startswith("RPS") | n.startswith("RPL"), F.lit(False)).alias("ribo"),
                        F.coalesce(n.startswith("HB"), F.lit(False)).alias("hb"))


def cell_qc(counts: DataFrame, genes: DataFrame) -> DataFrame:
    """Per cell or spot: total, genes detected, and mitochondrial / ribosomal / haemoglobin percentages."""
    c = present_counts(counts.where(F.col("observation_id").contains("-")))
    j = c.join(F.broadcast(gene_flags(genes)), "gene_id", "left")
    cnt = F.col("count")
    g = j.groupBy("dataset_id", "observation_id").agg(
        F.sum(cnt).alias("total"),
        F.count_distinct(F.when(cnt > 0, F.col("gene_id"))).alias("genes"),
        F.sum(F.when(F.col("mito"), cnt).otherwise(0.0)).alias("m"),
        F.sum(F.when(F.col("ribo"), cnt).otherwise(0.0)).alias("r"),
        F.sum(F.when(F.col("hb"), cnt).otherwise(0.0)).alias("h"))
    pct = lambda c: F.when(F.col("total") != 0, 100.0 * F.col(c) / F.col("total"))
    # Observations whose counts are all null still appear, with total 0.
    keys = unique_counts(counts.where(F.col("observation_id").contains("-"))
                         .select("dataset_id", "observation_id"))
    out = keys.join(g, ["dataset_id", "observation_id"], "left")
    out = out.select("dataset_id", "observation_id", F.coalesce("total", F.lit(0.0)).alias("total"),
                     F.coalesce("genes", F.lit(0)).cast("bigint").alias("genes"), "m", "r", "h")
    return out.select("dataset_id", "observation_id", "total", "genes",
                      pct("m").alias("pct_mito"), pct("r").alias("pct_ribo"), pct("h").alias("pct_hb"))


def filter_cells(qc: DataFrame, min_genes: int = 1, min_counts: float = 1.0,
                 max_mito: float | None = None) -> DataFrame:
    """``(dataset_id, observation_id, keep, reason)``: first failed threshold names the reason."""
    reason = (F.when(F.col("genes") < min_genes, "min_genes")
              .when(F.col("total") < min_counts, "min_counts"))
    if max_mito is not None:
        reason = reason.when(F.coalesce(F.col("pct_mito") > max_mito, F.lit(False)), "max_mito")
    return qc.select("dataset_id", "observation_id", reason.isNull().alias("keep"), reason.alias("reason"))


def filter_cells_auto(qc: DataFrame, nmads: float = 5.0) -> DataFrame:
    """``(dataset_id, observation_id, outlier)`` by median ± k·MAD per dataset."""
    m = qc.select("dataset_id", "observation_id", F.log1p("total").alias("lc"),
                  F.log1p(F.col("genes").cast("double")).alias("lg"), "pct_mito")
    med = m.groupBy("dataset_id").agg(F.percentile("lc", 0.5).alias("mc"), F.percentile("lg", 0.5).alias("mg"),
                                      F.percentile("pct_mito", 0.5).alias("mm"))
    j = m.join(med, "dataset_id")
    dev = j.groupBy("dataset_id").agg(
        F.percentile(F.abs(F.col("lc") - F.col("mc")), 0.5).alias("dc"),
        F.percentile(F.abs(F.col("lg") - F.col("mg")), 0.5).alias("dg"),
        F.percentile(F.abs(F.col("pct_mito") - F.col("mm")), 0.5).alias("dm"))
    j = j.join(dev, "dataset_id")
    out = ((F.abs(F.col("lc") - F.col("mc")) > nmads * F.col("dc"))
           | (F.abs(F.col("lg") - F.col("mg")) > nmads * F.col("dg"))
           | (F.col("pct_mito") - F.col("mm") > nmads * F.col("dm")))
    return j.select("dataset_id", "observation_id", F.coalesce(out, F.lit(False)).alias("outlier"))


def filter_genes(counts: DataFrame, min_cells: int = 1, min_counts: float = 1.0) -> DataFrame:
    """``(dataset_id, gene_id, cells, total)`` of genes expressed in enough cells."""
    c = present_counts(counts)
    g = c.groupBy("dataset_id", "gene_id").agg(
        F.count_distinct(F.when(F.col("count") > 0, F.col("observation_id"))).alias("cells"),
        F.sum("count").alias("total"))
    return g.where((F.col("cells") >= min_cells) & (F.col("total") >= min_counts))


def gene_qc(counts: DataFrame) -> DataFrame:
    """Per dataset and gene: expressing, total, mean, variance (zeros included) and dropout."""
    allrows = unique_counts(counts.select("dataset_id", "observation_id", "gene_id", "count"))
    n = allrows.groupBy("dataset_id").agg(F.count_distinct("observation_id").alias("n"))
    c = allrows.withColumn("x", F.coalesce("count", F.lit(0.0)))
    g = c.groupBy("dataset_id", "gene_id").agg(
        F.count_if(F.col("x") > 0).alias("expressing"), F.sum("x").alias("total"),
        F.sum(F.col("x") * F.col("x")).alias("ss"))
    j = g.join(n, "dataset_id")
    nn = F.col("n").cast("double")
    return j.select("dataset_id", "gene_id", "expressing", "total", (F.col("total") / nn).alias("mean"),
                    sample_variance(F.col("total"), F.col("ss"), nn).alias("variance"),
                    (1 - F.col("expressing") / nn).alias("dropout"))


def labelled_observations(observations: DataFrame) -> DataFrame:
    """``(dataset_id, observation_id, cell_type)`` of distinct observations with a label."""
    return (observations.where(F.col("cell_type").isNotNull())
            .select("dataset_id", "observation_id", "cell_type").distinct())


def pseudobulk(counts: DataFrame, observations: DataFrame, min_cells: int = 5) -> DataFrame:
    """``(dataset_id, sample, cell_type, gene_id, count, cells)`` for groups of at least ``min_cells``."""
    obs = (observations.where(F.col("cell_type").isNotNull())
           .select("dataset_id", "observation_id", "sample", "cell_type").distinct())
    size = obs.groupBy("dataset_id", "sample", "cell_type").agg(F.count_distinct("observation_id").alias("cells"))
    size = size.where(F.col("cells") >= min_cells)
    members = obs.join(size, ["dataset_id", "sample", "cell_type"])
    j = present_counts(counts).join(members, ["dataset_id", "observation_id"])
    return (j.groupBy("dataset_id", "sample", "cell_type", "gene_id")
            .agg(F.sum("count").alias("count"), F.first("cells").alias("cells")))


def log_normalize(counts: DataFrame) -> DataFrame:
    """``(dataset_id, observation_id, gene_id, value)`` = ln(1 + count · target / total).

    The target is the median of observation totals within the dataset.  The
    counts of an observation are brought together once, for all steps.
    """
    own = ["dataset_id", "observation_id"]
    c = present_counts(counts.select(*own, "gene_id", "count").repartition(*own))
    tot = c.groupBy(*own).agg(F.sum("count").alias("total"))
    target = tot.groupBy("dataset_id").agg(F.percentile("total", 0.5).alias("target"))
    j = c.withColumn("total", F.sum("count").over(Window.partitionBy(*own))).join(F.broadcast(target), "dataset_id")
    v = F.when(F.col("total") != 0, F.log1p(F.col("count") * F.col("target") / F.col("total"))).otherwise(0.0)
    return j.select("dataset_id", "observation_id", "gene_id", v.alias("value"))


def highly_variable_genes(norm: DataFrame, n_top: int = 2000, n_bins: int = 20) -> DataFrame:
    """``(dataset_id, gene_id, z, hvg)``: normalised dispersion within equal-width mean bins."""
    n = norm.groupBy("dataset_id").agg(F.count_distinct("observation_id").alias("n"))
    x = F.expm1("value")
    g = norm.groupBy("dataset_id", "gene_id").agg(F.sum(x).alias("s"), F.sum(x * x).alias("ss")).join(n, "dataset_id")
    nn = F.col("n").cast("double")
    mean = F.col("s") / nn
    var = sample_variance(F.col("s"), F.col("ss"), nn)
    g = g.select("dataset_id", "gene_id", mean.alias("mean"), var.alias("var"))
    g = g.withColumn("disp", F.when((F.col("mean") > 0) & (F.col("var") > 0), F.log(F.col("var") / F.col("mean"))))
    g = g.withColumn("lm", F.log1p("mean"))
    # A dataset has at most one row for each annotated gene, so all windows share one partitioning.
    dw = Window.partitionBy("dataset_id")
    g = g.repartition("dataset_id").withColumn("lo", F.min("lm").over(dw)).withColumn("hi", F.max("lm").over(dw))
    width = (F.col("hi") - F.col("lo")) / n_bins
    b = F.when(width > 0, F.least(F.floor((F.col("lm") - F.col("lo")) / width), F.lit(n_bins - 1))).otherwise(0)
    g = g.withColumn("bin", b.cast("int"))
    bw = Window.partitionBy("dataset_id", "bin")
    g = (g.withColumn("bm", F.avg("disp").over(bw)).withColumn("bsd", F.stddev_samp("disp").over(bw))
         .withColumn("bn", F.count("disp").over(bw)))
    z = (F.when(F.col("disp").isNull(), F.lit(None))
         .when(F.col("bn") == 1, F.lit(0.0))
         .when(F.col("bsd") > 0, (F.col("disp") - F.col("bm")) / F.col("bsd")))
    g = g.withColumn("z", z)
    w = Window.partitionBy("dataset_id").orderBy(F.round("z", 12).desc_nulls_last(), F.col("gene_id"))
    g = g.withColumn("r", F.row_number().over(w))
    return g.select("dataset_id", "gene_id", "z", (F.col("z").isNotNull() & (F.col("r") <= n_top)).alias("hvg"))


def cluster_composition(observations: DataFrame) -> DataFrame:
    """``(dataset_id, cell_type, batch, cells, share)`` of labelled observations."""
    o = observations.distinct().where(F.col("cell_type").isNotNull())
    g = o.groupBy("dataset_id", "cell_type", "batch").agg(F.count("*").alias("cells"))
    tot = F.sum("cells").over(Window.partitionBy("dataset_id", "cell_type"))
    return g.select("dataset_id", "cell_type", "batch", "cells", (F.col("cells") / tot).alias("share"))


def _group_tables(norm: DataFrame, observations: DataFrame):
    """Per-group sums of present values, group sizes and the gene × group grid per dataset."""
    lab = labelled_observations(observations)
    v = norm.join(lab, ["dataset_id", "observation_id"])
    x = F.col("value")
    ingrp = v.groupBy("dataset_id", "cell_type", "gene_id").agg(
        F.sum(x).alias("s_in"), F.sum(x * x).alias("ss_in"), F.count_if(x > 0).alias("pos_in"),
        F.sum(F.expm1(x)).alias("e_in"))
    tot = ingrp.groupBy("dataset_id", "gene_id").agg(
        F.sum("s_in").alias("s_all"), F.sum("ss_in").alias("ss_all"), F.sum("pos_in").alias("pos_all"),
        F.sum("e_in").alias("e_all"))
    sizes = lab.groupBy("dataset_id", "cell_type").agg(F.count("*").alias("n_in"))
    n_lab = lab.groupBy("dataset_id").agg(F.count("*").alias("n_lab"))
    genes_ds = norm.select("dataset_id", "gene_id").distinct()
    grid = genes_ds.join(sizes, "dataset_id")
    j = (grid.join(ingrp, ["dataset_id", "cell_type", "gene_id"], "left")
         .join(tot, ["dataset_id", "gene_id"], "left").join(n_lab, "dataset_id"))
    j = j.fillna(0.0, subset=["s_in", "ss_in", "e_in", "s_all", "ss_all", "e_all"]).fillna(
        0, subset=["pos_in", "pos_all"])
    return j


def group_expression(norm: DataFrame, observations: DataFrame) -> DataFrame:
    """Per dataset, cell type and gene: means and fractions in / out of the group, and log fold change."""
    j = _group_tables(norm, observations)
    n_in = F.col("n_in").cast("double")
    n_out = (F.col("n_lab") - F.col("n_in")).cast("double")
    s_out = F.col("s_all") - F.col("s_in")
    e_out = F.col("e_all") - F.col("e_in")
    pos_out = F.col("pos_all") - F.col("pos_in")
    logfc = F.log2((F.col("e_in") / n_in + 1e-9) / (F.try_divide(e_out, n_out) + 1e-9))
    return j.select("dataset_id", "cell_type", "gene_id",
                    (F.col("s_in") / n_in).alias("mean_in"), F.try_divide(s_out, n_out).alias("mean_out"),
                    (F.col("pos_in") / n_in).alias("frac_in"), F.try_divide(pos_out, n_out).alias("frac_out"),
                    logfc.alias("logfc"))


def rank_genes_ttest(norm: DataFrame, observations: DataFrame) -> DataFrame:
    """``(dataset_id, cell_type, gene_id, t, p, q)``: Welch t of one cell type against the rest."""
    j = _group_tables(norm, observations)
    n1 = F.col("n_in").cast("double")
    n2 = (F.col("n_lab") - F.col("n_in")).cast("double")
    s2 = F.col("s_all") - F.col("s_in")
    ss2 = F.col("ss_all") - F.col("ss_in")
    v1 = sample_variance(F.col("s_in"), F.col("ss_in"), n1)
    v2 = sample_variance(s2, ss2, n2)
    t, dof = welch(F.col("s_in") / n1, v1, n1, F.try_divide(s2, n2), v2, n2)
    valid = (n1 >= 2) & (n2 >= 2) & (v1 > 0) & (v2 > 0)
    out = j.select("dataset_id", "cell_type", "gene_id", F.when(valid, t).alias("t"), F.when(valid, dof).alias("dof"))
    out = out.withColumn("p", F.when(F.col("t").isNotNull(), nan_to_null(t_pvalue("t", "dof"))))
    return bh_adjust(out, "p", ["dataset_id", "cell_type"]).select("dataset_id", "cell_type", "gene_id", "t", "p", "q")


def rank_genes_wilcoxon(norm: DataFrame, observations: DataFrame) -> DataFrame:
    """``(dataset_id, cell_type, gene_id, z, p, q)``: rank-sum z of one cell type against all other cells.

    Absent pairs are zeros and form one tie block whose average rank is
    ``(n0 + 1) / 2``; only the positive values are sorted, per dataset and gene.
    The result has a row for every gene and cell type, far more than there are
    genes, so a gene's sums stay together until all else is joined.
    """
    lab = labelled_observations(observations)
    v = norm.join(lab, ["dataset_id", "observation_id"]).where(F.col("value") > 0)
    v = average_rank(v, ["dataset_id", "gene_id"], "value", "r")
    rs = v.groupBy("dataset_id", "cell_type", "gene_id").agg(F.sum("r").alias("rsum"), F.count("*").alias("nz_in"))
    found = rs.groupBy("dataset_id", "gene_id").agg(F.sum("nz_in").alias("nnz"), F.map_from_entries(
        F.collect_list(F.struct("cell_type", F.struct("rsum", "nz_in")))).alias("sums"))
    sizes = (lab.groupBy("dataset_id", "cell_type").agg(F.count("*").alias("n_in"))
             .withColumn("N", F.sum("n_in").over(Window.partitionBy("dataset_id"))))
    j = (norm.select("dataset_id", "gene_id").distinct().join(found, ["dataset_id", "gene_id"], "left")
         .join(sizes, "dataset_id").withColumn("own", F.try_element_at("sums", F.col("cell_type")))
         .select("dataset_id", "cell_type", "gene_id", "n_in", "N", "nnz", "own.rsum", "own.nz_in")
         .fillna(0, subset=["nz_in", "nnz"]).fillna(0.0, subset=["rsum"]))
    n0 = (F.col("N") - F.col("nnz")).cast("double")
    n1 = F.col("n_in").cast("double")
    n2 = (F.col("N") - F.col("n_in")).cast("double")
    R = F.col("rsum") + F.col("nz_in") * n0 + (n1 - F.col("nz_in")) * (n0 + 1) / 2.0
    sd = F.sqrt(n1 * n2 * (n1 + n2 + 1) / 12.0)
    z = F.when(sd > 0, (R - n1 * (n1 + n2 + 1) / 2.0) / sd)
    out = j.select("dataset_id", "cell_type", "gene_id", z.alias("z"))
    out = out.withColumn("p", F.when(F.col("z").isNotNull(), nan_to_null(normal_pvalue("z"))))
    return bh_adjust(out, "p", ["dataset_id", "cell_type"]).select("dataset_id", "cell_type", "gene_id", "z", "p", "q")


def top_markers(wilcoxon: DataFrame, expression: DataFrame, n: int = 100, max_q: float = 0.05,
                min_logfc: float = 0.0, min_frac_in: float = 0.25, max_frac_out: float = 0.5) -> DataFrame:
    """``(dataset_id, cell_type, rank, gene_id, z)``: strongest passing markers per cell type."""
    j = wilcoxon.join(expression, ["dataset_id", "cell_type", "gene_id"])
    keep = ((F.col("q") <= max_q) & (F.col("logfc") >= min_logfc) & (F.col("frac_in") >= min_frac_in)
            & (F.col("frac_out") <= max_frac_out))
    j = j.where(F.coalesce(keep, F.lit(False)))
    w = Window.partitionBy("dataset_id", "cell_type").orderBy(F.round("z", 12).desc(), F.col("gene_id"))
    return (j.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select("dataset_id", "cell_type", F.col("rank").cast("int"), "gene_id", "z"))


def collapse_duplicate_features(counts: DataFrame, genes: DataFrame) -> DataFrame:
    """``(dataset_id, observation_id, symbol, count, ids)``: gene ids sharing a symbol summed."""
    c = unique_counts(counts.select("dataset_id", "observation_id", "gene_id", "count"))
    g = F.broadcast(genes.select("gene_id", "gene_name"))
    j = c.join(g, "gene_id", "left").withColumn("symbol", F.coalesce("gene_name", "gene_id"))
    return j.groupBy("dataset_id", "observation_id", "symbol").agg(
        F.sum("count").alias("count"), F.count_distinct("gene_id").alias("ids"))


def shared_features(counts: DataFrame, observations: DataFrame) -> DataFrame:
    """``(dataset_id, gene_id)`` measured in every batch of the dataset."""
    obs = observations.where(F.col("batch").isNotNull()).select("dataset_id", "observation_id", "batch").distinct()
    n_b = obs.groupBy("dataset_id").agg(F.count_distinct("batch").alias("nb"))
    c = present_counts(counts).select("dataset_id", "observation_id", "gene_id")
    per = c.join(obs, ["dataset_id", "observation_id"]).groupBy("dataset_id", "gene_id").agg(
        F.count_distinct("batch").alias("b"))
    return per.join(n_b, "dataset_id").where(F.col("b") == F.col("nb")).select("dataset_id", "gene_id")


def dataset_size_flag(observations: DataFrame, threshold: int = 250_000) -> DataFrame:
    """``(dataset_id, cells, large)``: datasets with more than ``threshold`` cells."""
    g = observations.groupBy("dataset_id").agg(F.count_distinct("observation_id").alias("cells"))
    return g.withColumn("large", F.col("cells") > threshold)


# Reference SQL (DuckDB, tables as views) stating what the cell jobs return.
_PRESENT_SQL = "SELECT DISTINCT dataset_id, observation_id, gene_id, count FROM gene_counts WHERE count IS NOT NULL"

CELL_QC_SQL = """
WITH k AS (SELECT DISTINCT dataset_id, observation_id FROM gene_counts WHERE contains(observation_id, '-')),
c AS (SELECT DISTINCT dataset_id, observation_id, gene_id, count FROM gene_counts
      WHERE contains(observation_id, '-') AND count IS NOT NULL),
j AS (SELECT c.*, starts_with(g.gene_name, 'MT-') AS mito,
             starts_with(g.gene_name, 'RPS') OR starts_with(g.gene_name, 'RPL') AS ribo,
             starts_with(g.gene_name, 'HB') AS hb
      FROM c LEFT JOIN genes g USING (gene_id)),
a AS (SELECT dataset_id, observation_id, sum(count) AS total,
             count(DISTINCT gene_id) FILTER (WHERE count > 0) AS genes,
             sum(CASE WHEN mito THEN count ELSE 0 END) AS m, sum(CASE WHEN ribo THEN count ELSE 0 END) AS r,
             sum(CASE WHEN hb THEN count ELSE 0 END) AS h
      FROM j GROUP BY ALL)
SELECT k.dataset_id, k.observation_id, coalesce(total, 0) AS total, coalesce(genes, 0) AS genes,
       CASE WHEN coalesce(total, 0) <> 0 THEN 100 * m / total END AS pct_mito,
       CASE WHEN coalesce(total, 0) <> 0 THEN 100 * r / total END AS pct_ribo,
       CASE WHEN coalesce(total, 0) <> 0 THEN 100 * h / total END AS pct_hb
FROM k LEFT JOIN a USING (dataset_id, observation_id)
"""

GENE_QC_SQL = """
WITH c AS (SELECT DISTINCT dataset_id, observation_id, gene_id, count FROM gene_counts),
n AS (SELECT dataset_id, count(DISTINCT observation_id) AS n FROM c GROUP BY ALL),
g AS (SELECT dataset_id, gene_id, count(*) FILTER (WHERE count > 0) AS expressing,
             sum(coalesce(count, 0)) AS total, sum(coalesce(count, 0) ^ 2) AS ss FROM c GROUP BY ALL)
SELECT dataset_id, gene_id, expressing, total, total / n AS mean,
       CASE WHEN n > 1 THEN greatest((ss - total * total / n) / (n - 1), 0) END AS variance,
       1 - expressing / n AS dropout
FROM g JOIN n USING (dataset_id)
"""

FILTER_GENES_SQL = f"""
SELECT dataset_id, gene_id, count(DISTINCT observation_id) FILTER (WHERE count > 0) AS cells, sum(count) AS total
FROM ({_PRESENT_SQL}) GROUP BY ALL
HAVING count(DISTINCT observation_id) FILTER (WHERE count > 0) >= 1 AND sum(count) >= 1
"""

LOG_NORMALIZE_SQL = f"""
WITH c AS ({_PRESENT_SQL}),
t AS (SELECT dataset_id, observation_id, sum(count) AS total FROM c GROUP BY ALL),
m AS (SELECT dataset_id, quantile_cont(total, 0.5) AS target FROM t GROUP BY ALL)
SELECT dataset_id, observation_id, gene_id,
       CASE WHEN total <> 0 THEN ln(1 + count * target / total) ELSE 0 END AS value
FROM c JOIN t USING (dataset_id, observation_id) JOIN m USING (dataset_id)
"""

PSEUDOBULK_SQL = f"""
WITH o AS (SELECT DISTINCT dataset_id, observation_id, sample, cell_type FROM observations WHERE cell_type IS NOT NULL),
s AS (SELECT dataset_id, sample, cell_type, count(DISTINCT observation_id) AS cells FROM o GROUP BY ALL
      HAVING count(DISTINCT observation_id) >= 5)
SELECT dataset_id, sample, cell_type, gene_id, sum(count) AS count, any_value(cells) AS cells
FROM ({_PRESENT_SQL}) c JOIN o USING (dataset_id, observation_id) JOIN s USING (dataset_id, sample, cell_type)
GROUP BY dataset_id, sample, cell_type, gene_id
"""

CLUSTER_COMPOSITION_SQL = """
WITH g AS (SELECT dataset_id, cell_type, batch, count(*) AS cells
           FROM (SELECT DISTINCT * FROM observations) WHERE cell_type IS NOT NULL GROUP BY ALL)
SELECT dataset_id, cell_type, batch, cells, cells / sum(cells) OVER (PARTITION BY dataset_id, cell_type) AS share
FROM g
"""

COLLAPSE_DUPLICATE_FEATURES_SQL = """
SELECT dataset_id, observation_id, coalesce(g.gene_name, c.gene_id) AS symbol, sum(count) AS count,
       count(DISTINCT c.gene_id) AS ids
FROM (SELECT DISTINCT dataset_id, observation_id, gene_id, count FROM gene_counts) c
LEFT JOIN genes g USING (gene_id) GROUP BY ALL
"""

SHARED_FEATURES_SQL = f"""
WITH o AS (SELECT DISTINCT dataset_id, observation_id, batch FROM observations WHERE batch IS NOT NULL),
nb AS (SELECT dataset_id, count(DISTINCT batch) AS nb FROM o GROUP BY ALL),
p AS (SELECT c.dataset_id, c.gene_id, count(DISTINCT o.batch) AS b
      FROM ({_PRESENT_SQL}) c JOIN o USING (dataset_id, observation_id) GROUP BY ALL)
SELECT dataset_id, gene_id FROM p JOIN nb USING (dataset_id) WHERE b = nb
"""

DATASET_SIZE_FLAG_SQL = """
SELECT dataset_id, count(DISTINCT observation_id) AS cells, count(DISTINCT observation_id) > 250000 AS large
FROM observations GROUP BY ALL
"""
