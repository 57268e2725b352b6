"""Bulk abundance jobs over the long sparse count table.

Counts arrive as ``(dataset_id, observation_id, gene_id, count, eff_length)``
with zeros mostly absent and exact repeated rows.  Every job works on the long
form: aggregates are grouped by dataset and gene or dataset and observation
(partially combined before the shuffle), and "every observation" conditions
compare a per-gene count against the per-dataset observation count instead of
densifying the matrix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from helixframe.functions.stats import sample_variance
from helixframe.sources.tables import write_by

BULK_PIPELINES = ["bulk_rna", "diff_abundance"]


def unique_counts(counts: DataFrame) -> DataFrame:
    """Exact repeated rows counted once."""
    return counts.distinct()


def bulk_datasets(requests: DataFrame, pipelines=None) -> DataFrame:
    pipes = pipelines or BULK_PIPELINES
    return requests.where(F.col("pipeline").isin(*pipes)).select(F.col("request_id").alias("dataset_id"))


def restrict(counts: DataFrame, datasets: DataFrame) -> DataFrame:
    """Counts of the given datasets (a semi join on the small dataset list)."""
    return counts.join(datasets, "dataset_id", "left_semi")


def log2_values(counts: DataFrame) -> DataFrame:
    """``(dataset_id, observation_id, gene_id, value)`` = log2(count + 1), nulls dropped."""
    c = unique_counts(counts.select("dataset_id", "observation_id", "gene_id", "count"))
    return c.where(F.col("count").isNotNull()).select(
        "dataset_id", "observation_id", "gene_id", F.log2(F.col("count") + 1).alias("value"))


def complete_genes(values: DataFrame, all_obs: DataFrame, positive: bool = False) -> DataFrame:
    """``(dataset_id, gene_id)`` with a (positive) non-null value in every observation of the dataset."""
    n_obs = all_obs.groupBy("dataset_id").agg(F.countDistinct("observation_id").alias("n_obs"))
    v = values.where(F.col("value").isNotNull())
    if positive:
        v = v.where(F.col("value") > 0)
    per_gene = v.groupBy("dataset_id", "gene_id").agg(F.countDistinct("observation_id").alias("n"))
    return per_gene.join(n_obs, "dataset_id").where(F.col("n") == F.col("n_obs")).select("dataset_id", "gene_id")


def filter_features_abundance(counts: DataFrame, requests: DataFrame, min_abundance: float = 1.0,
                              min_samples: int = 1, min_proportion: float | None = None) -> DataFrame:
    """``(dataset_id, gene_id, passing)``: features with enough observations at the minimum abundance.

    With ``min_proportion`` the needed count is that share of the dataset's observations.
    """
    c = unique_counts(restrict(counts, bulk_datasets(requests)).select("dataset_id", "observation_id", "gene_id", "count"))
    passing = (c.where(F.col("count") >= min_abundance).groupBy("dataset_id", "gene_id")
               .agg(F.countDistinct("observation_id").alias("passing")))
    if min_proportion is None:
        return passing.where(F.col("passing") >= min_samples)
    n_obs = c.groupBy("dataset_id").agg(F.countDistinct("observation_id").alias("n_obs"))
    return (passing.join(n_obs, "dataset_id").where(F.col("passing") >= F.col("n_obs") * min_proportion)
            .select("dataset_id", "gene_id", "passing"))


def size_factors(counts: DataFrame, requests: DataFrame) -> DataFrame:
    """``(dataset_id, observation_id, factor, genes_used)``: median-of-ratios size factors."""
    c = unique_counts(restrict(counts, bulk_datasets(requests)).select("dataset_id", "observation_id", "gene_id", "count"))
    obs = c.select("dataset_id", "observation_id").distinct()
    vals = c.select("dataset_id", "observation_id", "gene_id", F.col("count").alias("value"))
    used = complete_genes(vals, obs, positive=True)
    uc = vals.join(used, ["dataset_id", "gene_id"])
    gm = uc.groupBy("dataset_id", "gene_id").agg(F.exp(F.avg(F.log("value"))).alias("G"))
    ratios = uc.join(gm, ["dataset_id", "gene_id"]).select(
        "dataset_id", "observation_id", (F.col("value") / F.col("G")).alias("r"))
    f = ratios.groupBy("dataset_id", "observation_id").agg(F.percentile("r", 0.5).alias("factor"))
    n_used = used.groupBy("dataset_id").agg(F.count("*").alias("genes_used"))
    return (obs.join(f, ["dataset_id", "observation_id"], "left").join(n_used, "dataset_id", "left")
            .select("dataset_id", "observation_id", "factor",
                    F.coalesce("genes_used", F.lit(0)).cast("bigint").alias("genes_used")))


def length_offsets(counts: DataFrame, requests: DataFrame) -> DataFrame:
    """``(dataset_id, observation_id, gene_id, offset, corrected)``: length factors with geometric mean 1."""
    c = unique_counts(restrict(counts, bulk_datasets(requests, ["bulk_rna"])))
    lens = c.where(F.col("eff_length").isNotNull() & (F.col("eff_length") > 0))
    gm = lens.groupBy("dataset_id", "gene_id").agg(F.exp(F.avg(F.log("eff_length"))).alias("gm"))
    rows = lens.where(F.col("count").isNotNull()).join(gm, ["dataset_id", "gene_id"])
    offset = F.col("eff_length") / F.col("gm")
    return rows.select("dataset_id", "observation_id", "gene_id", offset.alias("offset"),
                       (F.col("count") / offset).alias("corrected"))


def median_normalize(counts: DataFrame) -> DataFrame:
    """``(dataset_id, observation_id, gene_id, value)``: count divided by its observation's median."""
    c = unique_counts(counts.select("dataset_id", "observation_id", "gene_id", "count")).where(F.col("count").isNotNull())
    med = c.groupBy("dataset_id", "observation_id").agg(F.percentile("count", 0.5).alias("med"))
    return c.join(med, ["dataset_id", "observation_id"]).select(
        "dataset_id", "observation_id", "gene_id",
        F.when(F.col("med") != 0, F.col("count") / F.col("med")).alias("value"))


def quantile_normalize(counts: DataFrame) -> DataFrame:
    """``(dataset_id, observation_id, gene_id, value)``: every observation gets the mean rank distribution."""
    c = unique_counts(counts.select("dataset_id", "observation_id", "gene_id", "count"))
    obs = c.select("dataset_id", "observation_id").distinct()
    vals = c.select("dataset_id", "observation_id", "gene_id", F.col("count").alias("value"))
    used = complete_genes(vals, obs)
    u = vals.where(F.col("value").isNotNull()).join(used, ["dataset_id", "gene_id"])
    w = Window.partitionBy("dataset_id", "observation_id").orderBy("value", "gene_id")
    ranked = u.withColumn("r", F.row_number().over(w))
    means = ranked.groupBy("dataset_id", "r").agg(F.avg("value").alias("qvalue"))
    return ranked.join(means, ["dataset_id", "r"]).select(
        "dataset_id", "observation_id", "gene_id", F.col("qvalue").alias("value"))


def top_n_variable(counts: DataFrame, n: int = 500) -> DataFrame:
    """``(dataset_id, rank, gene_id, variance)``: the ``n`` most variable genes on log counts."""
    v = log2_values(counts)
    g = v.groupBy("dataset_id", "gene_id").agg(F.var_samp("value").alias("variance"), F.count("value").alias("k"))
    g = g.where(F.col("k") >= 2)
    # Order on the value rounded to 12 places so equal variances tie exactly and break by gene id.
    w = Window.partitionBy("dataset_id").orderBy(F.round("variance", 12).desc(), F.col("gene_id"))
    return (g.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select("dataset_id", F.col("rank").cast("int"), "gene_id", "variance"))


def observation_totals(counts: DataFrame) -> DataFrame:
    c = unique_counts(counts.select("dataset_id", "observation_id", "gene_id", "count"))
    return c.groupBy("dataset_id", "observation_id").agg(F.sum("count").alias("total"))


def whisker_outliers(counts: DataFrame, k: float = 1.5) -> DataFrame:
    """``(dataset_id, observation_id, total, outlier)``: totals outside the quartile whiskers."""
    t = observation_totals(counts).withColumn("total", F.coalesce("total", F.lit(0.0)))
    q = t.groupBy("dataset_id").agg(F.percentile("total", 0.25).alias("q1"), F.percentile("total", 0.75).alias("q3"))
    j = t.join(q, "dataset_id")
    iqr = F.col("q3") - F.col("q1")
    out = (F.col("total") < F.col("q1") - k * iqr) | (F.col("total") > F.col("q3") + k * iqr)
    return j.select("dataset_id", "observation_id", "total", out.alias("outlier"))


def missing_value_profile(counts: DataFrame) -> DataFrame:
    """``(dataset_id, observation_id, rows, missing, share)`` of null counts."""
    c = unique_counts(counts.select("dataset_id", "observation_id", "gene_id", "count"))
    g = c.groupBy("dataset_id", "observation_id").agg(
        F.count("*").alias("rows"), F.count_if(F.col("count").isNull()).alias("missing"))
    return g.withColumn("share", F.col("missing") / F.col("rows"))


def biotype_share(counts: DataFrame, genes: DataFrame) -> DataFrame:
    """``(dataset_id, observation_id, biotype, share)`` of counts per gene biotype."""
    c = unique_counts(counts.select("dataset_id", "observation_id", "gene_id", "count")).where(F.col("count").isNotNull())
    g = F.broadcast(genes.select("gene_id", "biotype"))
    per = (c.join(g, "gene_id", "left").groupBy("dataset_id", "observation_id", "biotype")
           .agg(F.sum("count").alias("s")))
    tot = F.sum("s").over(Window.partitionBy("dataset_id", "observation_id"))
    return per.select("dataset_id", "observation_id", "biotype",
                      F.when(tot != 0, F.col("s") / tot).alias("share"))


def bulk_quant_merge(counts: DataFrame, requests: DataFrame) -> DataFrame:
    """``(dataset_id, gene_id, observation_id, count, length, complete_pair)`` of bulk RNA runs."""
    c = unique_counts(restrict(counts, bulk_datasets(requests, ["bulk_rna"])))
    g = c.groupBy("dataset_id", "gene_id", "observation_id").agg(
        F.sum("count").alias("count"), F.avg("eff_length").alias("length"))
    return g.withColumn("complete_pair", F.col("count").isNotNull() & F.col("length").isNotNull())


def write_quant_tables(merged: DataFrame, folder: str) -> None:
    """Write ``folder/counts`` and ``folder/lengths``, which hold the same keys, by dataset."""
    for name, value in (("counts", "count"), ("lengths", "length")):
        write_by(merged.select("dataset_id", "gene_id", "observation_id", value), "dataset_id", f"{folder}/{name}")


def _rank_avg(df: DataFrame, part: list[str], value: str, out: str) -> DataFrame:
    """Average rank (1-based, ties share the mean of their positions) within ``part``."""
    w = Window.partitionBy(*part).orderBy(value)
    ties = Window.partitionBy(*part, value)
    return df.withColumn(out, F.rank().over(w) + (F.count("*").over(ties) - 1) / 2.0)


def correlation_matrix(counts: DataFrame, requests: DataFrame) -> DataFrame:
    """``(dataset_id, a, b, rho)``: Spearman correlation of every ordered observation pair.

    Genes count for a pair when both observations have a non-null value, so
    ranks are taken within each pair over its shared genes.  Pairs are built by
    a self join on ``(dataset_id, gene_id)``; bulk studies have few observations,
    and the pair table is the size of the output times the genes.
    """
    c = unique_counts(restrict(counts, bulk_datasets(requests)).select("dataset_id", "observation_id", "gene_id", "count"))
    v = c.where(F.col("count").isNotNull())
    a = v.select("dataset_id", "gene_id", F.col("observation_id").alias("a"), F.col("count").alias("x"))
    b = v.select("dataset_id", "gene_id", F.col("observation_id").alias("b"), F.col("count").alias("y"))
    pairs = a.join(b, ["dataset_id", "gene_id"]).where(F.col("a") < F.col("b"))
    pairs = _rank_avg(pairs, ["dataset_id", "a", "b"], "x", "rx")
    pairs = _rank_avg(pairs, ["dataset_id", "a", "b"], "y", "ry")
    g = pairs.groupBy("dataset_id", "a", "b").agg(F.count("*").alias("n"), F.corr("rx", "ry").alias("rho"),
                                                   F.stddev_pop("rx").alias("sx"), F.stddev_pop("ry").alias("sy"))
    rho = F.when((F.col("n") >= 3) & (F.col("sx") > 0) & (F.col("sy") > 0), F.col("rho"))
    half = g.select("dataset_id", "a", "b", rho.alias("rho"))
    obs = c.select("dataset_id", F.col("observation_id").alias("a")).distinct()
    diag = obs.select("dataset_id", "a", F.col("a").alias("b"), F.lit(1.0).alias("rho"))
    mirror = half.select("dataset_id", F.col("b").alias("a"), F.col("a").alias("b"), "rho")
    return half.unionByName(mirror).unionByName(diag)


def sample_distance(counts: DataFrame, requests: DataFrame) -> DataFrame:
    """``(dataset_id, a, b, distance)``: Euclidean distance on log counts over complete genes."""
    v = log2_values(restrict(counts, bulk_datasets(requests)))
    obs = unique_counts(restrict(counts, bulk_datasets(requests)).select("dataset_id", "observation_id"))
    used = complete_genes(v, obs)
    u = v.join(used, ["dataset_id", "gene_id"])
    a = u.select("dataset_id", "gene_id", F.col("observation_id").alias("a"), F.col("value").alias("x"))
    b = u.select("dataset_id", "gene_id", F.col("observation_id").alias("b"), F.col("value").alias("y"))
    p = a.join(b, ["dataset_id", "gene_id"]).where(F.col("a") < F.col("b"))
    return p.groupBy("dataset_id", "a", "b").agg(F.sqrt(F.sum((F.col("x") - F.col("y")) ** 2)).alias("distance"))


def variance_stabilise(counts: DataFrame, requests: DataFrame) -> DataFrame:
    """``(dataset_id, observation_id, gene_id, value, a0, a1)``: parametric variance-stabilising transform.

    Counts are scaled by median-of-ratios size factors; per gene the moment
    dispersion (var − mean) / mean² is fitted against the trend a1/mean + a0 by
    least squares (closed form from five sums per dataset), and the matching
    closed-form transform is applied to every normalised count.  Absent pairs
    are zeros; only present pairs are returned.
    """
    c = unique_counts(restrict(counts, bulk_datasets(requests)).select("dataset_id", "observation_id", "gene_id", "count"))
    c = c.where(F.col("count").isNotNull())
    sf = size_factors(counts, requests).where(F.col("factor").isNotNull() & (F.col("factor") > 0))
    q = c.join(sf.select("dataset_id", "observation_id", "factor"), ["dataset_id", "observation_id"]).select(
        "dataset_id", "observation_id", "gene_id", (F.col("count") / F.col("factor")).alias("q"))
    n_obs = sf.groupBy("dataset_id").agg(F.count("*").alias("n"))
    g = (q.groupBy("dataset_id", "gene_id").agg(F.sum("q").alias("s"), F.sum(F.col("q") ** 2).alias("ss"))
         .join(n_obs, "dataset_id"))
    mean = F.col("s") / F.col("n")
    var = sample_variance(F.col("s"), F.col("ss"), F.col("n"))
    g = g.select("dataset_id", mean.alias("mu"), var.alias("v")).where((F.col("mu") > 0) & F.col("v").isNotNull())
    g = g.select("dataset_id", (1.0 / F.col("mu")).alias("x"),
                 ((F.col("v") - F.col("mu")) / (F.col("mu") ** 2)).alias("y"))
    fit = g.groupBy("dataset_id").agg(F.regr_slope("y", "x").alias("a1"), F.regr_intercept("y", "x").alias("a0"))
    fit = fit.select("dataset_id", F.greatest(F.coalesce("a0", F.lit(1e-8)), F.lit(1e-8)).alias("a0"),
                     F.greatest(F.coalesce("a1", F.lit(0.0)), F.lit(0.0)).alias("a1"))
    j = q.join(F.broadcast(fit), "dataset_id")
    a0, a1, qq = F.col("a0"), F.col("a1"), F.col("q")
    vst = F.log2((1 + a1 + 2 * a0 * qq + 2 * F.sqrt(a0 * qq * (1 + a1 + a0 * qq))) / (4 * a0))
    return j.select("dataset_id", "observation_id", "gene_id", vst.alias("value"), "a0", "a1")


# Reference SQL (DuckDB, tables as views) stating what the bulk jobs return.
_UNIQUE_COUNTS_SQL = "SELECT DISTINCT dataset_id, observation_id, gene_id, count, eff_length FROM gene_counts"
_BULK_SQL = "SELECT request_id AS dataset_id FROM run_requests WHERE pipeline IN ('bulk_rna', 'diff_abundance')"

FILTER_FEATURES_ABUNDANCE_SQL = f"""
SELECT dataset_id, gene_id, count(DISTINCT observation_id) AS passing
FROM ({_UNIQUE_COUNTS_SQL}) WHERE count >= 1 AND dataset_id IN ({_BULK_SQL})
GROUP BY dataset_id, gene_id HAVING count(DISTINCT observation_id) >= 1
"""

SIZE_FACTORS_SQL = f"""
WITH c AS (SELECT * FROM ({_UNIQUE_COUNTS_SQL}) WHERE dataset_id IN ({_BULK_SQL})),
obs AS (SELECT DISTINCT dataset_id, observation_id FROM c),
nobs AS (SELECT dataset_id, count(*) AS n FROM obs GROUP BY dataset_id),
used AS (SELECT c.dataset_id, gene_id FROM c JOIN nobs USING (dataset_id) WHERE count > 0
         GROUP BY c.dataset_id, gene_id, n HAVING count(DISTINCT observation_id) = n),
gm AS (SELECT c.dataset_id, c.gene_id, exp(avg(ln(count))) AS g FROM c JOIN used USING (dataset_id, gene_id)
       GROUP BY c.dataset_id, c.gene_id),
f AS (SELECT c.dataset_id, c.observation_id, quantile_cont(count / g, 0.5) AS factor
      FROM c JOIN gm USING (dataset_id, gene_id) GROUP BY c.dataset_id, c.observation_id),
nu AS (SELECT dataset_id, count(*) AS genes_used FROM used GROUP BY dataset_id)
SELECT obs.dataset_id, obs.observation_id, f.factor, coalesce(nu.genes_used, 0) AS genes_used
FROM obs LEFT JOIN f USING (dataset_id, observation_id) LEFT JOIN nu USING (dataset_id)
"""

MEDIAN_NORMALIZE_SQL = f"""
WITH c AS (SELECT * FROM ({_UNIQUE_COUNTS_SQL}) WHERE count IS NOT NULL),
m AS (SELECT dataset_id, observation_id, quantile_cont(count, 0.5) AS med FROM c GROUP BY ALL)
SELECT dataset_id, observation_id, gene_id, CASE WHEN med <> 0 THEN count / med END AS value
FROM c JOIN m USING (dataset_id, observation_id)
"""

TOP_N_VARIABLE_SQL = f"""
WITH g AS (SELECT dataset_id, gene_id, var_samp(log2(count + 1)) AS variance
           FROM ({_UNIQUE_COUNTS_SQL}) WHERE count IS NOT NULL GROUP BY ALL HAVING count(*) >= 2),
r AS (SELECT *, row_number() OVER (PARTITION BY dataset_id ORDER BY round(variance, 12) DESC, gene_id) AS rk FROM g)
SELECT dataset_id, CAST(rk AS INTEGER) AS rank, gene_id, variance FROM r WHERE rk <= 500
"""

WHISKER_OUTLIERS_SQL = f"""
WITH t AS (SELECT dataset_id, observation_id, coalesce(sum(count), 0) AS total FROM ({_UNIQUE_COUNTS_SQL}) GROUP BY ALL),
q AS (SELECT dataset_id, quantile_cont(total, 0.25) AS q1, quantile_cont(total, 0.75) AS q3 FROM t GROUP BY ALL)
SELECT dataset_id, observation_id, total,
       total < q1 - 1.5 * (q3 - q1) OR total > q3 + 1.5 * (q3 - q1) AS outlier
FROM t JOIN q USING (dataset_id)
"""

MISSING_VALUE_PROFILE_SQL = f"""
SELECT dataset_id, observation_id, count(*) AS rows, count(*) FILTER (WHERE count IS NULL) AS missing,
       count(*) FILTER (WHERE count IS NULL) / count(*) AS share
FROM ({_UNIQUE_COUNTS_SQL}) GROUP BY ALL
"""

BIOTYPE_SHARE_SQL = f"""
WITH c AS (SELECT c.*, g.biotype FROM ({_UNIQUE_COUNTS_SQL}) c LEFT JOIN genes g USING (gene_id)
           WHERE c.count IS NOT NULL),
p AS (SELECT dataset_id, observation_id, biotype, sum(count) AS s FROM c GROUP BY ALL)
SELECT dataset_id, observation_id, biotype,
       CASE WHEN sum(s) OVER w <> 0 THEN s / sum(s) OVER w END AS share
FROM p WINDOW w AS (PARTITION BY dataset_id, observation_id)
"""

BULK_QUANT_MERGE_SQL = f"""
SELECT dataset_id, gene_id, observation_id, sum(count) AS count, avg(eff_length) AS length,
       sum(count) IS NOT NULL AND avg(eff_length) IS NOT NULL AS complete_pair
FROM ({_UNIQUE_COUNTS_SQL})
WHERE dataset_id IN (SELECT request_id FROM run_requests WHERE pipeline = 'bulk_rna')
GROUP BY ALL
"""


# Reference SQL (DuckDB): quantile normalisation over genes counted in every observation of a dataset.
QUANTILE_NORMALIZE_SQL = """
WITH c AS (SELECT DISTINCT dataset_id, observation_id, gene_id, count FROM gene_counts),
obs AS (SELECT dataset_id, count(DISTINCT observation_id) AS n FROM c GROUP BY dataset_id),
used AS (SELECT c.dataset_id, c.gene_id FROM c JOIN obs USING (dataset_id) WHERE c.count IS NOT NULL
         GROUP BY c.dataset_id, c.gene_id, obs.n HAVING count(DISTINCT c.observation_id) = obs.n),
ranked AS (SELECT c.dataset_id, c.observation_id, c.gene_id, c.count,
                  row_number() OVER (PARTITION BY c.dataset_id, c.observation_id ORDER BY c.count, c.gene_id) AS pos
           FROM c JOIN used USING (dataset_id, gene_id) WHERE c.count IS NOT NULL),
means AS (SELECT dataset_id, pos, avg(count) AS q FROM ranked GROUP BY dataset_id, pos)
SELECT ranked.dataset_id, ranked.observation_id, ranked.gene_id, means.q AS value
FROM ranked JOIN means USING (dataset_id, pos)
"""

# Reference SQL (DuckDB): Euclidean distances between bulk observations on log2(count + 1) of complete genes.
SAMPLE_DISTANCE_SQL = f"""
WITH c AS (SELECT DISTINCT dataset_id, observation_id, gene_id, count FROM gene_counts
           WHERE dataset_id IN ({_BULK_SQL})),
obs AS (SELECT dataset_id, count(DISTINCT observation_id) AS n FROM c GROUP BY dataset_id),
v AS (SELECT dataset_id, observation_id, gene_id, log2(count + 1) AS x FROM c WHERE count IS NOT NULL),
used AS (SELECT v.dataset_id, v.gene_id FROM v JOIN obs USING (dataset_id)
         GROUP BY v.dataset_id, v.gene_id, obs.n HAVING count(DISTINCT v.observation_id) = obs.n)
SELECT a.dataset_id, a.observation_id AS a, b.observation_id AS b, sqrt(sum((a.x - b.x) * (a.x - b.x))) AS distance
FROM v a JOIN used u ON a.dataset_id = u.dataset_id AND a.gene_id = u.gene_id
JOIN v b ON b.dataset_id = a.dataset_id AND b.gene_id = a.gene_id AND a.observation_id < b.observation_id
GROUP BY a.dataset_id, a.observation_id, b.observation_id
"""
