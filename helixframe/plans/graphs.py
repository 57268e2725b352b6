"""Named queries over a table folder: embeddings, neighbour graphs and the end-to-end pipelines."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helixframe.operators import bulk, cells, differential as diff, doublets, embedding as emb, harmonize, spatial
from helixframe.session import cut_lineage
from helixframe.sources import catalog as cat
from helixframe.sources.tables import Tables


def _scores(spark: SparkSession, root: str) -> DataFrame:
    norm = cut_lineage(cells.log_normalize(Tables(spark, root).gene_counts))
    hvg = cells.highly_variable_genes(norm)
    # Scores feed several joins; checkpointing them runs the decomposition once.
    return cut_lineage(emb.pca_scores(norm, hvg))


def pca(spark: SparkSession, root: str) -> DataFrame:
    norm = cut_lineage(cells.log_normalize(Tables(spark, root).gene_counts))
    return emb.pca(norm, cells.highly_variable_genes(norm))


def knn_graph(spark: SparkSession, root: str) -> DataFrame:
    return emb.knn_graph(_scores(spark, root))


def label_transfer(spark: SparkSession, root: str) -> DataFrame:
    return emb.label_transfer(_scores(spark, root), Tables(spark, root).observations)


def mutual_neighbors(spark: SparkSession, root: str) -> DataFrame:
    return emb.mutual_neighbors(_scores(spark, root), Tables(spark, root).observations)


def annotate_by_reference(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return emb.annotate_by_reference(cells.log_normalize(t.gene_counts), t.observations)


def _resolutions(spark: SparkSession, root: str) -> list[float]:
    """Clustering resolutions from the catalogue default (a small, fixed-size lookup)."""
    d = (cat.config_defaults(Tables(spark, root).catalog)
         .where(F.col("name") == "clustering_resolutions").select("value").limit(1).collect())
    return emb.resolution_list(d[0]["value"]) if d and d[0]["value"] else [1.0]


def graph_clusters(spark: SparkSession, root: str) -> DataFrame:
    edges = cut_lineage(emb.knn_graph(_scores(spark, root)))
    return emb.graph_clusters(edges, _resolutions(spark, root))


def pca_variable_association(spark: SparkSession, root: str) -> DataFrame:
    return emb.pca_variable_association(_scores(spark, root), Tables(spark, root).observations)


def differential_abundance(spark: SparkSession, root: str) -> DataFrame:
    """Filter features, test each contrast, adjust, keep significant rows and name the genes."""
    t = Tables(spark, root)
    kept_features = bulk.filter_features_abundance(t.gene_counts, t.run_requests).select("dataset_id", "gene_id")
    counts = t.gene_counts.join(kept_features, ["dataset_id", "gene_id"], "left_semi")
    res = diff.contrast_welch_test(counts, t.sheet_lines, t.run_requests)
    kept = diff.filter_diff_table(res)
    named = diff.annotate_features(kept, t.genes)
    return kept.join(named, ["dataset_id", "contrast", "gene_id"])


def cell_downstream_analysis(spark: SparkSession, root: str) -> DataFrame:
    """QC filter, normalise, variable genes, PCA, kNN graph, clusters and cluster markers per dataset.

    Returns the top markers of every cluster at each configured resolution.
    """
    t = Tables(spark, root)
    qc = cells.cell_qc(t.gene_counts, t.genes)
    keep = cells.filter_cells(qc).where("keep").select("dataset_id", "observation_id")
    counts = t.gene_counts.join(keep, ["dataset_id", "observation_id"], "left_semi")
    norm = cut_lineage(cells.log_normalize(counts))
    hvg = cells.highly_variable_genes(norm)
    scores = cut_lineage(emb.pca_scores(norm, hvg))
    edges = cut_lineage(emb.knn_graph(scores))
    clusters = cut_lineage(emb.graph_clusters(edges, _resolutions(spark, root)))
    found = []
    for resolution in _resolutions(spark, root):
        named = clusters.where(F.col("resolution") == resolution).select(
            "dataset_id", "observation_id", F.concat(F.lit("cluster_"), F.col("cluster").cast("string")).alias("cell_type"))
        top = cells.top_markers(cells.rank_genes_wilcoxon(norm, named), cells.group_expression(norm, named))
        found.append(top.withColumnRenamed("cell_type", "cluster").withColumn("resolution", F.lit(resolution)))
    return reduce(DataFrame.unionByName, found)


def spatial_analysis(spark: SparkSession, root: str) -> DataFrame:
    """Spot filtering, normalisation, spatial neighbours and the top spatially variable genes."""
    t = Tables(spark, root)
    kept = spatial.filter_spots(t.gene_counts, t.genes, t.observations).where("keep")
    obs = t.observations.join(kept.select("dataset_id", "observation_id"), ["dataset_id", "observation_id"], "left_semi")
    counts = t.gene_counts.join(kept.select("dataset_id", "observation_id"), ["dataset_id", "observation_id"], "left_semi")
    edges = spatial.spatial_neighbors(obs).cache()
    moran = spatial.spatial_autocorrelation(cells.log_normalize(counts), obs, edges)
    return spatial.top_svgs(moran)


def doublet_score(spark: SparkSession, root: str) -> DataFrame:
    return doublets.doublet_score(Tables(spark, root).gene_counts)


def doublet_vote(spark: SparkSession, root: str) -> DataFrame:
    """Vote of the simulated-neighbour method and the library-size method; one call removes a cell."""
    t = Tables(spark, root)
    sim = doublets.doublet_score(t.gene_counts).select(
        F.lit("simulated_neighbours").alias("method"), "dataset_id", "observation_id", "doublet")
    size = doublets.library_size_calls(t.gene_counts, t.genes).select(
        F.lit("library_size").alias("method"), "dataset_id", "observation_id", "doublet")
    return doublets.doublet_vote(sim.unionByName(size), threshold=1)


def harmonize_embedding(spark: SparkSession, root: str) -> DataFrame:
    return harmonize.harmonize_embedding(_scores(spark, root), Tables(spark, root).observations)
