"""Named queries over a table folder: jobs on reference lists, and reports over whole histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helixframe.operators import annotation_models, cells, embedding as emb, interactions, reports, umi
from helixframe.session import cut_lineage
from helixframe.sources import catalog as cat
from helixframe.sources.tables import Tables


def _entries(t: Tables, kind: str, **names: str) -> DataFrame:
    """The distinct entries of one reference list under the names that its job uses."""
    return (t.reference_entries.where(F.col("kind") == kind)
            .select(*[F.col(c).alias(name) for c, name in names.items()]).distinct())


def barcode_whitelist(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return umi.barcode_whitelist(t.umi_reads, _entries(t, "barcode", source="cell_barcode"))


def map_orthologs(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return interactions.map_orthologs(
        t.genes, _entries(t, "ortholog", source="source_symbol", scope="target_species", target="target_symbol"))


def ligand_receptor_pairs(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return interactions.ligand_receptor_pairs(cells.log_normalize(t.gene_counts), t.observations,
                                              _entries(t, "ligand_receptor", source="ligand", target="receptor"))


def annotate_by_model(spark: SparkSession, root: str) -> DataFrame:
    """Cells scored with the catalogue's default model, with a majority vote per cluster."""
    t = Tables(spark, root)
    default = cat.models(t.catalog).where("is_default").select("model")
    entries = (_entries(t, "model", scope="model", source="gene_id", target="class", weight="weight")
               .join(default, "model", "left_semi"))
    intercept = F.col("gene_id") == "(intercept)"
    norm = cut_lineage(cells.log_normalize(t.gene_counts))
    predictions = annotation_models.score_cells(
        norm, entries.where(~intercept), entries.where(intercept).select("model", "class", F.col("weight").alias("bias")))
    hvg = cells.highly_variable_genes(norm)
    scores = cut_lineage(emb.pca_scores(norm, hvg))
    clusters = emb.graph_clusters(cut_lineage(emb.knn_graph(scores)), [1.0])
    # The vote reads both twice.
    return annotation_models.majority_by_cluster(cut_lineage(predictions), cut_lineage(clusters))


def step_failures(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reports.step_failures(t.run_log, t.run_requests)


def job_turnaround(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reports.job_turnaround(t.job_events, t.run_requests)


def contrast_samples(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reports.contrast_samples(t.study_contrasts, t.study_samples)
