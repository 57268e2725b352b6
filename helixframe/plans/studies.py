"""Named queries over a table folder: replicated studies and atlases, from checks before a run to results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helixframe.operators import cells, dispersion, enrichment, jobs, markers, overviews, params, studies, umi
from helixframe.session import cut_lineage, new_folder
from helixframe.sources.tables import Tables


def study_preflight(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return studies.study_preflight(t.study_contrasts, t.study_samples)


def sample_admission(spark: SparkSession, root: str) -> DataFrame:
    return studies.sample_admission(Tables(spark, root).study_samples)


def filter_study_features(spark: SparkSession, root: str) -> DataFrame:
    return studies.filter_study_features(Tables(spark, root).study_samples)


def correlation_outliers(spark: SparkSession, root: str) -> DataFrame:
    return studies.correlation_outliers(Tables(spark, root).study_samples)


def study_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Every study's matrix as a text file, read back into long form."""
    path = new_folder(spark, "study-matrix")
    studies.write_matrices(Tables(spark, root).study_samples, path)
    return studies.read_matrices(spark, path)


def study_differential(spark: SparkSession, root: str) -> DataFrame:
    """Every contrast's result table, written one by one and read back."""
    t = Tables(spark, root)
    results = studies.study_differential(t.study_contrasts, t.study_samples)
    return studies.write_results(results, new_folder(spark, "study-differential"))


def dispersion_trend(spark: SparkSession, root: str) -> DataFrame:
    return dispersion.dispersion_trend(Tables(spark, root).study_samples)


def study_assays(spark: SparkSession, root: str) -> DataFrame:
    return dispersion.study_assays(Tables(spark, root).study_samples)


def nb_wald_test(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return dispersion.negative_binomial_test(t.study_contrasts, t.study_samples)


def gsea(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return enrichment.gene_set_enrichment(t.study_contrasts, t.study_samples, t.gene_set_lines)


def study_report(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return overviews.study_report(studies.study_differential(t.study_contrasts, t.study_samples), t.genes)


def union_samples(spark: SparkSession, root: str) -> DataFrame:
    """All samples, cells and spots in one table; their counts are written as one long table."""
    t = Tables(spark, root)
    overviews.write_union_counts(t.gene_counts, t.atlas_cells, new_folder(spark, "union-counts"))
    return overviews.union_samples(t.observations, t.atlas_cells)


def run_overview(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return overviews.run_overview(t.run_requests, t.sheet_lines, t.job_events, t.run_log, t.storage_listing)


def storage_by_project(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return overviews.storage_by_project(t.storage_listing, t.run_requests)


def marker_logreg(spark: SparkSession, root: str) -> DataFrame:
    atlas = Tables(spark, root).atlas_cells
    counts = atlas.select("dataset_id", "observation_id", F.inline("counts"))
    return markers.marker_logreg(cut_lineage(cells.log_normalize(counts)), atlas.drop("counts"))


def barcode_correction(spark: SparkSession, root: str) -> DataFrame:
    """Reads with rescued barcodes, written by run, and their numbers per barcode."""
    t = Tables(spark, root)
    listed = t.reference_entries.where("kind = 'barcode'").select(F.col("source").alias("cell_barcode"))
    return umi.write_corrected_reads(t.umi_reads, listed, new_folder(spark, "corrected-reads"))


def variant_references(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return params.variant_references(t.run_requests, t.catalog)


def job_facts(spark: SparkSession, root: str) -> DataFrame:
    return jobs.job_facts(Tables(spark, root).job_events)
