"""Named queries over a table folder: bulk, differential, enrichment and single-cell jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from helixframe.operators import bulk, cells, differential as diff
from helixframe.session import cut_lineage, new_folder
from helixframe.sources import annotation
from helixframe.sources.tables import Tables


def filter_features_abundance(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return bulk.filter_features_abundance(t.gene_counts, t.run_requests)


def size_factors(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return bulk.size_factors(t.gene_counts, t.run_requests)


def length_offsets(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return bulk.length_offsets(t.gene_counts, t.run_requests)


def median_normalize(spark: SparkSession, root: str) -> DataFrame:
    return bulk.median_normalize(Tables(spark, root).gene_counts)


def quantile_normalize(spark: SparkSession, root: str) -> DataFrame:
    return bulk.quantile_normalize(Tables(spark, root).gene_counts)


def variance_stabilise(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return bulk.variance_stabilise(t.gene_counts, t.run_requests)


def top_n_variable(spark: SparkSession, root: str) -> DataFrame:
    return bulk.top_n_variable(Tables(spark, root).gene_counts)


def whisker_outliers(spark: SparkSession, root: str) -> DataFrame:
    return bulk.whisker_outliers(Tables(spark, root).gene_counts)


def missing_value_profile(spark: SparkSession, root: str) -> DataFrame:
    return bulk.missing_value_profile(Tables(spark, root).gene_counts)


def biotype_share(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return bulk.biotype_share(t.gene_counts, t.genes)


def bulk_quant_merge(spark: SparkSession, root: str) -> DataFrame:
    """Counts and lengths of bulk runs, also written as two tables with the same keys."""
    t = Tables(spark, root)
    merged = cut_lineage(bulk.bulk_quant_merge(t.gene_counts, t.run_requests))
    bulk.write_quant_tables(merged, new_folder(spark, "bulk-quant"))
    return merged


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return bulk.correlation_matrix(t.gene_counts, t.run_requests)


def sample_distance(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return bulk.sample_distance(t.gene_counts, t.run_requests)


def contrast_welch_test(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return diff.contrast_welch_test(t.gene_counts, t.sheet_lines, t.run_requests)


def filter_diff_table(spark: SparkSession, root: str) -> DataFrame:
    return diff.filter_diff_table(contrast_welch_test(spark, root))


def diff_summary(spark: SparkSession, root: str) -> DataFrame:
    res = contrast_welch_test(spark, root)
    return diff.diff_summary(res, diff.filter_diff_table(res))


def annotate_features(spark: SparkSession, root: str) -> DataFrame:
    return diff.annotate_features(filter_diff_table(spark, root), Tables(spark, root).genes)


def background_universe(spark: SparkSession, root: str) -> DataFrame:
    return diff.background_universe(contrast_welch_test(spark, root), Tables(spark, root).gene_set_lines)


def over_representation(spark: SparkSession, root: str) -> DataFrame:
    res = contrast_welch_test(spark, root)
    kept = diff.filter_diff_table(res)
    return diff.over_representation(res, kept, diff.diff_summary(res, kept), Tables(spark, root).gene_set_lines)


def running_enrichment(spark: SparkSession, root: str) -> DataFrame:
    return diff.running_enrichment(contrast_welch_test(spark, root), Tables(spark, root).gene_set_lines)


def moderated_t(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return diff.moderated_t(t.gene_counts, t.sheet_lines)


def parse_gene_sets(spark: SparkSession, root: str) -> DataFrame:
    return annotation.parse_gene_sets(Tables(spark, root).gene_set_lines)


def parse_feature_annotation(spark: SparkSession, root: str) -> DataFrame:
    return annotation.parse_feature_annotation(Tables(spark, root).genes)


def filter_annotation(spark: SparkSession, root: str) -> DataFrame:
    return annotation.filter_annotation(Tables(spark, root).genes)


def cell_qc(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return cells.cell_qc(t.gene_counts, t.genes)


def filter_cells(spark: SparkSession, root: str) -> DataFrame:
    return cells.filter_cells(cell_qc(spark, root))


def filter_cells_auto(spark: SparkSession, root: str) -> DataFrame:
    return cells.filter_cells_auto(cell_qc(spark, root))


def filter_genes(spark: SparkSession, root: str) -> DataFrame:
    return cells.filter_genes(Tables(spark, root).gene_counts)


def gene_qc(spark: SparkSession, root: str) -> DataFrame:
    return cells.gene_qc(Tables(spark, root).gene_counts)


def pseudobulk(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return cells.pseudobulk(t.gene_counts, t.observations)


def log_normalize(spark: SparkSession, root: str) -> DataFrame:
    return cells.log_normalize(Tables(spark, root).gene_counts)


def highly_variable_genes(spark: SparkSession, root: str) -> DataFrame:
    return cells.highly_variable_genes(log_normalize(spark, root))


def cluster_composition(spark: SparkSession, root: str) -> DataFrame:
    return cells.cluster_composition(Tables(spark, root).observations)


def group_expression(spark: SparkSession, root: str) -> DataFrame:
    return cells.group_expression(log_normalize(spark, root), Tables(spark, root).observations)


def rank_genes_ttest(spark: SparkSession, root: str) -> DataFrame:
    return cells.rank_genes_ttest(log_normalize(spark, root), Tables(spark, root).observations)


def rank_genes_wilcoxon(spark: SparkSession, root: str) -> DataFrame:
    return cells.rank_genes_wilcoxon(log_normalize(spark, root), Tables(spark, root).observations)


def top_markers(spark: SparkSession, root: str) -> DataFrame:
    norm = log_normalize(spark, root)
    obs = Tables(spark, root).observations
    return cells.top_markers(cells.rank_genes_wilcoxon(norm, obs), cells.group_expression(norm, obs))


def collapse_duplicate_features(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return cells.collapse_duplicate_features(t.gene_counts, t.genes)


def shared_features(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return cells.shared_features(t.gene_counts, t.observations)


def dataset_size_flag(spark: SparkSession, root: str) -> DataFrame:
    return cells.dataset_size_flag(Tables(spark, root).observations)
