"""Named queries over a table folder: reads to molecules, proteomics and spatial jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helixframe.operators import cells, proteomics, spatial, umi
from helixframe.session import new_folder
from helixframe.sources.tables import Tables, write_by


def single_cell_counts(spark: SparkSession, root: str) -> DataFrame:
    """Molecules of every called cell and gene, written by run and read back."""
    return write_by(umi.single_cell_counts(Tables(spark, root).umi_reads), "run_id", new_folder(spark, "cell-counts"))


def call_cells(spark: SparkSession, root: str) -> DataFrame:
    return umi.call_cells(umi.molecules(Tables(spark, root).umi_reads))


def umi_count_directional(spark: SparkSession, root: str) -> DataFrame:
    return umi.umi_count_directional(Tables(spark, root).umi_reads)


def filter_psms(spark: SparkSession, root: str) -> DataFrame:
    return proteomics.filter_psms(Tables(spark, root).precursors).select("run_id", "file_name", "precursor_id", "q_value")


def filter_precursors(spark: SparkSession, root: str) -> DataFrame:
    return proteomics.filter_precursors(Tables(spark, root).precursors)


def exclude_contaminants(spark: SparkSession, root: str) -> DataFrame:
    return proteomics.exclude_contaminants(Tables(spark, root).precursors)


def infer_protein_groups(spark: SparkSession, root: str) -> DataFrame:
    return proteomics.infer_protein_groups(Tables(spark, root).precursors)


def run_normalize(spark: SparkSession, root: str) -> DataFrame:
    return proteomics.run_normalize(Tables(spark, root).precursors)


def match_between_runs(spark: SparkSession, root: str) -> DataFrame:
    return proteomics.match_between_runs(Tables(spark, root).precursors)


def dia_protein_quant(spark: SparkSession, root: str) -> DataFrame:
    """The protein matrix of every run, written by run and read back."""
    return write_by(proteomics.dia_protein_quant(Tables(spark, root).precursors), "run_id", new_folder(spark, "protein-matrix"))


def quant_parquet_export(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the precursor and protein tables of every run, counted where they were written."""
    return proteomics.export_quant_tables(Tables(spark, root).precursors, new_folder(spark, "quant-export"), "proteomics")


def digest_proteins(spark: SparkSession, root: str) -> DataFrame:
    p = Tables(spark, root).precursors
    seqs = p.select(F.col("stripped_sequence").alias("protein_id"), F.col("stripped_sequence").alias("sequence")).distinct()
    return proteomics.digest_proteins(seqs)


def filter_spots(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return spatial.filter_spots(t.gene_counts, t.genes, t.observations)


def bin_spots(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return spatial.bin_spots(t.gene_counts, t.observations)


def spatial_neighbors(spark: SparkSession, root: str) -> DataFrame:
    return spatial.spatial_neighbors(Tables(spark, root).observations)


def spatial_autocorrelation(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    edges = spatial.spatial_neighbors(t.observations)
    return spatial.spatial_autocorrelation(cells.log_normalize(t.gene_counts), t.observations, edges)


def top_svgs(spark: SparkSession, root: str) -> DataFrame:
    return spatial.top_svgs(spatial_autocorrelation(spark, root))


def neighborhood_enrichment(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return spatial.neighborhood_enrichment(t.observations, spatial.spatial_neighbors(t.observations))
