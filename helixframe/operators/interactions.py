"""Gene-symbol mapping between species and ligand–receptor scoring between cell types."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def map_orthologs(genes: DataFrame, orthologs: DataFrame) -> DataFrame:
    """``(gene_id, gene_name, target_species, target_symbol)``: every gene's symbols in other species.

    ``orthologs`` is a mapping table ``(source_symbol, target_species,
    target_symbol)``.  Symbols match case-sensitively after trimming; a symbol
    with several orthologs gives several rows, and a gene without any keeps
    one row with null target columns so nothing is silently dropped.
    """
    g = genes.select("gene_id", "gene_name").where(F.col("gene_name").isNotNull())
    m = orthologs.select(F.trim("source_symbol").alias("sym"), "target_species", "target_symbol").distinct()
    return (g.join(m, F.trim(g.gene_name) == m.sym, "left")
            .select("gene_id", "gene_name", "target_species", "target_symbol"))


def cell_type_expression(norm: DataFrame, observations: DataFrame) -> DataFrame:
    """``(dataset_id, cell_type, gene_id, mean, frac)`` over all cells of a type (absent values 0)."""
    labels = (observations.where(F.col("cell_type").isNotNull())
              .select("dataset_id", "observation_id", "cell_type").dropDuplicates(["dataset_id", "observation_id"]))
    n = labels.groupBy("dataset_id", "cell_type").agg(F.count("*").alias("n"))
    s = (norm.join(labels, ["dataset_id", "observation_id"])
         .groupBy("dataset_id", "cell_type", "gene_id")
         .agg(F.sum("value").alias("s"), F.count_if(F.col("value") > 0).alias("e")))
    return s.join(n, ["dataset_id", "cell_type"]).select(
        "dataset_id", "cell_type", "gene_id", (F.col("s") / F.col("n")).alias("mean"),
        (F.col("e") / F.col("n")).alias("frac"))


def ligand_receptor_pairs(norm: DataFrame, observations: DataFrame, pairs: DataFrame,
                          min_frac: float = 0.1) -> DataFrame:
    """``(dataset_id, source, target, ligand, receptor, ligand_mean, receptor_mean, score, mean_score)``.

    For every (ligand, receptor) pair of ``pairs`` (gene ids) and every
    ordered pair of cell types of a dataset, the ligand is read in the source
    type and the receptor in the target type.  A row is kept when both are
    expressed in at least ``min_frac`` of their type's cells; ``score`` is
    the product of the two means and ``mean_score`` their average.  Work is
    two equi-joins on the gene: each side only meets the types expressing it.
    """
    expr = cell_type_expression(norm, observations).where(F.col("frac") >= min_frac)
    lig = expr.select("dataset_id", F.col("cell_type").alias("source"), F.col("gene_id").alias("ligand"),
                      F.col("mean").alias("ligand_mean"))
    rec = expr.select("dataset_id", F.col("cell_type").alias("target"), F.col("gene_id").alias("receptor"),
                      F.col("mean").alias("receptor_mean"))
    p = pairs.select("ligand", "receptor").distinct()
    j = lig.join(p, "ligand").join(rec, ["dataset_id", "receptor"])
    return j.select("dataset_id", "source", "target", "ligand", "receptor", "ligand_mean", "receptor_mean",
                    (F.col("ligand_mean") * F.col("receptor_mean")).alias("score"),
                    ((F.col("ligand_mean") + F.col("receptor_mean")) / 2).alias("mean_score"))
