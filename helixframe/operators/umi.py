"""Reads to molecules: UMI counting, cell calling and directional UMI merging.

A molecule is ``(run_id, cell_barcode, umi)``; it is assigned to the gene with
most reads.  Barcode use is heavy-tailed and one gene may hold a large share of
reads, so every step is a partial aggregation keyed by molecule or barcode;
the cell-calling threshold needs only each run's top barcodes, which a
``row_number() <= k`` filter cuts per partition before the shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from helixframe.session import cut_lineage

EXPECTED_CELLS = 3000
TOP_K_BUCKETS = 64


def usable_reads(reads: DataFrame) -> DataFrame:
    """Distinct reads with a gene, top mapping quality and a barcode free of N."""
    r = reads.where(F.col("gene_id").isNotNull() & (F.col("mapq") >= 255) & ~F.col("cell_barcode").contains("N"))
    return r.distinct()


def molecules(reads: DataFrame) -> DataFrame:
    """``(run_id, cell_barcode, umi, gene_id)``: each molecule's gene; ties between genes drop it.

    One pass over the reads: counts per (molecule, gene), then a window over
    each molecule's few gene rows finds the top count and whether it is shared.
    """
    r = usable_reads(reads)
    per = r.groupBy("run_id", "cell_barcode", "umi", "gene_id").agg(F.count("*").alias("n"))
    mol = Window.partitionBy("run_id", "cell_barcode", "umi")
    per = per.withColumn("top", F.max("n").over(mol))
    per = per.withColumn("at_top", F.sum((F.col("n") == F.col("top")).cast("int")).over(mol))
    return per.where((F.col("n") == F.col("top")) & (F.col("at_top") == 1)).select(
        "run_id", "cell_barcode", "umi", "gene_id")


def call_cells(mols: DataFrame, expected_cells: int = EXPECTED_CELLS) -> DataFrame:
    """``(run_id, cell_barcode, molecules, is_cell)``: knee rule on barcode totals.

    m is the total of the barcode at position ceil(0.01 · E) (or the last
    barcode when fewer exist); cells have a total of at least m / 10.
    """
    totals = mols.groupBy("run_id", "cell_barcode").agg(F.count("*").alias("molecules"))
    k = max(1, math.ceil(0.01 * expected_cells))
    # The k-th largest total, without sorting a run's barcodes in one task: the top k of each
    # hash bucket hold the run's top k, so the second ranking sees at most buckets · k rows.
    order = [F.col("molecules").desc(), F.col("cell_barcode")]
    bucket = F.pmod(F.xxhash64("cell_barcode"), F.lit(TOP_K_BUCKETS))
    first = (totals.withColumn("b", bucket)
             .withColumn("pos", F.row_number().over(Window.partitionBy("run_id", "b").orderBy(*order)))
             .where(F.col("pos") <= k).drop("pos", "b"))
    top = first.withColumn("pos", F.row_number().over(Window.partitionBy("run_id").orderBy(*order))).where(
        F.col("pos") <= k)
    m = top.groupBy("run_id").agg(F.min("molecules").alias("m"))
    j = totals.join(m, "run_id")
    return j.select("run_id", "cell_barcode", "molecules", (F.col("molecules") >= F.col("m") / 10.0).alias("is_cell"))


def single_cell_counts(reads: DataFrame, expected_cells: int = EXPECTED_CELLS) -> DataFrame:
    """``(run_id, cell_barcode, gene_id, count)``: molecules per called cell and gene."""
    mols = molecules(reads)
    cells = call_cells(mols, expected_cells).where("is_cell").select("run_id", "cell_barcode")
    counts = mols.groupBy("run_id", "cell_barcode", "gene_id").agg(F.count("*").alias("count"))
    return counts.join(cells, ["run_id", "cell_barcode"], "left_semi")


def one_mismatch_pairs(nodes: DataFrame, keys: list[str], seq: str, size: str) -> DataFrame:
    """``(*keys, a, b, na, nb)``: sequences a < b within ``keys`` that differ at exactly one position, and their ``size``.

    Each sequence is emitted once per position with that position masked; two
    sequences sharing a masked key differ exactly there.  A masked key holds at
    most one sequence per base, so no group is ever large.
    """
    masked = nodes.where(F.length(seq) > 0).select(*keys, seq, size, F.explode(F.sequence(F.lit(1), F.length(seq))).alias("i"))
    alike = (masked.groupBy(*keys, "i", F.expr(f"overlay({seq} PLACING '*' FROM i FOR 1)").alias("mk"))
             .agg(F.collect_list(F.struct(seq, size)).alias("alike")).where(F.size("alike") > 1))
    pairs = alike.select(*keys, F.explode("alike").alias("x"), "alike").select(*keys, "x", F.explode("alike").alias("y"))
    return pairs.where(F.col(f"x.{seq}") < F.col(f"y.{seq}")).select(
        *keys, F.col(f"x.{seq}").alias("a"), F.col(f"y.{seq}").alias("b"), F.col(f"x.{size}").alias("na"), F.col(f"y.{size}").alias("nb"))


def connected_components(edges: DataFrame, nodes: DataFrame, keys: list[str], node: str,
                         checkpoint_every: int = 4) -> DataFrame:
    """``(*keys, node, label)``: least node id of each node's component (edges undirected).

    Min-label propagation: each round takes the least label among a node and
    its neighbours, until no label changes.
    """
    und = edges.select(*keys, F.col("a").alias("src"), F.col("b").alias("dst"))
    und = und.unionByName(und.select(*keys, F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct().cache()
    labels = nodes.select(*keys, F.col(node).alias("src"), F.col(node).alias("label"))
    labels = cut_lineage(labels)
    i = 0
    while True:
        i += 1
        prop = (und.join(labels, [*keys, "src"])
                .select(*keys, F.col("dst").alias("src"), "label"))
        nxt = labels.unionByName(prop).groupBy(*keys, "src").agg(F.min("label").alias("label"))
        nxt = cut_lineage(nxt) if i % checkpoint_every == 0 else nxt.cache()
        changed = nxt.join(labels, [*keys, "src", "label"], "left_anti").limit(1).count()
        labels = nxt
        if changed == 0:
            break
    return labels.withColumnRenamed("src", node)


def umi_count_directional(reads: DataFrame) -> DataFrame:
    """``(run_id, cell_barcode, gene_id, count)``: molecules after directional UMI merging.

    Edge a→b when a and b differ at one base and n(a) ≥ 2·n(b) − 1; the count
    is the number of connected components with edges taken as undirected.
    """
    keys = ["run_id", "cell_barcode", "gene_id"]
    nodes = usable_reads(reads).groupBy(*keys, "umi").agg(F.count("*").alias("n"))
    nodes = cut_lineage(nodes.withColumn("umis", F.count("umi").over(Window.partitionBy(*keys))))
    # Most genes of a cell have a single UMI, which has nothing to merge with.
    pairs = one_mismatch_pairs(nodes.where("umis > 1"), keys, "umi", "n")
    e = cut_lineage(pairs.where((F.col("na") >= 2 * F.col("nb") - 1) | (F.col("nb") >= 2 * F.col("na") - 1)).select(*keys, "a", "b"))
    linked = e.select(*keys, F.col("a").alias("umi")).union(e.select(*keys, "b")).distinct()
    merged = (connected_components(e, linked, keys, "umi").groupBy(*keys)
              .agg((F.count("*") - F.count_distinct("label")).alias("merged")))
    counts = nodes.groupBy(*keys).agg(F.first("umis").alias("umis")).join(merged, keys, "left")
    return counts.select(*keys, (F.col("umis") - F.coalesce("merged", F.lit(0))).alias("count"))


def barcode_whitelist(reads: DataFrame, whitelist: DataFrame) -> DataFrame:
    """Reads whose cell barcode is on the barcode list (a semi join on the barcode)."""
    wl = whitelist.select("cell_barcode").distinct()
    return reads.join(wl, "cell_barcode", "left_semi")


def barcode_fixes(barcodes: DataFrame, whitelist: DataFrame) -> DataFrame:
    """``(cell_barcode, corrected)``: the listed barcode that each of ``barcodes`` stands for, if there is just one.

    A listed barcode stands for itself, another one for the only listed barcode that differs at one position.  The
    text is cut into up to four parts, and the two agree in all parts but one.  So they are found by an equi-join on
    the text without a part, and only the few pairs that this gives are compared.
    """
    listed = whitelist.select("cell_barcode").distinct()
    seen = barcodes.select("cell_barcode").distinct()
    code = F.col("cell_barcode")

    def blanked(rows: DataFrame, name: str) -> DataFrame:
        width = F.ceil(F.length(code) / 4).cast("int")
        return (rows.where(F.length(code) > 0).select(code.alias(name), width.alias("width"))
                .select(name, "width", F.explode(F.sequence(F.lit(1), F.length(name), F.col("width"))).alias("at"))
                .select(name, "at", F.expr(f"overlay({name} PLACING '' FROM at FOR width)").alias("rest")))

    # One edit between texts of equal length is one other character.
    one_off = (F.length("cell_barcode") == F.length("corrected")) & (F.levenshtein("cell_barcode", "corrected") == 1)
    # The list grows by a row for each part, which size estimates miss; a merge join sends it to no single machine.
    near = (blanked(seen.join(listed, "cell_barcode", "left_anti"), "cell_barcode")
            .join(blanked(listed, "corrected").hint("merge"), ["at", "rest"]).where(one_off).groupBy("cell_barcode")
            .agg(F.count("*").alias("n"), F.first("corrected").alias("corrected")).where("n = 1"))
    return (seen.join(listed, "cell_barcode", "left_semi").select("cell_barcode", code.alias("corrected"))
            .union(near.select("cell_barcode", "corrected")))


def correct_barcodes(reads: DataFrame, whitelist: DataFrame) -> DataFrame:
    """The distinct reads with a listed barcode, given or ``corrected``; the others are dropped."""
    return reads.distinct().join(barcode_fixes(reads, whitelist), "cell_barcode")


def write_corrected_reads(reads: DataFrame, whitelist: DataFrame, path: str) -> DataFrame:
    """Write the corrected reads by run under ``path`` and count them from there.

    Returns ``(run_id, cell_barcode, exact, corrected)``: reads that had a barcode already and reads moved to it.
    """
    kept = correct_barcodes(reads, whitelist).withColumnsRenamed({"cell_barcode": "read_barcode", "corrected": "cell_barcode"})
    kept.hint("rebalance", F.col("run_id")).write.partitionBy("run_id").parquet(path)
    same = F.col("read_barcode") == F.col("cell_barcode")
    return (reads.sparkSession.read.schema(kept.schema).parquet(path).groupBy("run_id", "cell_barcode")
            .agg(F.count_if(same).alias("exact"), F.count_if(~same).alias("corrected")))


# Reference SQL (DuckDB, tables as views); barcodes are compared pair by pair.
BARCODE_CORRECTION_SQL = """
WITH listed AS (SELECT DISTINCT source AS b FROM reference_entries WHERE kind = 'barcode'),
reads AS (SELECT run_id, cell_barcode AS c, count(*) AS n FROM (SELECT DISTINCT * FROM umi_reads) GROUP BY ALL),
other AS (SELECT DISTINCT c FROM reads WHERE c NOT IN (SELECT b FROM listed)),
fix AS (SELECT c, min(b) AS b FROM other JOIN listed ON length(b) = length(c) AND hamming(b, c) = 1
        GROUP BY c HAVING count(*) = 1)
SELECT run_id, coalesce(fix.b, c) AS cell_barcode, coalesce(sum(n) FILTER (fix.b IS NULL), 0) AS exact,
       coalesce(sum(n) FILTER (fix.b IS NOT NULL), 0) AS corrected
FROM reads LEFT JOIN fix USING (c) WHERE fix.b IS NOT NULL OR c IN (SELECT b FROM listed) GROUP BY ALL
"""
