"""DIA proteomics jobs: identification filters, protein inference, normalisation and matching.

Precursor identifications arrive one row per (run, file, precursor) with
q-values and ``;``-joined protein ids that may carry ``DECOY_`` / ``CONTAM_``
prefixes.  Peptide use is Zipf-like, so joins on peptides are avoided where a
popular peptide would fan out (protein inference tests supersets only through
each group's rarest peptide), and the m/z range join is a bucketed equi join.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from helixframe.sources.tables import write_by

CONTAM_PREFIX = "CONTAM_"
DECOY_PREFIX = "DECOY_"


def protein_parts(col="protein_ids") -> F.Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.split(c, ";")


def has_part_prefix(prefix: str, col="protein_ids") -> F.Column:
    return F.exists(protein_parts(col), lambda x: x.startswith(prefix))


def filter_psms(precursors: DataFrame, precursor_q: float = 0.01, protein_q: float = 0.01,
                report_decoys: bool = False) -> DataFrame:
    """Identifications passing run-level and protein-level q-value cuts (decoys dropped unless reported)."""
    keep = (F.col("q_value") <= precursor_q) & (F.col("pg_q_value") <= protein_q)
    if not report_decoys:
        keep = keep & ~F.col("is_decoy")
    return precursors.distinct().where(keep)


def filter_precursors(precursors: DataFrame, charge=(2, 4), length=(6, 40), mz=(400.0, 2400.0),
                      max_mods: int = 3) -> DataFrame:
    """``(precursor_id, charge, length)`` of distinct precursors inside the configured ranges."""
    n_len = F.length("stripped_sequence")
    mods = F.length("modified_sequence") - F.length(F.regexp_replace("modified_sequence", r"\(", ""))
    keep = (F.col("charge").between(*charge) & n_len.between(*length)
            & F.col("precursor_mz").between(*mz) & (mods <= max_mods))
    return precursors.where(keep).select("precursor_id", "charge", n_len.cast("int").alias("length")).distinct()


def exclude_contaminants(precursors: DataFrame) -> DataFrame:
    """``(run_id, reason, dropped)``: rows dropped for contaminant or decoy protein ids."""
    contam = has_part_prefix(CONTAM_PREFIX)
    decoy = has_part_prefix(DECOY_PREFIX) | F.col("is_decoy")
    dropped = precursors.where(contam | decoy).select(
        "run_id", F.when(contam, "contam").otherwise("decoy").alias("reason"))
    return dropped.groupBy("run_id", "reason").agg(F.count("*").alias("dropped"))


def clean_identifications(precursors: DataFrame) -> DataFrame:
    """Rows passing the q-value cuts with neither decoy nor contaminant protein ids."""
    f = filter_psms(precursors)
    return f.where(~has_part_prefix(CONTAM_PREFIX) & ~has_part_prefix(DECOY_PREFIX) & ~F.col("is_decoy"))


def infer_protein_groups(precursors: DataFrame) -> DataFrame:
    """``(protein_group, peptides)``: minimal protein groups explaining the kept peptides.

    Proteins with the same peptide set merge into one group; a group whose set
    is a strict subset of another group's is dropped.  Candidate supersets are
    only the groups holding the subset's rarest peptide, which keeps the pair
    table small even when some peptides are shared very widely.
    """
    rows = clean_identifications(precursors).select("stripped_sequence", F.explode(protein_parts()).alias("protein"))
    pp = rows.where(F.col("protein") != "").select("protein", F.col("stripped_sequence").alias("peptide")).distinct()
    sets = pp.groupBy("protein").agg(F.array_sort(F.collect_list("peptide")).alias("peps"))
    groups = sets.groupBy("peps").agg(F.array_join(F.array_sort(F.collect_list("protein")), ";").alias("protein_group"))
    groups = groups.select("protein_group", "peps", F.size("peps").alias("n"))
    gp = groups.select("protein_group", "n", F.explode("peps").alias("peptide"))
    use = gp.groupBy("peptide").agg(F.count("*").alias("use"))
    gpu = gp.join(use, "peptide")
    rare = gpu.groupBy("protein_group", "n").agg(F.min_by("peptide", F.struct("use", "peptide")).alias("peptide"))
    cand = (rare.join(gp.select(F.col("protein_group").alias("sup"), F.col("n").alias("sup_n"), "peptide"), "peptide")
            .where(F.col("sup_n") > F.col("n")).select("protein_group", "n", "sup"))
    check = (cand.join(gp.select("protein_group", "peptide"), "protein_group")
             .join(gp.select(F.col("protein_group").alias("sup"), "peptide"), ["sup", "peptide"])
             .groupBy("protein_group", "n", "sup").agg(F.count("*").alias("shared"))
             .where(F.col("shared") == F.col("n")).select("protein_group").distinct())
    kept = groups.join(check, "protein_group", "left_anti")
    return kept.select("protein_group", F.col("n").cast("bigint").alias("peptides"))


def run_normalize(precursors: DataFrame) -> DataFrame:
    """``(run_id, file_name, precursor_id, value)``: intensities scaled to a common file median per run."""
    f = filter_psms(precursors).where(F.col("intensity").isNotNull())
    fm = f.groupBy("run_id", "file_name").agg(F.percentile("intensity", 0.5).alias("mf"))
    gm = fm.groupBy("run_id").agg(F.percentile("mf", 0.5).alias("M"))
    j = f.join(fm, ["run_id", "file_name"]).join(gm, "run_id")
    return j.select("run_id", "file_name", "precursor_id",
                    F.when(F.col("mf") != 0, F.col("intensity") * F.col("M") / F.col("mf")).alias("value"))


def match_between_runs(precursors: DataFrame, ppm: float = 10.0) -> DataFrame:
    """``(a_run, a_precursor, b_run, b_precursor)``: same charge, m/z within ``ppm`` of a's m/z, a_run < b_run.

    A precursor seen at several m/z values in a run is matched once for each.

    Range join as an equi join: m/z is bucketed on a log scale whose width
    exceeds the tolerance, one side is exploded to its neighbouring buckets,
    and the exact tolerance is applied after the join.
    """
    tol = ppm * 1e-6
    width = math.log1p(2 * tol)
    d = filter_psms(precursors).select("run_id", "precursor_id", "charge", "precursor_mz").distinct()
    d = d.where(F.col("precursor_mz") > 0).withColumn("bucket", F.floor(F.log("precursor_mz") / width).cast("bigint"))
    a = d.select(F.col("run_id").alias("a_run"), F.col("precursor_id").alias("a_precursor"), "charge",
                 F.col("precursor_mz").alias("mz_a"),
                 F.explode(F.array(F.col("bucket") - 1, F.col("bucket"), F.col("bucket") + 1)).alias("bucket"))
    b = d.select(F.col("run_id").alias("b_run"), F.col("precursor_id").alias("b_precursor"), "charge",
                 F.col("precursor_mz").alias("mz_b"), "bucket")
    j = a.join(b, ["charge", "bucket"]).where(
        (F.col("a_run") < F.col("b_run")) & (F.abs(F.col("mz_a") - F.col("mz_b")) <= tol * F.col("mz_a")))
    return j.select("a_run", "a_precursor", "b_run", "b_precursor")


def dia_protein_quant(precursors: DataFrame, precursor_q: float = 0.01, protein_q: float = 0.01,
                      charge=(2, 4)) -> DataFrame:
    """``(run_id, file_name, protein_group, intensity, precursors)``: protein-group × file matrix."""
    keep = ((F.col("q_value") <= precursor_q) & (F.col("pg_q_value") <= protein_q)
            & F.col("charge").between(*charge) & ~F.col("is_decoy")
            & ~F.exists(protein_parts(), lambda x: x.contains(CONTAM_PREFIX)) & F.col("intensity").isNotNull())
    k = precursors.where(keep)
    best = k.groupBy("run_id", "file_name", "precursor_id").agg(
        F.max_by("protein_ids", "intensity").alias("protein_group"), F.max("intensity").alias("intensity"))
    return best.groupBy("run_id", "file_name", "protein_group").agg(
        F.sum("intensity").alias("intensity"), F.count_distinct("precursor_id").alias("precursors"))


def quant_tables(precursors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The precursor table (exact repeats removed) and the protein table (distinct ids) per run."""
    prec = precursors.distinct()
    prot = precursors.select("run_id", "protein_ids").distinct()
    return prec, prot


def export_quant_tables(precursors: DataFrame, folder: str, project: str) -> DataFrame:
    """``(run_id, table_name, rows)`` as written under ``folder/<project>_precursor`` and ``folder/<project>_protein``.

    Both tables have one folder for each run.  A row without protein ids adds no protein.
    """
    counts = [write_by(table, "run_id", f"{folder}/{project}_{name}").groupBy("run_id")
              .agg(F.count(counted).alias("rows")).select("run_id", F.lit(name).alias("table_name"), "rows")
              for name, table, counted in zip(("precursor", "protein"), quant_tables(precursors), (F.lit(1), "protein_ids"))]
    return counts[0].union(counts[1])


def digest_proteins(proteins: DataFrame, missed: int = 2, min_len: int = 6, max_len: int = 40) -> DataFrame:
    """``(protein_id, peptide, missed_cleavages)``: enzymatic peptides of each sequence.

    Trypsin rule: cut after K or R unless followed by P; peptides join up to
    ``missed`` consecutive fragments and keep lengths within the bounds.
    """
    frags = proteins.select("protein_id", F.posexplode(
        F.split(F.regexp_replace("sequence", r"([KR])(?!P)", "$1,"), ",")).alias("pos", "frag"))
    frags = frags.where(F.col("frag") != "")
    w = Window.partitionBy("protein_id").orderBy("pos")
    parts = [F.col("frag")] + [F.lead("frag", i).over(w) for i in range(1, missed + 1)]
    f = frags.select("protein_id", "pos", *[p.alias(f"f{i}") for i, p in enumerate(parts)])
    outs = []
    for k in range(missed + 1):
        pep = F.concat(*[F.col(f"f{i}") for i in range(k + 1)])
        outs.append(f.where(F.col(f"f{k}").isNotNull()).select("protein_id", pep.alias("peptide"),
                                                                  F.lit(k).alias("missed_cleavages")))
    out = outs[0]
    for o in outs[1:]:
        out = out.unionByName(o)
    return out.where(F.length("peptide").between(min_len, max_len)).distinct()


# Reference SQL (DuckDB, tables as views) stating what the proteomics filters return.
FILTER_PSMS_SQL = """
SELECT run_id, file_name, precursor_id, q_value FROM (SELECT DISTINCT * FROM precursors)
WHERE q_value <= 0.01 AND pg_q_value <= 0.01 AND NOT is_decoy
"""

FILTER_PRECURSORS_SQL = """
SELECT DISTINCT precursor_id, charge, CAST(length(stripped_sequence) AS INTEGER) AS length FROM precursors
WHERE charge BETWEEN 2 AND 4 AND length(stripped_sequence) BETWEEN 6 AND 40
  AND precursor_mz BETWEEN 400 AND 2400
  AND length(modified_sequence) - length(replace(modified_sequence, '(', '')) <= 3
"""

EXCLUDE_CONTAMINANTS_SQL = """
WITH f AS (SELECT run_id,
                  list_bool_or(list_transform(string_split(protein_ids, ';'), lambda x: starts_with(x, 'CONTAM_'))) AS contam,
                  list_bool_or(list_transform(string_split(protein_ids, ';'), lambda x: starts_with(x, 'DECOY_'))) OR is_decoy AS decoy
           FROM precursors)
SELECT run_id, CASE WHEN contam THEN 'contam' ELSE 'decoy' END AS reason, count(*) AS dropped
FROM f WHERE contam OR decoy GROUP BY ALL
"""

DIA_PROTEIN_QUANT_SQL = """
WITH k AS (SELECT * FROM precursors
           WHERE q_value <= 0.01 AND pg_q_value <= 0.01 AND charge BETWEEN 2 AND 4 AND NOT is_decoy
             AND NOT list_bool_or(list_transform(string_split(protein_ids, ';'), lambda x: contains(x, 'CONTAM_')))
             AND intensity IS NOT NULL),
b AS (SELECT run_id, file_name, precursor_id, arg_max(protein_ids, intensity) AS protein_group,
             max(intensity) AS intensity FROM k GROUP BY ALL)
SELECT run_id, file_name, protein_group, sum(intensity) AS intensity, count(DISTINCT precursor_id) AS precursors
FROM b GROUP BY ALL
"""

QUANT_PARQUET_EXPORT_SQL = """
SELECT run_id, 'precursor' AS table_name, count(*) AS rows FROM (SELECT DISTINCT * FROM precursors) GROUP BY run_id
UNION ALL
SELECT run_id, 'protein' AS table_name, count(DISTINCT protein_ids) AS rows FROM precursors GROUP BY run_id
"""

RUN_NORMALIZE_SQL = """
WITH f AS (SELECT * FROM (SELECT DISTINCT * FROM precursors)
           WHERE q_value <= 0.01 AND pg_q_value <= 0.01 AND NOT is_decoy AND intensity IS NOT NULL),
m AS (SELECT run_id, file_name, quantile_cont(intensity, 0.5) AS mf FROM f GROUP BY ALL),
g AS (SELECT run_id, quantile_cont(mf, 0.5) AS gm FROM m GROUP BY ALL)
SELECT run_id, file_name, precursor_id, CASE WHEN mf <> 0 THEN intensity * gm / mf END AS value
FROM f JOIN m USING (run_id, file_name) JOIN g USING (run_id)
"""

MATCH_BETWEEN_RUNS_SQL = """
WITH d AS (SELECT DISTINCT run_id, precursor_id, charge, precursor_mz FROM precursors
           WHERE q_value <= 0.01 AND pg_q_value <= 0.01 AND NOT is_decoy)
SELECT a.run_id AS a_run, a.precursor_id AS a_precursor, b.run_id AS b_run, b.precursor_id AS b_precursor
FROM d a JOIN d b ON a.charge = b.charge AND a.run_id < b.run_id
 AND abs(a.precursor_mz - b.precursor_mz) <= 10e-6 * a.precursor_mz
"""
