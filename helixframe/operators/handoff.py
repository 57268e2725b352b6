"""Hand-off of bulk RNA-seq results to the differential-abundance workflow.

A bulk run writes its merged gene counts and gene lengths under a folder named
after the aligner that actually ran.  The differential workflow needs both
files, so every bulk run gets the pair of paths for its effective aligner and
a verdict on whether the quantification it hands over holds counts and
lengths.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helixframe.operators.params import last_overrides, parse_overrides
from helixframe.sources import catalog as cat

# Aligner -> (counts table, gene-lengths table), relative to the run's output folder.
ALIGNER_OUTPUTS = [
    ("star_rsem", "star_rsem/rsem.merged.gene_counts.tsv", "star_rsem/rsem.merged.gene_lengths.tsv"),
    ("star_salmon", "star_salmon/salmon.merged.gene_counts.tsv", "star_salmon/salmon.merged.gene_lengths.tsv"),
]


def effective_aligner(requests: DataFrame, catalog: DataFrame, pipeline: str = "bulk_rna") -> DataFrame:
    """``(request_id, aligner, source)``: the last ``aligner=`` override, else the pipeline default."""
    runs = requests.where(F.col("pipeline") == pipeline).select("request_id", "pipeline", "work_dir")
    over = (last_overrides(parse_overrides(requests.where(F.col("pipeline") == pipeline)))
            .where(F.col("key") == "aligner").select("request_id", F.col("raw").alias("override")))
    default = (cat.config_defaults(catalog).where((F.col("pipeline") == pipeline) & (F.col("name") == "aligner"))
               .select("pipeline", F.col("value").alias("default")))
    # One default row per pipeline: the catalogue keeps the last assignment of a name.
    j = runs.join(over, "request_id", "left").join(F.broadcast(default), "pipeline", "left")
    return j.select("request_id", "work_dir",
                    F.trim(F.coalesce("override", "default")).alias("aligner"),
                    F.when(F.col("override").isNotNull(), "override").otherwise("default").alias("source"))


def handoff_paths(requests: DataFrame, catalog: DataFrame, counts: DataFrame) -> DataFrame:
    """``(request_id, aligner, source, matrix, transcript_length_matrix, count_rows, length_rows, status)``.

    ``status`` is ``ok`` when the aligner has a known output pair and the
    quantification holds both counts and lengths; otherwise it names what is
    missing (``unknown_aligner``, ``no_counts``, ``no_lengths``).  Counts are
    handed over as written, never rounded.
    """
    spark = requests.sparkSession
    outputs = F.broadcast(spark.createDataFrame(ALIGNER_OUTPUTS, "aligner string, counts_rel string, lengths_rel string"))
    al = effective_aligner(requests, catalog)
    quant = counts.groupBy(F.col("dataset_id").alias("request_id")).agg(
        F.count("count").alias("count_rows"), F.count("eff_length").alias("length_rows"))
    j = al.join(outputs, "aligner", "left").join(quant, "request_id", "left").fillna(0, ["count_rows", "length_rows"])
    base = F.regexp_replace("work_dir", "/+$", "")
    status = (F.when(F.col("counts_rel").isNull(), "unknown_aligner")
              .when(F.col("count_rows") == 0, "no_counts")
              .when(F.col("length_rows") == 0, "no_lengths")
              .otherwise("ok"))
    return j.select("request_id", "aligner", "source",
                    F.when(F.col("counts_rel").isNotNull(), F.concat_ws("/", base, "counts_rel")).alias("matrix"),
                    F.when(F.col("lengths_rel").isNotNull(), F.concat_ws("/", base, "lengths_rel"))
                    .alias("transcript_length_matrix"),
                    "count_rows", "length_rows", status.alias("status"))
