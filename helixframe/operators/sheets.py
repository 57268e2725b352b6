"""Contrast-sheet and sample-sheet checks over every sheet at once.

Sheets arrive as raw lines (``sheet_lines``).  Contrast sheets carry ``CT`` ids
and are comma-separated; sample sheets carry ``SH`` ids and take their
delimiter from the file suffix.  Every check returns issues as rows, so one
pass reports all problems of all sheets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from helixframe.functions.text import (MODEL_SAFE_PATTERN, is_id_safe, sanitize_token,
                                       split_blocking, strip_ws)
from helixframe.sources.sheets import delimiter_of, header_arrays, long_cells, parse_lines, wide_rows

# Columns a contrast sheet must hold, and every column it may hold.
CONTRAST_REQUIRED = ["id", "variable", "reference", "target"]
CONTRAST_KNOWN = ["id", "variable", "reference", "target", "blocking",
                  "exclude_samples_col", "exclude_samples_values"]
CONTRAST_OUT_LEADING = ["id", "variable", "reference", "target", "blocking"]

# Required sample-sheet columns per pipeline; spatial sheets have two accepted shapes.
SAMPLESHEET_REQUIRED = {
    "bulk_rna": ["sample", "fastq_1", "fastq_2", "strandedness"],
    "single_cell": ["sample", "fastq_1", "fastq_2"],
}
SPATIAL_SHAPES = [["sample", "spaceranger_dir"], ["sample", "fastq_dir", "image", "slide", "area"],
                  ["sample", "fastq_dir", "cytaimage", "slide", "area"]]
STRANDEDNESS = ["auto", "forward", "reverse", "unstranded"]


def contrast_sheets(sheet_lines: DataFrame) -> DataFrame:
    """Parsed lines of contrast sheets (comma-separated whatever the suffix)."""
    ct = sheet_lines.where(F.col("sheet_id").startswith("CT"))
    return parse_lines(ct, delim=F.lit(","))


def _issue(df: DataFrame, row_no, severity: str, code: str, detail) -> DataFrame:
    return df.select("sheet_id", (row_no if row_no is not None else F.lit(None)).cast("int").alias("row_no"),
                     F.lit(severity).alias("severity"), F.lit(code).alias("code"),
                     detail.cast("string").alias("detail"))


def check_contrast_sheets(sheet_lines: DataFrame) -> DataFrame:
    """Issue rows ``(sheet_id, row_no, severity, code, detail)`` of every contrast sheet."""
    parsed = contrast_sheets(sheet_lines)
    hdr = header_arrays(parsed)
    missing = hdr.select("sheet_id", F.explode(F.array_except(F.array(*[F.lit(c) for c in CONTRAST_REQUIRED]),
                                                              "header")).alias("col"))
    unknown = hdr.select("sheet_id", F.explode(F.array_distinct(F.array_except(
        "header", F.array(*[F.lit(c) for c in CONTRAST_KNOWN])))).alias("col"))
    rows = wide_rows(parsed, ["id", "blocking"])
    n_rows = rows.groupBy("sheet_id").count()
    no_rows = hdr.join(n_rows, "sheet_id", "left").where(F.col("count").isNull())
    colon = rows.where(F.col("blocking").contains(":"))
    names = (rows.where(~F.col("blocking").contains(":"))
             .select("sheet_id", "row_no", F.explode(split_blocking("blocking")).alias("block"))
             .where(~F.col("block").rlike(MODEL_SAFE_PATTERN)))
    ids = rows.where(F.col("has_id"))
    empty = ids.where(F.col("id") == "")
    unsafe = ids.where((F.col("id") != "") & ~is_id_safe("id"))
    w = Window.partitionBy("sheet_id", "id").orderBy("row_no")
    dup = (ids.where(F.col("id") != "")
           .withColumn("first_row", F.first("row_no").over(w))
           .where(F.col("row_no") != F.col("first_row")))
    parts = [
        _issue(missing, None, "error", "missing_column", F.col("col")),
        _issue(no_rows, None, "error", "no_rows", F.lit("")),
        _issue(colon, F.col("row_no"), "error", "colon_blocking", F.col("blocking")),
        _issue(empty, F.col("row_no"), "error", "empty_id", F.lit("")),
        _issue(unsafe, F.col("row_no"), "error", "unsafe_id", F.col("id")),
        _issue(dup, F.col("row_no"), "error", "duplicate_id", F.col("first_row")),
        _issue(unknown, None, "warning", "unknown_column", F.col("col")),
        _issue(names, F.col("row_no"), "warning", "unsafe_blocking", F.col("block")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def build_contrast_sheets(sheet_lines: DataFrame) -> DataFrame:
    """Every contrast row with its derived or kept id and the action taken.

    ``(sheet_id, row_no, id, variable, reference, target, blocking, action)``;
    action is derived, kept, replaced or error (id null on error rows).
    """
    parsed = contrast_sheets(sheet_lines)
    rows = wide_rows(parsed, ["id", "variable", "reference", "target", "blocking"])
    blocks = split_blocking("blocking")
    tokens = F.concat(F.array("variable", "target", F.lit("vs"), "reference"),
                      F.when(F.size(blocks) > 0, F.concat(F.array(F.lit("block")), blocks))
                      .otherwise(F.array().cast("array<string>")))
    clean = F.transform(tokens, sanitize_token)
    derived = F.array_join(clean, "__")
    required_empty = (F.col("variable") == "") | (F.col("reference") == "") | (F.col("target") == "")
    bad = required_empty | F.exists(clean, lambda t: t == "") | F.col("blocking").contains(":")
    current = strip_ws("id")
    action = (F.when(bad, "error").when(current == "", "derived")
              .when(is_id_safe(current), "kept").otherwise("replaced"))
    out = rows.select("sheet_id", "row_no", "variable", "reference", "target",
                      blocks.alias("blocking"), action.alias("action"),
                      F.when(action.isin("derived", "replaced"), derived)
                      .when(action == "kept", current).alias("id"))
    dup = F.count("*").over(Window.partitionBy("sheet_id", "id"))
    out = out.withColumn("_n", F.when(F.col("id").isNotNull(), dup).otherwise(F.lit(1)))
    out = (out.withColumn("action", F.when(F.col("_n") > 1, "error").otherwise(F.col("action")))
           .withColumn("id", F.when(F.col("action") == "error", F.lit(None)).otherwise(F.col("id"))))
    return out.select("sheet_id", F.col("row_no").cast("int"), "id", "variable", "reference", "target",
                      "blocking", "action")


def rebuilt_sheet_lines(sheet_lines: DataFrame) -> DataFrame:
    """The rebuilt contrast sheets as raw lines: leading id, variable, reference, target, blocking, then extras.

    Rows in error are left out, as the rebuilt sheet must re-check clean.
    """
    parsed = contrast_sheets(sheet_lines)
    built = build_contrast_sheets(sheet_lines).where(F.col("action") != "error")
    cells = long_cells(parsed)
    extras = (header_arrays(parsed)
              .select("sheet_id", F.array_except("header", F.array(*[F.lit(c) for c in CONTRAST_OUT_LEADING]))
                      .alias("extras")))
    extra_vals = (cells.join(extras, "sheet_id")
                  .where(F.array_contains("extras", F.col("column")))
                  .groupBy("sheet_id", "row_no")
                  .agg(F.map_from_entries(F.collect_list(F.struct("column", "value"))).alias("ev")))

    def quote(c):
        return F.when(c.rlike('[",]'), F.concat(F.lit('"'), F.regexp_replace(c, '"', '""'), F.lit('"'))).otherwise(c)

    body = (built.join(extra_vals, ["sheet_id", "row_no"], "left").join(extras, "sheet_id")
            .select("sheet_id", "row_no",
                    F.concat_ws(",", quote(F.col("id")), quote(F.col("variable")), quote(F.col("reference")),
                                quote(F.col("target")), quote(F.array_join("blocking", ";")),
                                F.array_join(F.transform("extras", lambda e: quote(F.coalesce(F.try_element_at("ev", e), F.lit("")))), ",")
                                ).alias("line")))
    body = body.select("sheet_id", "row_no", F.regexp_replace("line", ",$", "").alias("line"))
    header = extras.select("sheet_id", F.lit(1).alias("row_no"),
                           F.array_join(F.concat(F.array(*[F.lit(c) for c in CONTRAST_OUT_LEADING]), "extras"), ",")
                           .alias("line"))
    out = header.unionByName(body)
    return out.select("sheet_id", F.concat(F.lit("contrasts_rebuilt_"), F.col("sheet_id"), F.lit(".csv")).alias("file_name"),
                      F.col("row_no").cast("int").alias("line_no"), "line")


def write_rebuilt_contrasts(sheet_lines: DataFrame, folder: str) -> DataFrame:
    """Write every rebuilt sheet as one text file in a new ``folder`` and return the sheets' lines as read back.

    ``check_contrast_sheets`` takes the returned lines.
    """
    (rebuilt_sheet_lines(sheet_lines).repartition("sheet_id").sortWithinPartitions("sheet_id", "line_no")
     .select("sheet_id", "line").write.partitionBy("sheet_id").text(folder))
    # A contrast sheet is small, so that its file is one value.
    files = sheet_lines.sparkSession.read.schema("value string, sheet_id string").text(folder, wholetext=True)
    return (files.select("sheet_id", F.posexplode(F.split("value", "\n")).alias("at", "line"))
            .select("sheet_id", F.concat("sheet_id", F.lit(".csv")).alias("file_name"),
                    (F.col("at") + 1).alias("line_no"), "line"))


def _sample_sheets(requests: DataFrame, sheet_lines: DataFrame) -> DataFrame:
    """``(request_id, sheet_id, pipeline)`` of requests naming a sample sheet."""
    return requests.where(F.col("sheet_id").isNotNull()).select("request_id", "sheet_id", "pipeline")


def check_samplesheets(requests: DataFrame, sheet_lines: DataFrame) -> DataFrame:
    """Issue rows ``(request_id, sheet_id, row_no, code, detail)`` of every requested sample sheet."""
    req = _sample_sheets(requests, sheet_lines)
    names = sheet_lines.groupBy("sheet_id").agg(F.first("file_name").alias("file_name"))
    rs = req.join(names, "sheet_id", "left")
    missing_sheet = rs.where(F.col("file_name").isNull())
    not_text = rs.where(F.col("file_name").isNotNull() & delimiter_of("file_name").isNull())
    parsed = parse_lines(sheet_lines.join(req.select("sheet_id").distinct(), "sheet_id", "left_semi"))
    hdr = header_arrays(parsed, lower=True)
    text_req = rs.where(delimiter_of("file_name").isNotNull()).join(hdr, "sheet_id", "left")
    text_req = text_req.withColumn("header", F.coalesce("header", F.array().cast("array<string>")))

    def required_for(p):
        expr = None
        for pipe, cols in SAMPLESHEET_REQUIRED.items():
            arr = F.array(*[F.lit(c) for c in cols])
            expr = F.when(p == pipe, arr) if expr is None else expr.when(p == pipe, arr)
        return expr.otherwise(F.array(F.lit("sample")))

    non_spatial = text_req.where(F.col("pipeline") != "spatial")
    miss = non_spatial.select("request_id", "sheet_id",
                              F.explode(F.array_except(required_for(F.col("pipeline")), "header")).alias("col"))
    spatial = text_req.where(F.col("pipeline") == "spatial")
    hset = F.array_sort(F.array_distinct("header"))
    shape_ok = None
    for shape in SPATIAL_SHAPES:
        cond = hset == F.array_sort(F.array(*[F.lit(c) for c in shape]))
        shape_ok = cond if shape_ok is None else (shape_ok | cond)
    bad_shape = spatial.where(~shape_ok)

    rows = wide_rows(parsed, ["sample", "strandedness"], lower_header=True)
    rows = rows.join(req, "sheet_id")
    blank = rows.where(F.col("has_sample") & (F.col("sample") == ""))
    strand = rows.where((F.col("pipeline") == "bulk_rna") & F.col("has_strandedness")
                        & ~F.col("strandedness").isin(*STRANDEDNESS))

    def issue(df, row_no, code, detail):
        return df.select("request_id", "sheet_id", (row_no if row_no is not None else F.lit(None)).cast("int").alias("row_no"),
                         F.lit(code).alias("code"), detail.cast("string").alias("detail"))

    parts = [
        issue(missing_sheet, None, "sheet_missing", F.col("sheet_id")),
        issue(not_text, None, "not_text_sheet", F.col("file_name")),
        issue(miss, None, "missing_column", F.col("col")),
        issue(bad_shape, None, "bad_shape", F.array_join("header", ",")),
        issue(blank, F.col("row_no"), "blank_sample", F.lit("")),
        issue(strand, F.col("row_no"), "bad_strandedness", F.col("strandedness")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def sheet_preflight(requests: DataFrame, sheet_lines: DataFrame) -> DataFrame:
    """``(request_id, sheet_id, status)``: not_given, not_found, not_checked, failed or passed."""
    names = sheet_lines.groupBy("sheet_id").agg(F.first("file_name").alias("file_name"))
    issues = check_samplesheets(requests, sheet_lines).select("request_id").distinct().withColumn("_bad", F.lit(True))
    j = (requests.select("request_id", "sheet_id").join(names, "sheet_id", "left")
         .join(issues, "request_id", "left"))
    status = (F.when(F.col("sheet_id").isNull(), "not_given")
              .when(F.col("file_name").isNull(), "not_found")
              .when(delimiter_of("file_name").isNull(), "not_checked")
              .when(F.coalesce("_bad", F.lit(False)), "failed").otherwise("passed"))
    return j.select("request_id", "sheet_id", status.alias("status"))


def sheet_issue_summary(requests: DataFrame, sheet_lines: DataFrame) -> DataFrame:
    """``(sheet_id, errors, warnings, verdict)`` over sample and contrast checks of every sheet."""
    samples = check_samplesheets(requests, sheet_lines).select("sheet_id", F.lit("error").alias("severity"))
    contrasts = check_contrast_sheets(sheet_lines).select("sheet_id", "severity")
    issues = (samples.unionByName(contrasts).groupBy("sheet_id")
              .agg(F.count_if(F.col("severity") == "error").alias("errors"),
                   F.count_if(F.col("severity") == "warning").alias("warnings")))
    names = sheet_lines.groupBy("sheet_id").agg(F.first("file_name").alias("file_name"))
    j = names.join(issues, "sheet_id", "left")
    e = F.coalesce("errors", F.lit(0)).cast("bigint")
    w = F.coalesce("warnings", F.lit(0)).cast("bigint")
    verdict = (F.when(delimiter_of("file_name").isNull(), "not_checked")
               .when(e > 0, "fail").when(w > 0, "warn").otherwise("pass"))
    return j.select("sheet_id", e.alias("errors"), w.alias("warnings"), verdict.alias("verdict"))


def merge_lanes(requests: DataFrame, sheet_lines: DataFrame) -> DataFrame:
    """``(sheet_id, sample, fastq_1, fastq_2, lanes)``: rows sharing a sample form one library."""
    req = requests.where(F.col("pipeline").isin("single_cell", "bulk_rna") & F.col("sheet_id").isNotNull())
    lines = sheet_lines.join(req.select("sheet_id").distinct(), "sheet_id", "left_semi")
    rows = wide_rows(parse_lines(lines), ["sample", "fastq_1", "fastq_2"])
    rows = rows.where(F.col("sample") != "")
    g = (rows.groupBy("sheet_id", "sample")
         .agg(F.array_sort(F.collect_list(F.struct("row_no", "fastq_1", "fastq_2"))).alias("r"),
              F.count("*").alias("lanes")))
    f1 = F.filter(F.transform("r", lambda x: x["fastq_1"]), lambda v: v != "")
    f2 = F.filter(F.transform("r", lambda x: x["fastq_2"]), lambda v: v != "")
    return g.select("sheet_id", "sample", f1.alias("fastq_1"), f2.alias("fastq_2"), "lanes")
