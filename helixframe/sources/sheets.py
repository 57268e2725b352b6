"""Delimited sheets stored as raw text lines, parsed on the JVM.

A sheet is a set of ``(sheet_id, file_name, line_no, line)`` rows.  The file
suffix decides the delimiter (``.csv`` comma, ``.tsv``/``.txt`` tab); other
suffixes are not text sheets.  Line 1 is the header.  Cells are split with
quote support (a quoted cell may hold the delimiter, ``""`` is a quote), then
trimmed; blank lines are skipped; short rows are padded with ``''`` and cells
past the header are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from helixframe.functions.text import strip_ws

# One field preceded by its delimiter: a quoted field or a run of non-delimiters.
_FIELD_COMMA = r',("(?:[^"]|"")*"|[^,]*)'
_FIELD_TAB = '\t("(?:[^"]|"")*"|[^\t]*)'


def delimiter_of(file_name) -> Column:
    """',' for .csv, tab for .tsv/.txt (including .sdrf.tsv), null when not a text sheet."""
    f = F.lower(F.col(file_name) if isinstance(file_name, str) else file_name)
    return (F.when(f.endswith(".csv"), F.lit(","))
            .when(f.endswith(".tsv") | f.endswith(".txt"), F.lit("\t")))


def _unquote(x: Column) -> Column:
    quoted = (F.length(x) >= 2) & x.startswith('"') & x.endswith('"')
    inner = F.regexp_replace(x.substr(F.lit(2), F.length(x) - 2), '""', '"')
    return strip_ws(F.when(quoted, inner).otherwise(x))


def split_cells(line, delim) -> Column:
    """Split a line into trimmed, unquoted cells for a ',' or tab delimiter column."""
    ln = F.col(line) if isinstance(line, str) else line
    d = F.col(delim) if isinstance(delim, str) else delim
    raw = (F.when(d == ",", F.regexp_extract_all(F.concat(F.lit(","), ln), F.lit(_FIELD_COMMA), 1))
           .otherwise(F.regexp_extract_all(F.concat(F.lit("\t"), ln), F.lit(_FIELD_TAB), 1)))
    return F.transform(raw, _unquote)


def parse_lines(sheet_lines: DataFrame, delim: Column | None = None) -> DataFrame:
    """Rows ``(sheet_id, file_name, line_no, cells)`` of readable sheets, blank lines dropped.

    ``delim`` overrides the suffix rule (contrast sheets are always comma-separated).
    """
    d = delimiter_of("file_name") if delim is None else delim
    return (sheet_lines
            .select("sheet_id", "file_name", "line_no", "line", d.alias("delim"))
            .where(F.col("delim").isNotNull())
            .where(strip_ws("line") != "")
            .select("sheet_id", "file_name", "line_no",
                    split_cells("line", "delim").alias("cells")))


def headers(parsed: DataFrame, lower: bool = False) -> DataFrame:
    """``(sheet_id, pos, column)`` of header line 1; a repeated name keeps its last position."""
    h = (parsed.where(F.col("line_no") == 1)
         .select("sheet_id", F.posexplode("cells").alias("pos", "column")))
    if lower:
        h = h.withColumn("column", F.lower("column"))
    last = F.max("pos").over(Window.partitionBy("sheet_id", "column"))
    return h.withColumn("_last", last).where(F.col("pos") == F.col("_last")).drop("_last")


def header_arrays(parsed: DataFrame, lower: bool = False) -> DataFrame:
    """``(sheet_id, header array<string>)`` in file order."""
    col = F.transform("cells", F.lower) if lower else F.col("cells")
    return parsed.where(F.col("line_no") == 1).select("sheet_id", col.alias("header"))


def long_cells(parsed: DataFrame, lower_header: bool = False) -> DataFrame:
    """One row per ``(sheet_id, row_no, column)`` of every data row; missing cells are ''."""
    hdr = headers(parsed, lower_header)
    rows = parsed.where(F.col("line_no") > 1).select(
        "sheet_id", F.col("line_no").alias("row_no"), "cells")
    return (rows.join(hdr, "sheet_id")
            .select("sheet_id", "row_no", "column",
                    F.coalesce(F.try_element_at("cells", F.col("pos") + 1), F.lit("")).alias("value")))


def wide_rows(parsed: DataFrame, columns: list[str], lower_header: bool = False) -> DataFrame:
    """Data rows with one string column per requested header name ('' when absent).

    Also returns ``has_<name>`` flags telling whether the header holds the column.
    """
    hdr = header_arrays(parsed, lower_header)
    rows = (parsed.where(F.col("line_no") > 1)
            .select("sheet_id", F.col("line_no").alias("row_no"), "cells")
            .join(hdr, "sheet_id"))
    out = [F.col("sheet_id"), F.col("row_no")]
    for c in columns:
        # Last position of the name in the header (a repeated name keeps the later cell).
        idx = F.array_position(F.reverse("header"), F.lit(c))
        pos = F.when(idx > 0, F.size("header") - idx + 1)
        out.append(F.when(pos.isNotNull(), F.coalesce(F.try_element_at("cells", pos.cast("int")), F.lit("")))
                   .otherwise(F.lit("")).alias(c))
        out.append((idx > 0).alias(f"has_{c}"))
    return rows.select(*out)


def ingest(sheet_lines: DataFrame) -> DataFrame:
    """Every readable sheet as long typed cells ``(sheet_id, row_no, column, value)``."""
    cells = long_cells(parse_lines(sheet_lines))
    return cells.select("sheet_id", F.col("row_no").cast("int"), "column", "value")


def quarantine(sheet_lines: DataFrame) -> DataFrame:
    """Sheets that cannot be read as text, with the reason: not_text_sheet or no_header."""
    per_sheet = (sheet_lines.groupBy("sheet_id")
                 .agg(F.first("file_name", ignorenulls=True).alias("file_name"),
                      F.max(F.when(F.col("line_no") == 1, strip_ws("line") != "")).alias("has_header")))
    reason = (F.when(delimiter_of("file_name").isNull(), "not_text_sheet")
              .when(~F.coalesce(F.col("has_header"), F.lit(False)), "no_header"))
    return (per_sheet.select("sheet_id", "file_name", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))
