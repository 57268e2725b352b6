"""Files and tables that jobs write: what is read back equals what was computed."""

from __future__ import annotations

import json

from helixframe.operators import bulk, proteomics, sheets
from helixframe.sources import sheets as sheet_source
from helixframe.sources.tables import write_by

LINES = "sheet_id string, file_name string, line_no int, line string"


def test_rebuilt_contrast_sheets_are_files_that_pass_a_new_check(spark, tmp_path):
    """Made-up sheets: an unsafe id, a missing one, a blocking factor in quotes, an extra column and a row in error."""
    text = {"CT1": ["id,variable,reference,target,blocking,note", "my id!,arm,ctrl,drug,batch;site,\"a, b\"",
                    ",arm,ctrl,low dose,,", "x,arm,,drug,,"],
            "CT2": ["id,variable,reference,target", "kept,arm,ctrl,drug"]}
    lines = spark.createDataFrame([(s, f"{s}.csv", i + 1, line) for s, ls in text.items() for i, line in enumerate(ls)], LINES)
    assert {r.code for r in sheets.check_contrast_sheets(lines).where("severity = 'error'").collect()} == {"unsafe_id", "empty_id"}
    written = sheets.write_rebuilt_contrasts(lines, f"{tmp_path}/out")
    assert sheets.check_contrast_sheets(written).where("severity = 'error'").count() == 0
    (file,) = (tmp_path / "out" / "sheet_id=CT1").glob("*.txt")
    assert file.read_text().splitlines() == [
        "id,variable,reference,target,blocking,note", 'arm__drug__vs__ctrl__block__batch__site,arm,ctrl,drug,batch;site,"a, b"',
        "arm__low_dose__vs__ctrl,arm,ctrl,low dose,"]
    again = sheets.build_contrast_sheets(written).where("sheet_id = 'CT2'").collect()
    assert [(r.id, r.action) for r in again] == [("kept", "kept")]


def test_tables_by_key_come_back_whole(spark, tmp_path):
    table = spark.createDataFrame([(i % 3 or None, str(i)) for i in range(50)], "run_id long, v string")
    back = write_by(table, "run_id", f"{tmp_path}/t")
    assert back.schema.simpleString() == table.schema.simpleString()
    assert sorted(back.collect(), key=str) == sorted(table.collect(), key=str)
    assert write_by(table.limit(0), "run_id", f"{tmp_path}/none").count() == 0


def test_counts_and_lengths_hold_the_same_keys(spark, tmp_path):
    merged = spark.createDataFrame([(1, "g", "s", 2.0, None), (1, "h", "s", None, 5.0)],
                                   "dataset_id long, gene_id string, observation_id string, count double, length double")
    bulk.write_quant_tables(merged, f"{tmp_path}/q")
    counts, lengths = (spark.read.parquet(f"{tmp_path}/q/{n}") for n in ("counts", "lengths"))
    assert {r.gene_id: r["count"] for r in counts.collect()} == {"g": 2.0, "h": None}
    assert {r.gene_id: r["length"] for r in lengths.collect()} == {"g": None, "h": 5.0}


def test_exported_rows_are_counted_where_they_lie(spark, tmp_path):
    rows = [(1, "p1", "A"), (1, "p1", "A"), (1, "p2", "A"), (2, "p1", None)]
    got = proteomics.export_quant_tables(spark.createDataFrame(rows, "run_id long, precursor_id string, protein_ids string"),
                                         f"{tmp_path}/x", "atlas")
    assert {(r.run_id, r.table_name): r["rows"] for r in got.collect()} == {
        (1, "precursor"): 2, (1, "protein"): 1, (2, "precursor"): 1, (2, "protein"): 0}
    assert (tmp_path / "x" / "atlas_protein").is_dir()


def test_unreadable_sheets_are_named_with_their_reason(spark):
    lines = spark.createDataFrame([("SH1", "a.xlsx", 1, "?"), ("SH2", "a.csv", 1, " "), ("SH3", "a.tsv", 1, "sample")], LINES)
    assert {r.sheet_id: r.reason for r in sheet_source.quarantine(lines).collect()} == {"SH1": "not_text_sheet", "SH2": "no_header"}
