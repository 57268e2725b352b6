"""Operators without a SQL statement, checked against brute-force answers on small tables built here."""

from __future__ import annotations

import math
import random

import numpy as np
import pandas as pd
from helixframe.operators import handoff, interactions, umi


def test_directional_umi_merging(spark):
    rows = []
    # UMI AAAA seen 5 times absorbs AAAT (seen once); CCCC stays its own molecule.
    for i in range(5):
        rows.append((1, f"r{i}", "ACGTACGTACGTACGT", "AAAA", "G1", 255))
    rows.append((1, "r5", "ACGTACGTACGTACGT", "AAAT", "G1", 255))
    rows.append((1, "r6", "ACGTACGTACGTACGT", "CCCC", "G1", 255))
    # Two UMIs seen twice each differ by one base but neither dominates: 2·2 − 1 = 3 > 2.
    rows += [(1, "r7", "ACGTACGTACGTACGT", "GGGG", "G2", 255), (1, "r8", "ACGTACGTACGTACGT", "GGGG", "G2", 255),
             (1, "r9", "ACGTACGTACGTACGT", "GGGT", "G2", 255), (1, "r10", "ACGTACGTACGTACGT", "GGGT", "G2", 255)]
    # Low mapping quality and N barcodes are not counted; an exact repeated read counts once.
    rows.append((1, "r11", "ACGTACGTACGTACGT", "TTTT", "G1", 3))
    rows.append((1, "r12", "NCGTACGTACGTACGT", "TTTT", "G1", 255))
    rows.append((1, "r6", "ACGTACGTACGTACGT", "CCCC", "G1", 255))
    reads = spark.createDataFrame(rows, "run_id long, read_name string, cell_barcode string, umi string, "
                                        "gene_id string, mapq int")
    got = {(r.gene_id, r["count"]) for r in umi.umi_count_directional(reads).collect()}
    assert got == {("G1", 2), ("G2", 2)}


def test_barcode_list_is_a_semi_join(spark):
    reads = spark.createDataFrame([(1, "AAAA"), (2, "CCCC"), (3, "AAAA"), (4, None)], "read long, cell_barcode string")
    wl = spark.createDataFrame([("AAAA",), ("AAAA",), ("GGGG",)], "cell_barcode string")
    assert sorted(r.read for r in umi.barcode_whitelist(reads, wl).collect()) == [1, 3]


def test_handoff_paths_follow_the_aligner(spark):
    requests = spark.createDataFrame([
        (1, "bulk_rna", ["aligner=star_rsem"], "/w/run_1/"),
        (2, "bulk_rna", [], "/w/run_2"),
        (3, "bulk_rna", ["aligner=hisat2"], "/w/run_3"),
        (4, "bulk_rna", ["aligner=star_rsem", "aligner=star_salmon"], "/w/run_4"),
        (5, "spatial", ["aligner=star_rsem"], "/w/run_5"),
    ], "request_id long, pipeline string, overrides array<string>, work_dir string")
    catalog = spark.createDataFrame([
        ("param", "bulk_rna", "aligner", "string", '"star_rsem"', 1),
        ("param", "bulk_rna", "aligner", "string", '"star_salmon"', 2),
    ], "kind string, scope string, name string, value_type string, value string, line_no int")
    counts = spark.createDataFrame([
        (1, "s", "g", 3.0, 100.0), (2, "s", "g", 4.0, None), (4, "s", "g", 2.5, 90.0),
    ], "dataset_id long, observation_id string, gene_id string, count double, eff_length double")
    got = {r.request_id: r for r in handoff.handoff_paths(requests, catalog, counts).collect()}
    assert set(got) == {1, 2, 3, 4}
    assert got[1].matrix == "/w/run_1/star_rsem/rsem.merged.gene_counts.tsv"
    assert got[1].transcript_length_matrix == "/w/run_1/star_rsem/rsem.merged.gene_lengths.tsv"
    assert got[1].status == "ok"
    assert (got[2].aligner, got[2].source, got[2].status) == ("star_salmon", "default", "no_lengths")
    assert got[3].status == "unknown_aligner" and got[3].matrix is None
    assert got[4].aligner == "star_salmon" and got[4].status == "ok"


def test_orthologs_keep_unmapped_and_many(spark):
    genes = spark.createDataFrame([("g1", "ACTB"), ("g2", "NEW1"), ("g3", None), ("g4", " ACTB ")],
                                  "gene_id string, gene_name string")
    orth = spark.createDataFrame([("ACTB", "mus_musculus", "Actb"), ("ACTB", "mus_musculus", "Actg1"),
                                  ("ACTB", "mus_musculus", "Actb")],
                                 "source_symbol string, target_species string, target_symbol string")
    got = sorted((r.gene_id, r.target_symbol or "") for r in interactions.map_orthologs(genes, orth).collect())
    assert got == [("g1", "Actb"), ("g1", "Actg1"), ("g2", ""), ("g4", "Actb"), ("g4", "Actg1")]


def test_ligand_receptor_pairs_brute_force(spark):
    rng = random.Random(3)
    obs, vals = [], []
    for i in range(40):
        ct = "T" if i < 15 else ("B" if i < 30 else None)
        obs.append((1, f"c{i}", ct))
        for g in ("L1", "R1", "L2", "R2"):
            if rng.random() < 0.6:
                vals.append((1, f"c{i}", g, rng.random() * 3))
    # A repeated observation row must not double a cell.
    obs.append((1, "c0", "T"))
    o = spark.createDataFrame(obs, "dataset_id long, observation_id string, cell_type string")
    norm = spark.createDataFrame(vals, "dataset_id long, observation_id string, gene_id string, value double")
    pairs = spark.createDataFrame([("L1", "R1"), ("L2", "R2"), ("L2", "R2")], "ligand string, receptor string")
    got = interactions.ligand_receptor_pairs(norm, o, pairs, min_frac=0.5).toPandas()

    v = pd.DataFrame(vals, columns=["dataset_id", "observation_id", "gene_id", "value"])
    labels = {c: t for _, c, t in obs if t is not None}
    expect = {}
    for src in ("T", "B"):
        for tgt in ("T", "B"):
            for lg, rc in (("L1", "R1"), ("L2", "R2")):
                def stats(ct, g):
                    cells = [c for c, t in labels.items() if t == ct]
                    x = v[(v.gene_id == g) & v.observation_id.isin(cells)]
                    return x.value.sum() / len(cells), (x.value > 0).sum() / len(cells)
                lm, lf = stats(src, lg)
                rm, rf = stats(tgt, rc)
                if lf >= 0.5 and rf >= 0.5:
                    expect[(src, tgt, lg, rc)] = lm * rm
    assert len(got) == len(expect)
    for r in got.itertuples():
        assert math.isclose(r.score, expect[(r.source, r.target, r.ligand, r.receptor)], rel_tol=1e-9)


def test_centroid_model_picks_nearest_centroid(spark):
    from helixframe.operators import annotation_models as am

    rng = random.Random(5)
    genes = ["g1", "g2", "g3"]
    centres = {"A": [3.0, 0.0, 1.0], "B": [0.0, 3.0, 1.0]}
    obs, vals = [], []
    for i in range(30):
        ct = "A" if i % 2 else "B"
        label = ct if i < 20 else None
        obs.append((1, f"c{i}", label))
        for g, m in zip(genes, centres[ct]):
            v = max(0.0, m + rng.gauss(0, 0.5))
            if v > 0:
                vals.append((1, f"c{i}", g, v))
    norm = spark.createDataFrame(vals, "dataset_id long, observation_id string, gene_id string, value double")
    o = spark.createDataFrame(obs, "dataset_id long, observation_id string, cell_type string")
    w, b = am.train_centroid_model(norm, o, "m")
    pred = {r.observation_id: r.predicted for r in am.score_cells(norm, w, b).collect()}

    x = pd.DataFrame(vals, columns=["d", "o", "g", "v"]).pivot(index="o", columns="g", values="v").fillna(0.0)
    lab = {c: t for _, c, t in obs if t}
    mu = {t: x.loc[[c for c in lab if lab[c] == t]].mean() for t in ("A", "B")}
    for cell, row in x.iterrows():
        nearest = min(("A", "B"), key=lambda t: float(((row - mu[t]) ** 2).sum()))
        assert pred[cell] == nearest

    clusters = spark.createDataFrame([(1, f"c{i}", i % 2) for i in range(30)],
                                     "dataset_id long, observation_id string, cluster int")
    voted = am.majority_by_cluster(am.score_cells(norm, w, b), clusters).toPandas()
    assert voted.groupby("cluster").majority.nunique().eq(1).all()


def test_average_rank_matches_pandas_with_a_hot_group(spark):
    from helixframe.functions.stats import average_rank

    rng = random.Random(2)
    rows = [("hot", float(rng.randint(0, 50))) for _ in range(3000)]      # one key holds most rows, many ties
    rows += [("small", float(v)) for v in (3, 1, 3, 2)] + [("one", 7.0)]
    df = spark.createDataFrame(rows, "k string, v double")
    got = average_rank(df, ["k"], "v", "r", buckets=16).toPandas()
    exp = pd.DataFrame(rows, columns=["k", "v"])
    exp["r"] = exp.groupby("k")["v"].rank(method="average")
    a = got.groupby(["k", "v"]).r.agg(["min", "max", "count"]).reset_index()
    b = exp.groupby(["k", "v"]).r.agg(["min", "max", "count"]).reset_index()
    pd.testing.assert_frame_equal(a.sort_values(["k", "v"]).reset_index(drop=True),
                                  b.sort_values(["k", "v"]).reset_index(drop=True), check_dtype=False)


def test_call_cells_knee_matches_brute_force(spark):
    rng = random.Random(9)
    mols = []
    for run in (1, 2):
        for b in range(400):
            size = rng.choice([1, 1, 1, 2, 3, 40, 60, 60, 90])      # mostly near-empty droplets, tied totals
            mols += [(run, f"B{b:04d}", f"U{j}", "G1") for j in range(size)]
    df = spark.createDataFrame(mols, "run_id long, cell_barcode string, umi string, gene_id string")
    got = {(r.run_id, r.cell_barcode): r.is_cell for r in umi.call_cells(df, expected_cells=1000).collect()}
    tot = pd.DataFrame(mols, columns=["run_id", "cell_barcode", "umi", "gene_id"]).groupby(
        ["run_id", "cell_barcode"]).size()
    for run in (1, 2):
        t = tot.loc[run].sort_values(ascending=False)
        m = t.iloc[min(10, len(t)) - 1]
        for bc, n in t.items():
            assert got[(run, bc)] == (n >= m / 10.0)
