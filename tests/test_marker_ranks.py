"""Rank-sum markers and adjusted p-values against plain loops on small made-up tables."""

from __future__ import annotations

import math

import pytest

from helixframe.functions.stats import bh_adjust
from helixframe.operators import cells


def test_adjusting_sorts_a_group_once(spark):
    ps = [0.04, 0.01, None, 0.04, 0.9, 0.01, 1.0, 0.03]
    rows = [("a", i, p) for i, p in enumerate(ps)] + [("b", 0, None), (None, 0, 0.5), (None, 1, 0.2)]
    out = bh_adjust(spark.createDataFrame(rows, "k string, i int, p double"), "p", ["k"])
    got = {(r.k, r.i): r.q for r in out.collect()}
    for k, i, p in rows:
        known = [x for g, _, x in rows if g == k and x is not None]
        q = None if p is None else min(1.0, *(x * len(known) / sum(y <= x for y in known) for x in known if x >= p))
        assert got[k, i] == pytest.approx(q)
    assert out._jdf.queryExecution().sparkPlan().toString().count("Window") == 2
    plan = out._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1]
    assert plan.count("Sort [") == 1


def test_marker_ranks_equal_a_plain_loop(spark):
    types = {"c1": "T", "c2": "T", "c3": "B", "c4": "B", "c5": "B", "c6": None}
    values = {"up": {"c1": 3.0, "c2": 2.0, "c3": 2.0}, "one": {"c4": 1.0}, "zero": {"c1": 0.0}, "unlabelled": {"c6": 5.0},
              None: {"c1": 1.0}}
    norm = spark.createDataFrame([(1, c, g, v) for g, cs in values.items() for c, v in cs.items()] + [(2, "x", "up", 1.0)],
                                 "dataset_id long, observation_id string, gene_id string, value double")
    seen = [(d, c, t) for d, c, t in [(1, c, t) for c, t in types.items()] + [(2, "x", "T")] for _ in range(2)]
    out = cells.rank_genes_wilcoxon(norm, spark.createDataFrame(seen, "dataset_id long, observation_id string, cell_type string"))
    got = {(r.dataset_id, r.cell_type, r.gene_id): r.z for r in out.collect()}
    labelled = {c: t for c, t in types.items() if t}
    expected = {(2, "T", "up"): None}
    for g, cs in values.items():
        x = {c: cs.get(c, 0.0) if g else 0.0 for c in labelled}  # values without a gene are not ranked
        rank = {c: sum(v < x[c] for v in x.values()) + (sum(v == x[c] for v in x.values()) + 1) / 2 for c in x}
        for t in ("T", "B"):
            n1 = sum(u == t for u in labelled.values())
            n2 = len(labelled) - n1
            r = sum(rank[c] for c in x if labelled[c] == t)
            expected[1, t, g] = (r - n1 * (n1 + n2 + 1) / 2) / math.sqrt(n1 * n2 * (n1 + n2 + 1) / 12)
    assert got == {k: pytest.approx(z) for k, z in expected.items()}
