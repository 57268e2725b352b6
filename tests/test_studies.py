"""Studies with replicates: reference SQL on the given tables, brute force on small studies made up here."""

from __future__ import annotations

import glob
import os

import numpy as np
import pytest
from helixframe.operators import umi
from helixframe.plans import studies
SAMPLE = ("study_id long, sample string, condition string, batch string, sex string, "
          "counts array<struct<gene_id string, count double>>")
CONTRAST = ("study_id long, contrast_id string, variable string, reference string, target string, blocking string, "
            "exclude_samples_col string, exclude_samples_values string")


def _study(rng, n=12, genes=40):
    """A made-up study: two conditions, two batches, one gene that differs and one that is constant."""
    rows = []
    for i in range(n):
        counts = {f"g{k}": float(rng.poisson(50 + 5 * k)) for k in range(genes)}
        counts["g3"] *= 8 if i % 2 else 1
        if i == 4:
            counts["g5"] = None
        rows.append((1, f"s{i:02}", "ad" if i % 2 else "ctrl", f"b{i // 2 % 2}", "f" if i < 6 else None,
                     [*counts.items(), ("g0", counts["g0"])]))
    return rows


def test_barcode_takes_the_only_listed_neighbour(spark):
    listed = spark.createDataFrame([("AAAA",), ("AATT",), ("CCCC",), ("CCCC",)], "cell_barcode string")
    seen = spark.createDataFrame([(b,) for b in ("AAAA", "AAAT", "NCCC", "CCC", "GGGG", "CCGC", "")], "cell_barcode string")
    got = {tuple(r) for r in umi.barcode_fixes(seen, listed).collect()}
    assert got == {("AAAA", "AAAA"), ("NCCC", "CCCC"), ("CCGC", "CCCC")}
