"""Normalised values: how often the counts travel on the way to them."""

from __future__ import annotations

import re

from helixframe.operators import cells


def test_counts_are_brought_together_once(spark):
    rows = [(d, f"c{c}-1", f"g{g}", float(c + g)) for d in (1, 2) for c in range(4) for g in range(3)]
    counts = spark.createDataFrame(rows, "dataset_id long, observation_id string, gene_id string, count double")
    plan = cells.log_normalize(counts)._jdf.queryExecution().executedPlan().toString()
    # Equal exchanges run once.
    assert {re.sub(r"#\d+L?", "", keys) for keys in re.findall(r"Exchange hashpartitioning\(([^)]*observation_id[^)]*), \d+\)", plan)} == {
        "dataset_id, observation_id"}
