"""Barcodes moved to the listed ones, on made-up barcodes."""

from __future__ import annotations

import random

from helixframe.operators import umi


def test_the_barcode_list_is_not_sent_to_one_machine(spark, capsys):
    seen = spark.createDataFrame([("ACGT",), ("ACGA",), ("TTTT",), ("NCGT",)], "cell_barcode string")
    listed = spark.createDataFrame([("ACGT",), ("GGGG",)], "cell_barcode string")
    fixes = umi.barcode_fixes(seen, listed)
    assert {tuple(r) for r in fixes.collect()} == {("ACGT", "ACGT"), ("ACGA", "ACGT"), ("NCGT", "ACGT")}
    umi.barcode_fixes(seen, listed).explain()
    joins = [line for line in capsys.readouterr().out.splitlines() if "Join" in line and "rest" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)


def test_fixes_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(4)
    texts = {"".join(rng.choices("ACGTN", k=n)) for n in (1, 2, 3, 4, 5, 7, 8) for _ in range(60)} | {"", "É", "ÉA"}
    seen, listed = sorted(texts), sorted(t for t in texts if "N" not in t and rng.random() < 0.4)
    expected = {}
    for s in seen:
        near = [t for t in listed if len(t) == len(s) and sum(a != b for a, b in zip(s, t)) == 1]
        if s in listed or len(near) == 1:
            expected[s] = s if s in listed else near[0]
    barcodes, whitelist = (spark.createDataFrame([(t,) for t in x * 2] + [(None,)], "cell_barcode string") for x in (seen, listed))
    fixes = umi.barcode_fixes(barcodes, whitelist)
    assert sorted(map(tuple, fixes.collect())) == sorted(expected.items())


def test_a_listed_barcode_is_sent_in_four_rows(spark):
    listed = spark.createDataFrame([("ACGTACGTACGTACGT",), ("TTTTACGTACGTAAAA",)], "cell_barcode string")
    seen = spark.createDataFrame([("ACGTACGTACGTACGA",)], "cell_barcode string")
    fixes = umi.barcode_fixes(seen, listed)
    fixes.collect()
    plan, made = [fixes._jdf.queryExecution().executedPlan().finalPhysicalPlan()], []
    while plan:
        node = plan.pop()
        if node.nodeName() == "Generate":
            made.append(node.metrics().apply("numOutputRows").value())
        below = node.children()
        plan += [node.plan()] if "QueryStage" in node.nodeName() else [below.apply(i) for i in range(below.size())]
    assert sorted(made) == [4, 8]
