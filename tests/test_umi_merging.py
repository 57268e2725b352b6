"""Molecules after UMIs that differ by one base are merged, on made-up reads."""

from __future__ import annotations

import random

from helixframe.operators import umi


def test_only_genes_with_several_umis_are_compared(spark, monkeypatch):
    rng = random.Random(5)
    reads = [(1, f"r{i}", rng.choice(["AAAA", "CCCC"]), "".join(rng.choices("ACG", k=4)), rng.choice("ghijk"), 255) for i in range(300)]
    reads += [(1, f"s{i}", "GGGG", "ACGT", f"only{i}", 255) for i in range(20)]
    compared, pairs = [], umi.one_mismatch_pairs
    monkeypatch.setattr(umi, "one_mismatch_pairs", lambda nodes, *rest: compared.append(nodes) or pairs(nodes, *rest))
    table = spark.createDataFrame(reads, "run_id long, read_id string, cell_barcode string, umi string, gene_id string, mapq int")
    got = {(r.cell_barcode, r.gene_id): r["count"] for r in umi.umi_count_directional(table).collect()}
    assert compared[0].where("gene_id like 'only%'").isEmpty()

    groups = {}
    for _, _, cell, code, gene, _ in reads:
        sizes = groups.setdefault((cell, gene), {})
        sizes[code] = sizes.get(code, 0) + 1
    for group, n in groups.items():
        left, count = set(n), 0
        while left:
            count, todo = count + 1, [left.pop()]
            while todo:
                a = todo.pop()
                near = {b for b in left if sum(x != y for x, y in zip(a, b)) == 1 and (n[a] >= 2 * n[b] - 1 or n[b] >= 2 * n[a] - 1)}
                left -= near
                todo += near
        assert got.pop(group) == count
    assert not got
