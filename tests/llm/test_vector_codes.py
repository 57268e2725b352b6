"""Vector codes against a plain loop over all entries."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from helixframe.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def plain(rows, parts=4, entries=256, rounds=4):
    """``{vec_id: (code, error)}`` and the digest, by measuring every part against every entry."""
    rows = sorted(rows, key=lambda r: r[0])
    whole = np.array([[int(np.floor(np.float64(np.float32(x)) * 1024)) for x in r[1]] for r in rows], dtype=object)
    width = whole.shape[1] // parts
    codes, errors, digest = [""] * len(rows), [0] * len(rows), []
    for k in range(parts):
        points = whole[:, k * width:(k + 1) * width]
        book = [list(p) for p in points[:entries]]
        for last in [False] * rounds + [True]:
            far = np.array([((points - np.array(e, dtype=object)) ** 2).sum(1) for e in book], dtype=object).T
            best = [min(range(len(book)), key=lambda j: f[j]) for f in far]
            if not last:
                for j in set(best):
                    mine = points[[b == j for b in best]]
                    book[j] = [s // len(mine) for s in mine.sum(0)]
        codes = [c + f"{b:02x}" for c, b in zip(codes, best)]
        errors = [e + f[b] for e, f, b in zip(errors, far, best)]
        digest += [str(x) for e in book for x in e]
    return {r[0]: (c, e) for r, c, e in zip(rows, codes, errors)}, hashlib.sha256(",".join(digest).encode()).hexdigest()


@pytest.mark.parametrize("size, entries, spread", [(900, 256, 0.1), (40, 256, 0.1), (700, 7, 20_000.0)])
def test_codes_equal_a_plain_loop(spark, size, entries, spread):
    rng = np.random.default_rng(size)
    v = rng.standard_normal((size, 16)) * spread
    v[:, :3] = (v[:, :3] / spread).round() * spread  # prefixes that many vectors share
    v[size // 2:size // 2 + 9] = v[3]
    rows = [(i * 3 % 1000, [float(x) for x in r], None if i % 5 == 0 else i % 3, "clash") for i, r in enumerate(v)]
    odd = [(-1, None, 1, ""), (-2, [float("nan")] * 16, 1, ""), (-3, [None] * 16, 1, ""), (-4, [float("inf")] * 16, None, "")]
    got = vector_codes.compress(spark.createDataFrame(rows + odd, SCHEMA), entries=entries).toPandas()
    expected, digest = plain(rows, entries=entries)
    assert {r.vec_id: (r.code, r.error) for r in got.itertuples()} == expected
    labels = {r[0]: r[2] for r in rows}
    sums = {k: sum(e for i, (_, e) in expected.items() if labels[i] == k) for k in set(labels.values())}
    assert all(r.label_error == sums[labels[r.vec_id]] for r in got.itertuples())
    assert set(got.codebooks_sha256) == {digest}


def test_repeated_rows_and_empty_tables(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0, 3.0, 4.0], 1, ""), (1, [1.0, 2.0, 3.0, 4.0], 1, ""),
                                   (None, [0.0] * 4, None, "")], SCHEMA)
    got = vector_codes.compress(table).collect()
    assert len(got) == 3 and all(r.error == 0 for r in got)
    assert vector_codes.compress(table.limit(0)).count() == 0
    with pytest.raises(ValueError):
        vector_codes.compress(table.union(spark.createDataFrame([(2, [1.0], 1, "")], SCHEMA)))
