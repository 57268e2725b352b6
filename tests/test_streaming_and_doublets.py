"""Streaming monitors against their batch meaning, and the doublet operators on small built tables."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq

from helixframe.operators import doublets


def _events_table(folder) -> str:
    """A made-up scheduler feed with redelivered copies and one event arriving hours late."""
    t0 = dt.datetime(2026, 3, 1, 8, 0)
    rows = []
    for i in range(40):
        ts = t0 + dt.timedelta(minutes=7 * i)
        rows.append(dict(event_id=i, job_id=str(1000 + i % 9), request_id=i % 5, user_name="u", uid=2001,
                         ts=ts, received_at=ts + dt.timedelta(seconds=30),
                         state_text=["PENDING", "RUNNING", "COMPLETED"][i % 3], reason=None, depends_on=None,
                         record=f"JobId={1000 + i % 9} UserId=u(2001)"))
    rows += [dict(r) for r in rows[5:9]]            # redelivered copies: every column equal
    late = dict(rows[12], event_id=99, received_at=rows[12]["ts"] + dt.timedelta(hours=5))
    rows.append(late)
    schema = pa.schema([("event_id", pa.int64()), ("job_id", pa.string()), ("request_id", pa.int64()),
                        ("user_name", pa.string()), ("uid", pa.int32()), ("ts", pa.timestamp("us")),
                        ("received_at", pa.timestamp("us")), ("state_text", pa.string()), ("reason", pa.string()),
                        ("depends_on", pa.string()), ("record", pa.string())])
    path = str(folder / "job_events.parquet")
    pq.write_table(pa.Table.from_pylist(rows, schema=schema), path)
    return path


def test_simulated_doublets_pair_distinct_cells(spark):
    rows = [(1, f"c{i}", f"g{j}", float(i + j + 1)) for i in range(30) for j in range(4)]
    rows += [(2, f"d{i}", "g0", 1.0) for i in range(3)]
    rows.append((1, "c0", "g0", 1.0))                  # an exact repeated row counts once
    counts = spark.createDataFrame(rows, "dataset_id long, observation_id string, gene_id string, count double")
    sim = doublets.simulate_doublets(counts).toPandas()
    real = {(d, o, g): c for d, o, g, c in rows}
    totals = {}
    for (d, o, g), c in real.items():
        totals[(d, o)] = totals.get((d, o), 0.0) + c
    sim_tot = sim.groupby(["dataset_id", "observation_id"])["count"].sum()
    assert 0 < len(sim_tot) <= 15 + 1
    # Each simulated total is the sum of two distinct real cells of its dataset.
    for (d, _), s in sim_tot.items():
        cands = sorted(v for (dd, _), v in totals.items() if dd == d)
        assert any(abs(a + b - s) < 1e-9 for i, a in enumerate(cands) for b in cands[i + 1:])


def test_doublet_vote_threshold(spark):
    calls = spark.createDataFrame([
        ("m1", 1, "a", True), ("m2", 1, "a", True), ("m1", 1, "b", True), ("m2", 1, "b", False),
        ("m1", 1, "c", False), ("m2", 1, "c", None),
    ], "method string, dataset_id long, observation_id string, doublet boolean")
    one = {r.observation_id: (r.calls, r.removed) for r in doublets.doublet_vote(calls, 1).collect()}
    two = {r.observation_id: r.removed for r in doublets.doublet_vote(calls, 2).collect()}
    assert one == {"a": (2, True), "b": (1, True), "c": (0, False)}
    assert two == {"a": True, "b": False, "c": False}
