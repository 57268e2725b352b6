"""Near-copies of embeddings: small-world graphs per shard, beams widened until audits pass, exact cosines."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from helixframe.llm.common import connected_components
from helixframe.session import cut_lineage


#: Cosines of unit vectors are this exact; closer to the limit, the original vectors decide.
ROUNDING = 1e-9


def usable(vector: str) -> Column:
    """Whether a vector takes part: not null, no null or non-finite component, not all zero."""
    v = F.col(vector)
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return v.isNotNull() & F.coalesce(finite & F.exists(v, lambda x: x != 0), F.lit(False))


def renewed(df: DataFrame) -> DataFrame:
    """The same rows under columns of their own, so that they can be grouped beside rows of the same table."""
    return df.select(*[F.col(c).alias(c) for c in df.columns])


class SmallWorld:
    """A hierarchical navigable small-world graph over unit vectors, built and searched in batches of points.

    Layer 0 holds every point and each higher layer a sixteenth of the one
    below.  A search walks down greedily from the top and then expands a beam
    of the best points seen on layer 0.
    """

    def __init__(self, units: np.ndarray, layers: list[np.ndarray]):
        self.units, self.layers, self.entry = units, layers, 0
        self.degree = layers[0].shape[1] // 2
        # Links of layer 0 in both directions: a point that others dropped still leads back to them.
        source, slot = np.nonzero(layers[0] >= 0)
        target = layers[0][source, slot]
        ends = np.concatenate([source, target])
        order = np.argsort(ends, kind="stable")
        self.linked = np.split(np.concatenate([target, source])[order], np.cumsum(np.bincount(ends, minlength=len(units)))[:-1])

    @classmethod
    def built(cls, units: np.ndarray, degree: int = 16, beam: int = 48, seed: int = 5) -> SmallWorld:
        n = len(units)
        rng = np.random.default_rng(seed)
        levels = np.minimum((-np.log(1 - rng.random(n)) / np.log(16)).astype(int), 6)
        levels[0] = levels.max(initial=0)
        graph = cls(units, [np.full((n, 2 * degree), -1, np.int64) for _ in range(levels.max(initial=0) + 1)])
        done = 1
        while done < n:
            batch = np.arange(done, min(n, done + max(1, min(done, 512))))
            start = np.zeros(len(batch), np.int64)
            for k in range(len(graph.layers) - 1, -1, -1):
                found, _ = graph._expand(graph.layers[k], units[batch], start[:, None], beam if k <= levels[batch].max() else 1)
                start = found[:, 0]
                new = np.flatnonzero(levels[batch] >= k)
                graph._connect(graph.layers[k], batch[new], found[new])
            done = batch[-1] + 1
        return cls(units, graph.layers)

    def rows(self) -> list[np.ndarray]:
        """The links of each point, layer by layer, as ``from_rows`` takes them."""
        links = np.stack(self.layers, 1)
        held = np.maximum((links >= 0).any(2)[:, ::-1].argmax(1), 0)  # empty layers above its own
        return [links[p, :len(self.layers) - held[p]].ravel() for p in range(len(links))]

    @classmethod
    def from_rows(cls, units: np.ndarray, rows: list[np.ndarray], degree: int = 16) -> SmallWorld:
        layers = np.full((len(rows), max(map(len, rows))), -1, np.int64)
        for p, links in enumerate(rows):
            layers[p, :len(links)] = links
        return cls(units, [np.ascontiguousarray(x) for x in layers.reshape(len(rows), -1, 2 * degree).transpose(1, 0, 2)])

    def _expand(self, layer: np.ndarray, queries: np.ndarray, start: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``beam`` nearest points met from ``start``, nearest first, -1 where fewer were met."""
        n, rows = len(self.units), np.arange(len(queries))
        seen = np.zeros((len(queries), n + 1), bool)
        seen[:, n] = True
        ids = np.full((len(queries), beam), -1, np.int64)
        near = np.full((len(queries), beam), -np.inf)
        ids[:, :start.shape[1]] = start
        near[:, :start.shape[1]] = np.where(start >= 0, np.einsum("qkd,qd->qk", self.units[start], queries), -np.inf)
        np.put_along_axis(seen, np.where(start < 0, n, start), True, 1)
        todo = ids >= 0
        while True:
            live = np.flatnonzero(todo.any(1))
            if not len(live):
                return ids, near
            # Each query expands its nearest unexpanded points.
            best = np.argsort(np.where(todo[live], -near[live], np.inf), axis=1)[:, :max(4, beam // 8)]
            from_ids = np.where(np.take_along_axis(todo[live], best, 1), np.take_along_axis(ids[live], best, 1), -1)
            expanded = todo[live]
            np.put_along_axis(expanded, best, False, 1)
            todo[live] = expanded
            next_ids = np.where(from_ids[:, :, None] < 0, -1, layer[from_ids]).reshape(len(live), -1)
            next_ids = np.sort(next_ids, axis=1)
            fresh = (next_ids >= 0) & ~seen[live[:, None], next_ids]
            fresh[:, 1:] &= next_ids[:, 1:] != next_ids[:, :-1]
            next_ids = np.where(fresh, next_ids, -1)
            seen[live[:, None], np.where(fresh, next_ids, n)] = True
            scores = np.full(next_ids.shape, -np.inf)
            q, c = np.nonzero(fresh)
            scores[q, c] = np.einsum("kd,kd->k", self.units[next_ids[q, c]], queries[live[q]])
            all_ids = np.concatenate([ids[live], next_ids], 1)
            all_near = np.concatenate([near[live], scores], 1)
            all_todo = np.concatenate([todo[live], fresh], 1)
            keep = np.argsort(-all_near, axis=1, kind="stable")[:, :beam]
            ids[live], near[live] = np.take_along_axis(all_ids, keep, 1), np.take_along_axis(all_near, keep, 1)
            todo[live] = np.take_along_axis(all_todo, keep, 1) & (ids[live] >= 0)

    def _diverse(self, point: int, candidates: np.ndarray) -> np.ndarray:
        """Neighbours for a point: near ones that no chosen neighbour is nearer to, then the nearest of the rest."""
        vectors = self.units[candidates]
        near, among = vectors @ self.units[point], vectors @ vectors.T
        order = np.argsort(-near, kind="stable")
        chosen: list[int] = []
        for i in order:
            if len(chosen) == self.degree:
                break
            if not chosen or among[i, chosen].max() < near[i]:
                chosen.append(i)
        rest = [i for i in order if i not in set(chosen)][:self.degree - len(chosen)]
        return candidates[chosen + rest]

    def _connect(self, layer: np.ndarray, points: np.ndarray, found: np.ndarray) -> None:
        for p, near in zip(points, found):
            near = near[(near >= 0) & (near != p)]
            if not len(near):
                continue
            chosen = self._diverse(p, near)
            layer[p, :len(chosen)] = chosen
            for other in chosen:
                free = np.flatnonzero(layer[other] < 0)
                if len(free):
                    layer[other, free[0]] = p
                else:
                    kept = self._diverse(other, np.append(layer[other], p))
                    layer[other] = -1
                    layer[other, :len(kept)] = kept

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        start = np.full((len(queries), 1), self.entry, np.int64)
        for layer in self.layers[:0:-1]:
            start = self._expand(layer, queries, start, 1)[0]
        return self._expand(self.layers[0], queries, start, min(beam, len(self.units)))

    def around(self, queries: np.ndarray, start: np.ndarray, least: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """``query, point, cosine`` of all pairs with at least ``least`` that links of layer 0 reach from ``start``.

        The walk goes on from every point that is near any of the queries, so queries of one dense group share it.
        """
        seen = np.zeros(len(self.units), bool)
        todo = np.unique(start)
        while len(todo):
            seen[todo] = True
            hubs = []
            for part in np.split(todo, range(4096, len(todo), 4096)):
                near = queries @ self.units[part].T
                q, k = np.nonzero(near >= least)
                yield q, part[k], near[q, k]
                hubs.append(np.unique(part[k]))
            found = np.concatenate([np.empty(0, np.int64), *(self.linked[i] for i in np.concatenate(hubs))])
            todo = np.unique(found[~seen[found]])


def _units(vectors: np.ndarray) -> np.ndarray:
    # Scaling by the largest component first keeps the squares finite.
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def linked_pairs(graph: SmallWorld, queries: np.ndarray, least: float, beam: int = 32,
                 audited: int = 64) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """``query, point, cosine`` of the pairs of unit vectors with a cosine of at least ``least``, block by block.

    From the points of its beam a query goes on to all that links of the graph
    lead to.  First ``audited`` queries are compared with the whole shard;
    while the graph misses one of their links, all beams double.  If it still
    does with beams as wide as the shard, the shard is scanned.
    """
    def search(part: np.ndarray, slack: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        ids, near = graph.search(queries[part], beam)
        for q, k, cosine in graph.around(queries[part], ids[near >= least - slack], least - slack):
            linked = cosine >= least - ROUNDING
            yield part[q[linked]], k[linked], cosine[linked]

    audit = np.unique(np.linspace(0, len(queries) - 1, audited).astype(int))
    truth = (queries[audit] @ graph.units.T >= least).sum()
    slack, scan = 0.01, False
    while not scan and sum((cosine >= least).sum() for part in np.split(audit, range(16, len(audit), 16))
              for _, _, cosine in search(part, slack)) < truth:
        scan = beam >= len(graph.units)
        beam, slack = 2 * beam, 2 * slack
    for part in np.split(np.arange(len(queries)), range(512, len(queries), 512)):
        if not scan:
            yield from search(part, slack)
        else:
            near = queries[part] @ graph.units.T
            q, k = np.nonzero(near >= least - ROUNDING)
            yield part[q], k, near[q, k]


def spanning_edges(links: np.ndarray, shared: bool) -> list[tuple[int, int]]:
    """``(row, column)`` of as few links as keep everything connected that a matrix of links connects.

    ``shared`` says that rows and columns are the same points.
    """
    shift = 0 if shared else len(links)
    part = np.arange(shift + links.shape[1])
    edges = []
    for i in np.flatnonzero(links.any(1)):
        columns = np.flatnonzero(links[i])
        parts, first = np.unique(part[columns + shift], return_index=True)
        new = parts != part[i]
        edges += [(i, k) for k in columns[first[new]]]
        if new.any():
            part[np.isin(part, parts[new])] = part[i]
    return edges


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)


def near_vectors(vectors: DataFrame, least: float = 0.93, shard_rows: int = 8192) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors(vec_id, embedding, label)``.

    Rows of one label are linked when their cosine in double precision is at
    least ``least``.  A label is dealt into shards of about ``shard_rows``
    different vectors, each with its own graph, and every vector of the label
    queries every shard.  Equal vectors are searched once and counted each.

    A shard's graph is built once and stored with its vectors.  Each pair of
    shards goes to one task, which notes the links in a matrix of bits and
    returns each vector's number of links and a spanning forest, so a dense
    group costs no row for each of its pairs.

    Null labels and vectors that are null, zero, or hold a null or non-finite
    component link with nothing, nor do rows without an id.  Repeated rows of
    an id count once and each get a row; vectors of unequal length are never
    compared.  An empty table gives no rows.
    """
    rows = cut_lineage(vectors.select(F.col("vec_id").cast("long"), F.col("label"),
                                      F.col("embedding").cast("array<double>").alias("v")))
    takes_part = F.col("label").isNotNull() & F.col("vec_id").isNotNull() & usable("v")
    good = rows.where(takes_part)
    heads = cut_lineage(good.groupBy("label", "v").agg(F.min("vec_id").alias("head"), F.count_distinct("vec_id").alias("copies"))
                        .withColumn("size", F.size("v")))
    per_label = heads.groupBy("label", "size").agg(F.ceil(F.count("*") / shard_rows).cast("int").alias("shards"))
    dealt = heads.join(per_label, ["label", "size"]).withColumn("shard", F.pmod(F.xxhash64("head"), F.col("shards")).cast("int"))
    label = rows.schema["label"].dataType.simpleString()

    def build(shard: pa.Table) -> pa.Table:
        graph = SmallWorld.built(_units(_matrix(shard["v"])))
        return shard.append_column("place", pa.array(range(len(shard)), pa.int32())).append_column("near", pa.array(graph.rows(), pa.list_(pa.int32())))

    stored = cut_lineage(dealt.groupBy("label", "size", "shard").applyInArrow(
        build, f"label {label}, v array<double>, head long, copies long, size int, shards int, shard int, place int, near array<int>"))

    def compare(pair: pa.Table) -> pa.Table:
        low, high = pc.min(pair["shard"]), pc.max(pair["shard"])
        sides = [pair.filter(pc.equal(pair["shard"], s)).sort_by("place") for s in ([low] if low == high else [low, high])]
        ids, copies = zip(*((t["head"].to_numpy(), t["copies"].to_numpy()) for t in sides))
        vectors = [_matrix(t["v"]) for t in sides]
        graphs = [SmallWorld.from_rows(_units(v), t["near"].combine_chunks().to_numpy(zero_copy_only=False)) for v, t in zip(vectors, sides)]
        links = np.zeros((len(ids[0]), len(ids[-1])), bool)
        # A link that one of its two ends misses is found from the other.
        for one, other, seen in ((0, -1, links), (-1, 0, links.T)):
            for q, k, cosine in linked_pairs(graphs[other], graphs[one].units, least):
                # What rounding leaves open is decided on the original vectors.
                for i in np.flatnonzero(np.abs(cosine - least) <= ROUNDING):
                    x, y = vectors[one][q[i]], vectors[other][k[i]]
                    cosine[i] = (x * y).sum() / np.sqrt((x * x).sum() * (y * y).sum())
                seen[q[cosine >= least], k[cosine >= least]] = True
        if low == high:
            np.fill_diagonal(links, False)
        edges = spanning_edges(links, low == high)
        a = [ids[0][i] for i, _ in edges]
        counts = [(ids[0], links @ copies[-1])] + ([] if low == high else [(ids[1], copies[0] @ links)])
        for head, others in counts:
            a += head[others > 0].tolist()
        others = [0] * len(edges) + [n for _, o in counts for n in o[o > 0].tolist()]
        b = [ids[-1][k] for _, k in edges] + [None] * (len(a) - len(edges))
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64()), "others": pa.array(others, pa.int64())})

    # Every two shards of a label meet, and each meets itself.
    partner = F.explode(F.sequence(F.lit(0), F.col("shards") - 1))
    paired = stored.withColumn("partner", partner).withColumns({"low": F.least("shard", "partner"), "high": F.greatest("shard", "partner")})
    found = cut_lineage(paired.groupBy("label", "size", "low", "high").applyInArrow(compare, "a long, b long, others long"))
    counts = found.groupBy(F.col("a").alias("head")).agg(F.sum("others").alias("others"))
    parts = connected_components(found.where("b is not null").select("a", "b")).withColumnRenamed("node", "head")
    named = (heads.join(counts, "head", "left").join(parts, "head", "left")
             .select("label", "v", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "head").alias("component_id")))
    linked = good.join(named, ["label", "v"]).select("vec_id", "n_links", "component_id")
    alone = rows.where(~takes_part).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.union(alone).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
