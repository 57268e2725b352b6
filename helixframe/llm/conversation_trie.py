"""Shared openings of conversations: a trie whose nodes are found by hashed prefixes at two-fattest depths."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from helixframe.llm.common import placed
from helixframe.session import cut_lineage

#: A long conversation is stored in runs of this many turns.
RUN = 1024
#: A task hands on its trie and starts a new one beyond this many turns.
HELD = 1 << 18
#: Conversation ids are joined to texts of this many before they are hashed.
JOINED = 1 << 14

NODE = ["depth", "a", "b"]


def two_fattest(low: int, high: int) -> int:
    """The number from ``low + 1`` to ``high`` that the largest power of two divides."""
    return high & (-1 << ((low ^ high).bit_length() - 1))


@dataclass(slots=True, eq=False)
class Edge:
    """A compacted node: it stands for every prefix from ``above + 1`` to ``depth`` turns of its conversation."""

    parent: Edge | None
    above: int
    depth: int
    #: 16 bytes for each prefix of the conversation that made the edge, the empty one first.
    keys: bytes
    sizes: np.ndarray
    base: int
    members: int = 0
    smallest: int | None = None

    def key(self, depth: int) -> bytes:
        return self.keys[16 * depth:16 * depth + 16]

    def add(self, members: int, smallest: int) -> None:
        self.members += members
        self.smallest = smallest if self.smallest is None else min(self.smallest, smallest)


class FatTrie:
    """A compacted trie of conversations, given by the hashes of their prefixes.

    ``handles`` finds an edge by its prefix at the two-fattest depth it
    covers, so the edge where a conversation leaves the trie takes a number of
    lookups logarithmic in its length.
    """

    def __init__(self) -> None:
        self.roots: dict[bytes, Edge] = {}
        self.handles: dict[bytes, Edge] = {}
        self.tops: dict[bytes, Edge] = {}
        self.turns = 0

    def _enter(self, edge: Edge) -> None:
        self.handles[edge.key(two_fattest(edge.above, edge.depth))] = edge
        self.tops[edge.key(edge.above + 1)] = edge

    def leaving_edge(self, root: Edge, keys: bytes) -> tuple[Edge, int]:
        """The lowest edge that shares a prefix with a conversation, and the length of the longest shared one."""
        length = len(keys) // 16 - 1
        at, low, high, leaving = root, 0, length, None
        while low < high and leaving is None:
            middle = two_fattest(low, high)
            edge = self.handles.get(keys[16 * middle:16 * middle + 16])
            if edge is None:
                high = middle - 1
            elif edge.depth <= length and edge.key(edge.depth) == keys[16 * edge.depth:16 * edge.depth + 16]:
                at, low = edge, edge.depth
            else:
                leaving = edge
        if leaving is None and at.depth < length:
            leaving = self.tops.get(keys[16 * at.depth + 16:16 * at.depth + 32])
        if leaving is None:
            return at, at.depth
        same, differs = leaving.above + 1, min(leaving.depth, length) + 1
        while differs - same > 1:
            middle = (same + differs) // 2
            if leaving.key(middle) == keys[16 * middle:16 * middle + 16]:
                same = middle
            else:
                differs = middle
        return leaving, same

    def insert(self, keys: bytes, sizes: np.ndarray, base: int, members: int, smallest: int) -> None:
        """Add ``members`` equal conversations whose first turn has the depth ``base + 1``."""
        length = len(keys) // 16 - 1
        root = self.roots.get(keys[:16])
        if root is None:
            root = self.roots[keys[:16]] = Edge(None, 0, 0, keys[:16], sizes[:0], base)
        edge, shared = self.leaving_edge(root, keys)
        if shared < edge.depth:  # the edge is cut where the conversation ends or leaves it
            del self.handles[edge.key(two_fattest(edge.above, edge.depth))]
            upper = Edge(edge.parent, edge.above, shared, edge.keys, edge.sizes, base)
            edge.parent, edge.above = upper, shared
            self._enter(upper)
            self._enter(edge)
            edge = upper
        if shared < length:
            edge = Edge(edge, shared, length, keys, sizes, base)
            self._enter(edge)
            self.turns += length - shared
        edge.add(members, smallest)

    def nodes(self) -> pa.RecordBatch:
        """Every prefix that the edges stand for, with its parent, the conversations that start with it and its size."""
        edges = sorted({*self.handles.values(), *self.roots.values()}, key=lambda e: -e.depth)
        for edge in edges:
            if edge.parent is not None:
                edge.parent.add(edge.members, edge.smallest)
        # The root of a later run is the last prefix of the run before it, which already stands for it.
        first = [e for e in self.roots.values() if e.base == 0]
        edges = [e for e in edges if e.parent is not None]
        lengths = [e.depth - e.above for e in edges]

        def keys(shift: int) -> np.ndarray:
            cut = (e.keys[16 * (e.above + shift):16 * (e.depth + shift)] for e in edges)
            return np.frombuffer(b"".join([*(e.keys for e in first), *cut]), np.int64).reshape(-1, 2)

        key, up = keys(1), keys(0)
        none = np.zeros(len(first), np.int64)
        depth = np.concatenate([none, *(np.arange(e.above, e.depth) + e.base + 1 for e in edges)])
        size = np.concatenate([none, *(e.sizes[e.above:e.depth] for e in edges)])
        members, smallest = (np.concatenate([np.array([getattr(e, c) for e in first], np.int64),
                                             np.repeat(np.array([getattr(e, c) for e in edges], np.int64), lengths)])
                             for c in ("members", "smallest"))
        return pa.RecordBatch.from_arrays([pa.array(c) for c in (depth, key[:, 0], key[:, 1], up[:, 0], up[:, 1],
                                                                 members, smallest, size)],
                                          names=[*NODE, "up_a", "up_b", "n_convs", "conv_id", "size"])


def prefix_runs(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """``conv_id, run, keys, sizes``: up to ``RUN`` turns of a conversation, with the hashes of all its prefixes.

    A prefix is known by two 64-bit numbers: its turns' hashes, each taken with
    its place, combined by exclusive or.  That can be continued from run to run.
    """
    told = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    slim = told.select("conv_id", "turn", F.xxhash64("role", "text").alias("a"),
                       F.xxhash64(F.lit(1), "text", F.length("role"), "role").alias("b"),
                       F.octet_length("text").cast("long").alias("size"))
    slim = placed(slim, "conv_id", ["turn", "a", "b"]).select(
        "conv_id", "place", F.xxhash64("place", "a").alias("a"), F.xxhash64(F.lit(1), "b", "place").alias("b"), "size")
    runs = (slim.groupBy("conv_id", F.floor(F.col("place") / RUN).alias("run"))
            .agg(F.array_sort(F.collect_list(F.struct("place", "a", "b", "size"))).alias("t"),
                 F.bit_xor("a").alias("all_a"), F.bit_xor("b").alias("all_b")))
    before = Window.partitionBy("conv_id").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select("conv_id", "run", F.coalesce(F.bit_xor("all_a").over(before), F.lit(0)).alias("from_a"),
                       F.coalesce(F.bit_xor("all_b").over(before), F.lit(0)).alias("from_b"),
                       F.col("t.a").alias("a"), F.col("t.b").alias("b"), F.col("t.size").alias("sizes"))
    if conversations is not None:
        silent = (conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")).distinct()
                  .join(runs.select("conv_id"), "conv_id", "left_anti"))
        none = F.array().cast("array<long>")
        zero = F.lit(0).cast("long")
        runs = runs.union(silent.select("conv_id", zero, zero, zero, none, none, none))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = []
            for start_a, start_b, a, b in zip(*(batch[c] for c in ("from_a", "from_b", "a", "b"))):
                both = np.column_stack([np.concatenate([[start.as_py()], part.values.to_numpy()]).astype(np.int64)
                                        for start, part in ((start_a, a), (start_b, b))])
                keys.append(np.bitwise_xor.accumulate(both).tobytes())
            yield pa.RecordBatch.from_arrays([batch["conv_id"], batch["run"], pa.array(keys, pa.binary()), batch["sizes"]],
                                             names=["conv_id", "run", "keys", "sizes"])

    return cut_lineage(runs.mapInArrow(scan, "conv_id long, run long, keys binary, sizes array<long>"))


def _nodes(runs: DataFrame) -> DataFrame:
    """One row for each different prefix: each task builds tries of its conversations, whose nodes are then merged."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = FatTrie()
        for batch in batches:
            equal: dict[bytes, list] = {}
            for conv, run, keys, sizes in zip(*(batch[c] for c in ("conv_id", "run", "keys", "sizes"))):
                seen = equal.setdefault(keys.as_py(), [sizes.values.to_numpy(), run.as_py() * RUN, 0, conv.as_py()])
                seen[2:] = seen[2] + 1, min(seen[3], conv.as_py())
            for keys, (sizes, base, members, smallest) in equal.items():
                trie.insert(keys, sizes, base, members, smallest)
            if trie.turns > HELD:
                yield trie.nodes()
                trie = FatTrie()
        if trie.roots:
            yield trie.nodes()

    found = runs.mapInArrow(scan, "depth long, a long, b long, up_a long, up_b long, n_convs long, conv_id long, size long")
    return found.groupBy(*NODE).agg(F.min("up_a").alias("up_a"), F.min("up_b").alias("up_b"),
                                    F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id"),
                                    F.min("size").alias("size"))


def _below(runs: DataFrame, nodes: DataFrame) -> DataFrame:
    """``n_leaves`` and ``saved_tokens`` of every prefix, without a walk over the trie.

    A node belongs to its smallest conversation, which then owns all nodes
    further down its own path too.  So the leaves below a node are the
    conversations through it that own a leaf, and the repeated turns below it
    are the turns that those conversations do not own.
    """
    owners = nodes.groupBy("conv_id").agg(F.min("depth").alias("owned"), F.max((F.col("n_children") == 0).cast("long")).alias("leaf"))
    spare = F.transform("sizes", lambda s, i: F.when(F.col("owned").isNull() | (F.col("run") * RUN + i + 1 < F.col("owned")), s)
                        .otherwise(F.lit(0)))
    later = Window.partitionBy("conv_id").orderBy(F.desc("run")).rowsBetween(Window.unboundedPreceding, -1)
    told = (runs.join(owners, "conv_id", "left").select("conv_id", "run", "keys", F.coalesce("leaf", F.lit(0)).alias("leaf"), spare.alias("spare"))
            .withColumn("later", F.coalesce(F.sum(F.aggregate("spare", F.lit(0).cast("long"), lambda x, y: x + y)).over(later), F.lit(0))))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for run, keys, leaf, spare, later in zip(*(batch[c] for c in ("run", "keys", "leaf", "spare", "later"))):
                # The empty prefix has no text; that of a later run was counted in the run before.
                skip = int(run.as_py() > 0)
                saved = np.concatenate([[0], spare.values.to_numpy()])[::-1].cumsum()[::-1] + later.as_py()
                key = np.frombuffer(keys.as_py(), np.int64).reshape(-1, 2)
                depth = np.arange(len(key)) + run.as_py() * RUN
                parts.append(np.column_stack([depth, key, np.full(len(key), leaf.as_py()), saved])[skip:])
            table = np.concatenate([np.empty((0, 5), np.int64), *parts]).astype(np.int64)
            table = table[table[:, 3:].any(1)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in table.T], names=[*NODE, "n_leaves", "saved_tokens"])

    return (told.mapInArrow(scan, "depth long, a long, b long, n_leaves long, saved_tokens long")
            .groupBy(*NODE).agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens")))


def _ends(runs: DataFrame) -> DataFrame:
    """``ends_sha256`` of every prefix with which a conversation ends, hashed as a stream of ids in their order."""
    last = F.substring("keys", F.octet_length("keys") - 15, F.lit(16))
    ends = (runs.groupBy("conv_id").agg(F.max_by(F.struct((F.col("run") * RUN + F.size("sizes")).alias("depth"), last.alias("key")), "run").alias("e"))
            .select("e.depth", "e.key", "conv_id"))

    def join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = list(zip(*(batch[c].to_pylist() for c in ("depth", "key", "conv_id"))))
            cuts = [i for i in range(len(rows)) if i % JOINED == 0 or rows[i][:2] != rows[i - 1][:2]]
            parts = [(*rows[i], ",".join(str(r[2]) for r in rows[i:j])) for i, j in zip(cuts, [*cuts[1:], len(rows)])]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*parts), (pa.int64(), pa.binary(), pa.int64(), pa.string()))],
                                             names=["depth", "key", "conv_id", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, sha = None, None

        def row() -> pa.RecordBatch:
            a, b = np.frombuffer(node[1], np.int64).tolist()
            return pa.RecordBatch.from_pylist([{"depth": node[0], "a": a, "b": b, "ends_sha256": sha.hexdigest()}])

        for batch in batches:
            for depth, key, ids in zip(*(batch[c].to_pylist() for c in ("depth", "key", "ids"))):
                if (depth, key) != node:
                    if node is not None:
                        yield row()
                    node, sha = (depth, key), hashlib.sha256(ids.encode())
                else:
                    sha.update(b"," + ids.encode())
        if node is not None:
            yield row()

    order = ["depth", "key", "conv_id"]
    joined = (ends.repartitionByRange(*order).sortWithinPartitions(*order)
              .mapInArrow(join_ids, "depth long, key binary, conv_id long, ids string"))
    return (joined.repartition("depth", "key").sortWithinPartitions(*order)
            .mapInArrow(digest, "depth long, a long, b long, ends_sha256 string"))


def shared_openings(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each different opening of the conversations in ``turns(conv_id, turn, role, text)``.

    An opening is the first ``depth`` turns, the empty one included.  Columns:
    ``conv_id`` (the smallest conversation that starts with it), ``depth``,
    ``parent_conv_id``, ``n_convs``, ``n_children`` and ``n_leaves`` in the trie
    of all openings, ``saved_tokens`` (bytes of turns at or below it that
    need not be processed again when conversations share them) and
    ``ends_sha256`` (digest of the ids of conversations that end there).

    Turns are ordered by ``turn``, null first, and by a hash of their content
    where that ties, so repeated turns stay.  A null role or text counts as
    empty.  Turns without a conversation are left out.  ``conversations`` may
    name ones that have no turn.  Without any conversation there is no row.
    """
    runs = prefix_runs(turns, conversations)
    found = cut_lineage(_nodes(runs))
    children = (found.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("up_a").alias("a"), F.col("up_b").alias("b"))
                .agg(F.count("*").alias("n_children")))
    nodes = cut_lineage(found.join(children, NODE, "left").fillna(0, ["n_children"]))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("up_a"), F.col("b").alias("up_b"),
                           F.col("conv_id").alias("parent_conv_id"))
    nothing = F.lit(hashlib.sha256(b"").hexdigest())
    return (nodes.join(_below(runs, nodes), NODE, "left").join(_ends(runs), NODE, "left")
            .join(parents, ["depth", "up_a", "up_b"], "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children",
                    F.coalesce("n_leaves", F.lit(0)).alias("n_leaves"), F.coalesce("saved_tokens", F.lit(0)).alias("saved_tokens"),
                    F.coalesce("ends_sha256", nothing).alias("ends_sha256")))
