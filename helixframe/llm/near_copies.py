"""Near-copies of documents by one-permutation MinHash, banded buckets and star-shaped candidate pairs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helixframe.llm.common import connected_components
from helixframe.session import cut_lineage

#: Bins of the one permutation, split into bands.
BINS = 256
#: Two sets of just the similarity asked for miss each other in all bands at most this often.
MISSED = 1 / 100_000
#: The sketch holds one bit per bin.  A pair is confirmed on its full sets unless its sketches differ by this many
#: standard deviations more than those of two sets of just the similarity asked for.  Sets of fewer than ``SKETCHED``
#: shingles are always confirmed.
MARGIN, SKETCHED = 6, 50
#: Orders in which buckets choose their centres, so that a large group of copies gets several.
CENTRES = 8
REMEMBERED = 500_000

_U = np.uint64


def _mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of unsigned 64-bit numbers."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


class WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) > REMEMBERED:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def shingles(text: bytes, hashes: WordHashes, n: int = 5) -> np.ndarray:
    """Sorted distinct hashes of a UTF-8 text's ``n``-word shingles; a shorter text is one shingle, no word none."""
    words = text.lower().split()  # of bytes: lower-cases A-Z only and splits at ASCII white space only
    if not words:
        return np.empty(0, _U)
    w = np.fromiter(map(hashes.__getitem__, words), _U, len(words))
    size = min(n, len(w))
    runs = np.full(len(w) - size + 1, size, _U)
    for k in range(size):
        runs = runs * _U(0x9E3779B97F4A7C15) + w[k:len(w) - size + 1 + k]
    return np.unique(_mixed(runs))


def band_rows(percent: int) -> int:
    """Bins in a band: as many as ``MISSED`` allows, as longer bands bring fewer chance pairs together."""
    return max(r for r in range(1, 17) if r == 1 or (1 - (percent / 100) ** r) ** (BINS // r) <= MISSED)


_rng = np.random.default_rng(7)
#: For every bin a fixed random order of bins to borrow from while it is empty, and odd factors that combine a band.
_BORROW = _rng.integers(0, BINS, (64, BINS))
_FACTORS = _rng.integers(0, 2 ** 62, 16).astype(_U) * _U(2) + _U(1)


def signature(values: np.ndarray) -> np.ndarray:
    """The least hash of each bin; an empty bin borrows from the first full bin in its own random order."""
    bins, first = np.unique((values >> _U(56)).astype(np.int64), return_index=True)
    out, full = np.zeros(BINS, _U), np.zeros(BINS, bool)
    out[bins], full[bins] = values[first], True
    empty = np.flatnonzero(~full)
    for order in _BORROW:
        if not len(empty):
            break
        source = order[empty]
        found = full[source]
        out[empty[found]] = out[source[found]]
        empty = empty[~found]
    if len(empty):  # few full bins: each other bin takes the least hash in an order of its own
        out[empty] = _mixed(values[:, None] ^ _mixed(empty.astype(_U) + _U(1))).min(0)
    return out


def _signed(x: np.ndarray) -> np.ndarray:
    return x.astype(_U).view(np.int64)


def _lists(parts: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, parts)])
    flat = np.concatenate(parts) if parts else np.empty(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat, pa.int64()))


def _texts(batch: pa.RecordBatch) -> Iterator[bytes]:
    return (t.as_py() or b"" for t in batch["text"])


def signatures(docs: DataFrame, rows: int) -> DataFrame:
    """``doc_id, n_shingles, s1, s2`` (the set's 128-bit key), ``bands`` of ``rows`` bins and the one-bit ``sketch``."""
    n_bands = BINS // rows
    salts = _mixed(np.arange(1, n_bands + 1).astype(_U))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            n, s1, s2, bands, sketches = [], [], [], [], []
            for text in _texts(batch):
                values = shingles(text, hashes)
                n.append(len(values))
                s1.append(int(_signed(values.sum(keepdims=True, dtype=_U))[0]))
                s2.append(int(_signed(_mixed(values).sum(keepdims=True, dtype=_U))[0]))
                if len(values):
                    bins = _mixed(signature(values))
                    banded = bins[:n_bands * rows].reshape(n_bands, rows) * _FACTORS[:rows]
                    bands.append(_signed(_mixed(banded.sum(1, dtype=_U) + salts)))
                    sketches.append(np.packbits((bins & _U(1)).astype(np.uint8)).view(np.int64))
                else:
                    bands.append(np.empty(0, np.int64))
                    sketches.append(np.empty(0, np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(n, pa.int64()), pa.array(s1, pa.int64()), pa.array(s2, pa.int64()),
                 _lists(bands), _lists(sketches)], names=["doc_id", "n_shingles", "s1", "s2", "bands", "sketch"])

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary").alias("text"))
            .mapInArrow(scan, "doc_id long, n_shingles long, s1 long, s2 long, bands array<long>, sketch array<long>"))


def shingle_sets(docs: DataFrame) -> DataFrame:
    """``doc_id, shingles``: the full set of each document as sorted hashes."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            sets = [_signed(shingles(text, hashes)) for text in _texts(batch)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], _lists(sets)], names=["doc_id", "shingles"])

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary").alias("text"))
            .mapInArrow(scan, "doc_id long, shingles array<long>"))


def _likely(docs: DataFrame, found: DataFrame, bits: int = 1 << 26) -> DataFrame:
    """The documents whose hashed id is marked in a bitmap of the ``found`` ids, so that few texts are shuffled.

    The bitmap is broadcast and takes ``bits`` / 8 bytes at most, whatever the
    number of ids; a full one would let every document through.
    """
    at = F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(bits))
    page, place = F.floor(at / 32768).alias("_page"), at % 32768
    marks = found.groupBy(page).agg(F.bitmap_construct_agg(place).alias("_marks"))
    byte = F.conv(F.hex(F.substring("_marks", (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = byte.bitwiseAND(F.pow(F.lit(2), place % 8).cast("int")) > 0
    return (docs.withColumn("_page", page).join(F.broadcast(marks), "_page").where(marked)
            .select("doc_id", "text"))


def _similar(a: str, b: str, percent: int):
    """Whether two full sets reach the similarity."""
    shared = F.size(F.array_intersect(a, b))
    return 100 * shared >= percent * (F.size(a) + F.size(b) - shared)


def _alike(a: str, b: str, percent: int):
    """Whether two members may reach the similarity, by set size and sketch."""
    differ = sum((F.bit_count(F.col(f"{a}.sketch")[k].bitwiseXOR(F.col(f"{b}.sketch")[k])) for k in range(BINS // 64)),
                 F.lit(0))
    small = F.least(f"{a}.n", f"{b}.n")
    # Half of the unequal bins differ in their bit.  Empty bins only repeat others, so the full ones set the spread.
    expected = (1 - percent / 100) / 2
    full = BINS * (1 - F.exp(-small / BINS))
    most = BINS * (expected + MARGIN * F.sqrt(expected * (1 - expected) / full))
    return ((small < SKETCHED) | (differ <= most)) & (100 * small >= percent * F.greatest(f"{a}.n", f"{b}.n"))


def near_copies(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs(doc_id, text)``.

    Documents whose sets of 5-word shingles have a similarity of at least
    ``percent`` (80 or more) are linked; a component is named after its
    smallest ``doc_id``, which is the one kept.

    Equal sets are one node.  In every bucket the smallest node is the centre
    of a star of candidate pairs; the members that this leaves outside the
    centre's component are then compared with the whole bucket, so a chain of
    copies is found although its ends differ.  Candidates are confirmed on
    their full sets.

    A null, empty or blank text has no shingle and is linked with nothing.
    Rows that share an id count as one document; a row without an id is kept,
    with a null component.
    """
    rows = cut_lineage(signatures(docs, band_rows(percent)))
    key = ["n_shingles", "s1", "s2"]
    heads = cut_lineage(rows.where("n_shingles > 0").groupBy(*key).agg(F.min("doc_id").alias("head")))
    nodes = (rows.join(heads.select(F.col("head").alias("doc_id"), *key), ["doc_id", *key], "left_semi")
             .dropDuplicates(["doc_id"]))
    entries = nodes.select(F.explode("bands").alias("band"), F.col("doc_id").alias("node"))
    turn = F.xxhash64("node", F.pmod("band", F.lit(CENTRES)))
    buckets = cut_lineage(entries.groupBy("band").agg(F.min(F.struct(turn, "node")).alias("least"),
                                                      F.count("*").alias("members"))
                          .where("members > 1").select("band", F.col("least.node").alias("centre")))
    facts = nodes.select(F.col("doc_id").alias("node"), F.struct(F.col("n_shingles").alias("n"), "sketch").alias("f"))
    members = cut_lineage(entries.join(buckets, "band").join(facts, "node").select("band", "centre", "node", "f"))

    hub = members.where("node = centre").select("node", "f").dropDuplicates(["node"])
    stars = (members.where("node <> centre").select("centre", "node", "f").dropDuplicates(["centre", "node"])
             .join(hub.select(F.col("node").alias("centre"), F.col("f").alias("g")), "centre")
             .where(_alike("f", "g", percent)).select(F.least("centre", "node").alias("a"), F.greatest("centre", "node").alias("b")))
    stars = cut_lineage(stars.distinct())
    found = cut_lineage(members.select(F.col("node").alias("doc_id")).distinct())
    sets = cut_lineage(shingle_sets(_likely(docs, found).join(found, "doc_id", "left_semi").dropDuplicates(["doc_id"])))
    links = cut_lineage(stars.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("sa")), "a")
                        .join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("sb")), "b")
                        .where(_similar("sa", "sb", percent)).select("a", "b"))
    parts = connected_components(links)

    # What is still apart from its bucket's centre meets the bucket's other members.
    placed = (members.join(parts, "node", "left").withColumn("part", F.coalesce("component", "node"))
              .join(parts.select(F.col("node").alias("centre"), F.col("component").alias("main")), "centre", "left")
              .withColumn("main", F.coalesce("main", "centre")))
    placed = cut_lineage(placed.select("band", "node", "f", "part", (F.col("part") == F.col("main")).alias("inside")))
    apart = placed.where("not inside").select("band").distinct()
    whole = cut_lineage(placed.join(apart, "band", "left_semi")
                        .join(sets.join(nodes.select("doc_id", "bands"), "doc_id")
                              .withColumnRenamed("doc_id", "node"), "node"))
    # A pair that shares several buckets is confirmed in one of them.
    once = F.array_min(F.array_intersect("x.bands", "y.bands")) == F.col("x.band")
    x, y = whole.where("not inside").alias("x"), whole.alias("y")
    rest = (x.join(y, (F.col("x.band") == F.col("y.band")) & (F.col("x.part") != F.col("y.part"))
                   & (F.col("y.inside") | (F.col("x.node") < F.col("y.node"))) & _alike("x.f", "y.f", percent)
                   & once & _similar("x.shingles", "y.shingles", percent))
            .select(F.col("x.node").alias("a"), F.col("y.node").alias("b")))
    links = links.union(cut_lineage(rest))
    parts = connected_components(links).select(F.col("node").alias("head"), "component")

    named = heads.join(parts, "head", "left").select(*key, F.coalesce("component", "head").alias("component"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return (rows.select("doc_id", *key).join(named, key, "left")
            .select("doc_id", "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def without_copies(docs: DataFrame, percent: int = 80) -> DataFrame:
    """One row, with all its columns, of each group of near-copies in ``docs(doc_id, text, ...)``.

    Rows that share an id but not their text are documents of their own, and of
    rows with equal id and text one stays.  Null, empty and blank texts are no
    copies of others.  An empty table gives an empty result.
    """
    keyed = docs.withColumn("_key", F.xxhash64(F.col("doc_id").cast("long"), "text"))
    found = near_copies(keyed.select(F.col("_key").alias("doc_id"), "text"), percent)
    # Documents that occur once and are kept, most of all, are not listed.
    listed = cut_lineage(found.groupBy(F.col("doc_id").alias("_key")).agg(F.min("kept").alias("kept"), F.count("*").alias("rows"))
                         .where("not kept or rows > 1").select("_key", "kept"))
    repeated = keyed.join(listed.where("kept"), "_key", "left_semi").dropDuplicates(["_key"])
    return keyed.join(listed, "_key", "left_anti").unionByName(repeated).select(docs.columns)
