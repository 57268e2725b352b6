"""Benchmark passages in documents: a positional inverted index in segments, searched from the rarest words on."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helixframe.llm.near_copies import WordHashes
from helixframe.session import cut_lineage

#: Words are runs of letters a-z, digits and characters beyond ASCII; A-Z count as a-z.  All other bytes separate them.
_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
#: Words of a segment, unless one document alone has more.
SEGMENT = 1 << 20
#: Segments in a file: a task that writes or reads the index holds a file's segments in memory.
FILE_SEGMENTS = 4
#: Unused places between two documents of a segment, so that no match spans both.
GAP = 64
#: A long item is searched in pieces of this many words, which overlap by a window.
PIECE = 1024
#: Words of all items that are sent to the tasks at once (8 bytes each); more items take further passes.
BLOCK = 1 << 21
#: Postings of rare words that a search follows at once.
FOLLOWED = 1 << 20

_INDEX = ("segment long, doc_ids array<long>, n_words array<int>, terms array<long>, counts array<int>, "
          "steps array<int>")


def words(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_BYTES).split()


def _hashed(found: list[bytes], hashes: WordHashes) -> np.ndarray:
    return np.fromiter(map(hashes.__getitem__, found), np.uint64, len(found)).view(np.int64)


def _list(values: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pa.array(values, kind))


def _starts(n_words: np.ndarray) -> np.ndarray:
    """The first place of each document of a segment, and the place after the last."""
    return np.concatenate([[0], np.cumsum(n_words.astype(np.int64) + GAP)])


def build_index(docs: DataFrame) -> DataFrame:
    """The stored postings of ``docs(doc_id, text)``: one row for each segment of about ``SEGMENT`` words.

    ``terms`` are the sorted hashes of the segment's words and ``counts`` their
    numbers of postings.  ``steps`` holds all postings, by term and place, each
    as its distance from the one before.
    """

    def segment(number: int, ids: list, parts: list[np.ndarray]) -> pa.RecordBatch:
        n_words = np.fromiter(map(len, parts), np.int64, len(parts))
        hashed = np.concatenate(parts)
        places = np.arange(len(hashed)) + np.repeat(np.arange(len(parts)) * GAP, n_words)
        order = np.argsort(hashed, kind="stable")
        terms, counts = np.unique(hashed, return_counts=True)
        return pa.RecordBatch.from_arrays(
            [pa.array([number], pa.int64()), pa.array([ids], pa.list_(pa.int64())), _list(n_words, pa.int32()),
             _list(terms, pa.int64()), _list(counts, pa.int32()), _list(np.diff(places[order], prepend=0), pa.int32())],
            names=["segment", "doc_ids", "n_words", "terms", "counts", "steps"])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, number = WordHashes(), TaskContext.get().partitionId() << 32
        ids, parts, size = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids.append(doc_id.as_py())
                parts.append(_hashed(words(text.as_py()), hashes))
                size += len(parts[-1]) + GAP
                if size >= SEGMENT:
                    yield segment(number, ids, parts)
                    ids, parts, size, number = [], [], 0, number + 1
        if ids:
            yield segment(number, ids, parts)

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary").alias("text"))
    return cut_lineage(texts.mapInArrow(scan, _INDEX), FILE_SEGMENTS)


def _pieces(items: DataFrame, window: int) -> DataFrame:
    """``item, terms``: the hashed words of each item, long ones in overlapping pieces."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            names, terms = [], []
            for item, text in zip(batch["item"].to_pylist(), batch["text"]):
                found = _hashed(words(text.as_py()), hashes)
                for start in range(0, max(min(len(found), 1), len(found) - window + 1), PIECE):
                    names.append(item)
                    terms.append(found[start:start + PIECE + window - 1])
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(terms, pa.list_(pa.int64()))],
                                             names=["item", "terms"])

    return (items.select(F.col("item_id").cast("string").alias("item"),
                         F.col("text").cast("string").cast("binary").alias("text"))
            .mapInArrow(scan, "item string, terms array<long>").distinct())


class Passages:
    """The pieces of a block of items, one after the other."""

    def __init__(self, table: pa.Table, window: int):
        self.names = table["item"].to_pylist()
        terms = table["terms"].combine_chunks()
        self.terms = terms.flatten().to_numpy()
        sizes = terms.value_lengths().to_numpy().astype(np.int64)
        ends = np.cumsum(sizes)
        self.piece = np.repeat(np.arange(len(sizes)), sizes)
        self.first, self.last = (ends - sizes)[self.piece], ends[self.piece] - 1
        #: Words that a match must hold: a window, or the whole of a shorter item.
        self.needed = np.minimum(sizes, window)[self.piece]
        self.reach = window

    def rarest(self, counts: np.ndarray) -> np.ndarray:
        """The places of the rarest word of every window, without windows that hold a word with no posting."""
        found = []
        for size in np.unique(self.needed):
            starts = np.flatnonzero((self.needed == size) & (np.arange(len(self.terms)) + size - 1 <= self.last))
            inside = np.lib.stride_tricks.sliding_window_view(counts, size)[starts]
            rare = starts + inside.argmin(1)
            found.append(rare[counts[rare] > 0])
        return np.unique(np.concatenate([np.empty(0, np.int64), *found]))


class Segment:
    """The posting lists of one segment as sorted keys of term and place."""

    def __init__(self, terms: np.ndarray, counts: np.ndarray, steps: np.ndarray):
        self.terms, self.counts = terms, counts
        self.places = np.cumsum(steps, dtype=np.int64)
        self.ends = np.cumsum(counts, dtype=np.int64)
        self.keys = (np.repeat(np.arange(len(terms)), counts) << 32) + self.places

    def occurs(self, term: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Whether the list of each term has a place from ``low`` to ``high``."""
        at = np.searchsorted(self.keys, (term << 32) + np.maximum(low, 0))
        return (term >= 0) & (self.keys[np.minimum(at, len(self.keys) - 1)] <= (term << 32) + high) & (at < len(self.keys))

    def matches(self, passages: Passages, slop: int) -> Iterator[tuple[np.ndarray, ...]]:
        """``(piece, first place, last place)`` of exact matches, and ``(piece, place)`` of near ones, block by block.

        The postings of the rarest word of each window are followed.  Its
        neighbours in the item are looked up in their own lists, shifted by
        their offsets, outwards until one is missing.
        """
        if not len(self.terms) or not len(passages.terms):
            return
        term = np.minimum(np.searchsorted(self.terms, passages.terms), len(self.terms) - 1)
        term = np.where(self.terms[term] == passages.terms, term, -1)
        counts = np.where(term < 0, 0, self.counts[term]).astype(np.int64)
        seeds = passages.rarest(counts)
        blocks = np.cumsum(counts[seeds]) // FOLLOWED
        for part in np.split(seeds, np.flatnonzero(np.diff(blocks)) + 1):
            n = counts[part]
            seed = np.repeat(part, n)
            nth = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            place = self.places[self.ends[term[seed]] - self.counts[term[seed]] + nth]

            def run(step: int, near: bool) -> np.ndarray:
                length, live = np.zeros(len(seed), np.int64), np.arange(len(seed))
                for k in range(1, passages.reach):
                    word = seed[live] + k * step
                    inside = (word >= passages.first[seed[live]]) & (word <= passages.last[seed[live]])
                    live, word = live[inside], word[inside]
                    low = place[live] - slop if near else place[live] + k * step
                    high = place[live] + slop if near else low
                    live = live[self.occurs(term[word], low, high)]
                    length[live] = k
                return length

            before, after = run(-1, False), run(1, False)
            whole = before + after + 1 >= passages.needed[seed]
            close = run(-1, True) + run(1, True) + 1 >= passages.needed[seed]
            yield (passages.piece[seed[whole]], (place - before)[whole], (place + after)[whole],
                   passages.piece[seed[close]], place[close])


def _search(index: DataFrame, block: pa.Table, window: int, slop: int) -> DataFrame:
    """The documents of an index that hold passages of a block of items."""
    # The block has a fixed greatest size.
    sent = index.sparkSession.sparkContext.broadcast(block)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passages = Passages(sent.value, window)
        for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
            n_words, terms, counts, steps = (row[c].flatten().to_numpy() for c in ("n_words", "terms", "counts", "steps"))
            starts = _starts(n_words)
            edges = np.zeros(starts[-1] + 1, np.int64)
            exact, near = set(), set()
            for piece, first, last, near_piece, place in Segment(terms, counts, steps).matches(passages, slop):
                np.add.at(edges, first, 1)
                np.add.at(edges, last + 1, -1)
                for found, pieces, places in ((exact, piece, first), (near, near_piece, place)):
                    doc = np.searchsorted(starts, places, "right") - 1
                    found.update(map(tuple, np.unique(np.column_stack([doc, pieces]), axis=0).tolist()))
            hit = np.flatnonzero(np.diff((np.cumsum(edges) > 0).astype(np.int8), prepend=0, append=0)).reshape(-1, 2)
            docs: dict[int, tuple[list, set, set]] = {}
            for doc, (start, end) in zip((np.searchsorted(starts, hit[:, 0], "right") - 1).tolist(), hit):
                docs.setdefault(doc, ([], set(), set()))[0].append({"start": start - starts[doc], "end": end - starts[doc]})
            for k, found in ((1, exact), (2, near)):
                for doc, piece in found:
                    if passages.names[piece] is not None:
                        docs.setdefault(doc, ([], set(), set()))[k].add(passages.names[piece])
            yield pa.RecordBatch.from_pylist(
                [{"segment": row["segment"][0].as_py(), "doc": doc, "spans": spans, "items": list(a), "near": list(b)}
                 for doc, (spans, a, b) in docs.items()],
                pa.schema([("segment", pa.int64()), ("doc", pa.int32()),
                           ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                           ("items", pa.list_(pa.string())), ("near", pa.list_(pa.string()))]))

    return index.mapInArrow(scan, "segment long, doc int, spans array<struct<start: long, end: long>>, "
                                  "items array<string>, near array<string>")


def passages_in_documents(docs: DataFrame, items: DataFrame, window: int = 10, slop: int = 15) -> DataFrame:
    """``doc_id, n_words, n_hit, spans, items, near_items`` for every row of ``docs(doc_id, text)``.

    A passage is ``window`` consecutive words of an item of
    ``items(item_id, text)``, or the whole of an item with fewer.  ``spans``
    are the ranges of document words that lie in an occurrence of a passage,
    ``n_hit`` their words, and ``items`` the sorted ids of the items they come
    from.  ``near_items`` have a passage of which every word stands at most
    ``slop`` words from an occurrence of the passage's rarest one, in any order.

    The index is written once and read for each block of items.  Each segment
    chooses the rarest words by its own postings.

    A null, empty or wordless text has no words and no hit; such an item is
    found nowhere.  Repeated documents each get a row.  Items with the same id
    count once; one without an id hits words but is not listed.
    """
    if not 0 < slop < GAP:
        raise ValueError(f"slop must be between 1 and {GAP - 1}")
    index = build_index(docs)
    pieces = cut_lineage(_pieces(items, window))
    total = pieces.agg(F.sum(F.size("terms"))).first()[0] or 0
    blocks = -(-total // BLOCK)
    found = None
    for k in range(blocks):
        block = pieces.where(F.pmod(F.xxhash64("item", "terms"), F.lit(blocks)) == k).toArrow()
        part = cut_lineage(_search(index, block, window, slop))
        found = part if found is None else found.union(part)
    rows = index.select("segment", F.posexplode(F.arrays_zip("doc_ids", "n_words")).alias("doc", "d"))
    rows = rows.select("segment", "doc", F.col("d.doc_ids").alias("doc_id"), F.col("d.n_words").cast("long").alias("n_words"))
    if found is None:
        none = F.array().cast("array<string>")
        return rows.select("doc_id", "n_words", F.lit(0).cast("long").alias("n_hit"),
                           F.array().cast("array<struct<start: long, end: long>>").alias("spans"),
                           none.alias("items"), none.alias("near_items"))
    # A document has at most one row for each block of items.
    found = found.groupBy("segment", "doc").agg(
        *[F.array_sort(F.array_distinct(F.flatten(F.collect_list(c)))).alias(c) for c in ("spans", "items", "near")])
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end"))
    n_hit = F.aggregate("spans", start, lambda seen, s: F.struct(
        (seen.n + F.greatest(F.lit(0), s.end - F.greatest(s.start, seen.end))).alias("n"),
        F.greatest(seen.end, s.end).alias("end"))).n
    empty = {c: F.coalesce(c, F.array()).alias(c) for c in ("spans", "items")}
    return rows.join(found, ["segment", "doc"], "left").select(
        "doc_id", "n_words", F.coalesce(n_hit, F.lit(0)).cast("long").alias("n_hit"), *empty.values(),
        F.coalesce("near", F.array()).alias("near_items"))
