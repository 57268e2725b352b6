"""Packing of tokenised documents into fixed-length training sequences."""

from __future__ import annotations

import re
import struct
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helixframe.session import cut_lineage

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
#: Chunks of text whose token ids a worker remembers, and the longest chunk worth remembering.
REMEMBERED, LONGEST = 1_000_000, 64
#: A lower-case Latin word, which the tokenizer's normaliser leaves as it is.
PLAIN_WORD = re.compile("[a-zß-öø-ž]+")


class ChunkTokenizer(dict):
    """Token ids as little-endian unsigned 32-bit bytes, remembered by space-separated chunk.

    The tokenizer never joins characters across white space, so the ids of a
    text are those of its chunks one after another.  A plain word and the same
    word with a capital or a final stop or comma share one look-up.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__({"": b""})
        self.tokenizer = Tokenizer.from_file(path)

    def encode(self, text: str) -> bytes:
        if len(self) > REMEMBERED:
            self.clear()
            self[""] = b""
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))

    def __missing__(self, chunk: str) -> bytes:
        word, stop = (chunk[:-1], chunk[-1]) if chunk[-1] in ".," else (chunk, "")
        word = word.lower()
        if len(chunk) > LONGEST or not PLAIN_WORD.fullmatch(word):
            ids = self._bytes(self.tokenizer.encode(chunk, add_special_tokens=False).ids)
        elif word != chunk:
            ids = self[word] + (self._word(stop) if stop else b"")
        else:
            ids = self._word(word)
        if len(chunk) <= LONGEST:
            self[chunk] = ids
        return ids

    def _word(self, word: str) -> bytes:
        """Ids of one normalised word or mark, without the cost of a full encoding."""
        parts = [word] if word.isascii() else [p for p, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(word)]
        return self._bytes([t.id for p in parts for t in self.tokenizer.model.tokenize(p)])

    @staticmethod
    def _bytes(ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}I", *ids)


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Pieces of at most ``capacity`` token ids; only longer documents are cut.

    A document's ids are its text's followed by ``end_id``; a null or empty
    text is the end id alone.  Columns: ``doc_id, piece, start, length, ids_crc32``.
    """
    end = np.asarray([end_id], dtype="<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = ChunkTokenizer(tokenizer_path)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = tokenizer.encode(text.as_py() or "") + end
                for k, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    rows.append((doc_id, k, at // 4, len(part) // 4, zlib.crc32(part)))
            columns = zip(*rows) if rows else [()] * 5
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)],
                                             names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, PIECES)


def sum_of_squares(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each length, longest first.

    ``count[g]`` is the number of open bins with ``g`` free places.  A piece goes
    to the open bin that leaves the sum of squared counts smallest, ties to the
    tightest; a bin is opened only when no open bin has room.
    """
    count = np.zeros(capacity + 1, dtype=np.int64)
    open_bins: dict[int, list[int]] = defaultdict(list)
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    used = 0
    for i in np.argsort(-lengths, kind="stable"):
        size = int(lengths[i])
        gaps = count[size:]
        fits = np.flatnonzero(gaps)
        if len(fits):
            # Change of the sum of squares: one bin fewer with the old gap, one more with what is left of it.
            change = np.where(fits > 0, 2 * count[fits] + 1, 0) - 2 * gaps[fits] + 1
            gap = size + int(fits[np.argmin(change)])
            at = open_bins[gap].pop()
            count[gap] -= 1
        else:
            gap, at = capacity, used
            used += 1
        bins[i], offsets[i] = at, capacity - gap
        if gap > size:
            count[gap - size] += 1
            open_bins[gap - size].append(at)
    return bins, offsets


def pack(pieces: DataFrame, capacity: int = 4096, group_pieces: int = 50_000) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``capacity``.

    Pieces are dealt by hash into groups of about ``group_pieces``, each packed
    by one task; a group wastes a sequence or two, whatever its size, so the
    total stays within a small fraction of a percent of the fewest possible.
    """
    pieces = cut_lineage(pieces)
    groups = max(1, round(pieces.count() / group_pieces))
    schema = pieces.schema.add("sequence_id", "long").add("offset", "long")

    def place(key: tuple, table: pa.Table) -> pa.Table:
        bins, offsets = sum_of_squares(table["length"].to_numpy(), capacity)
        return (table.drop_columns(["_group"]).append_column("sequence_id", pa.array(bins * groups + key[0].as_py()))
                .append_column("offset", pa.array(offsets)))

    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
    return dealt.groupBy("_group").applyInArrow(place, schema)


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Every document's pieces with their place: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.

    Repeated rows and documents without an id are packed like any other row; an empty table gives an empty result.
    """
    return pack(token_pieces(docs, tokenizer_path, capacity, end_id), capacity)
