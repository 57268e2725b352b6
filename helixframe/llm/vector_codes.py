"""Short codes for vectors: product codebooks fitted over distinct parts in a lexicographic trie."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from helixframe.session import cut_lineage

#: Scaled components beyond this size count as this size, so that distances fit in 64 bits.
LARGEST = 1 << 28
#: Distances of components up to this size are exact in double precision, which is faster.
EXACT_AS_DOUBLE = 1 << 22
#: A trie node of at most this many leaves finishes them together.
LEAVES = 256


def nearest_entries(points: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of a codebook, the lower index on a tie, and its squared distance, for each point.

    ``points`` are distinct and in lexicographic order, so they are the leaves
    of a trie with one level for each dimension.  It is walked depth first.
    Every node passes the distances of its prefix from all entries on to its
    children, so a shared prefix is measured once.
    """
    largest = max(np.abs(points).max(initial=0), np.abs(book).max(initial=0))
    kind = np.float64 if largest <= EXACT_AS_DOUBLE else np.int64
    points, book = points.astype(kind), book.astype(kind)
    code, error = np.empty(len(points), np.int64), np.empty(len(points), np.int64)
    nodes = [(0, len(points), 0, np.zeros(len(book), kind))]
    while nodes:
        low, high, depth, shared = nodes.pop()
        if high - low <= LEAVES:
            rest, entries = points[low:high, depth:], book[:, depth:]
            far = shared + (rest * rest).sum(1)[:, None] - 2 * (rest @ entries.T) + (entries * entries).sum(1)
            code[low:high] = far.argmin(1)
            error[low:high] = far.min(1)
        else:
            column = points[low:high, depth]
            starts = np.flatnonzero(np.diff(column, prepend=column[0] - 1))
            for start, end in zip(starts, [*starts[1:], high - low]):
                nodes.append((low + start, low + end, depth + 1, shared + (column[start] - book[:, depth]) ** 2))
    return code, error


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1).astype(np.int64)


def _entry_sums(points: DataFrame, books: np.ndarray) -> DataFrame:
    """``part, entry, n`` and the sum of each dimension ``s0, s1, ...`` over the parts nearest to each entry."""
    entries, width = books.shape[1:]
    names = ["part", "entry", "n", *(f"s{j}" for j in range(width))]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(books), entries, width + 1), np.int64)
        for batch in batches:
            part, weight = batch["part"].to_numpy(), batch["weight"].to_numpy()
            values = _matrix(batch["point"])
            for k in np.unique(part):
                at = part == k
                code, _ = nearest_entries(values[at], books[k])
                np.add.at(sums[k], code, np.column_stack([np.ones(at.sum(), np.int64), values[at]]) * weight[at, None])
        part, entry = np.nonzero(sums[:, :, 0])
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (part, entry, *sums[part, entry].T)], names=names)

    found = points.mapInArrow(scan, ", ".join(f"{c} long" for c in names))
    return found.groupBy("part", "entry").agg(*[F.sum(c).alias(c) for c in names[2:]])


def fit_codebooks(rows: DataFrame, parts: int, entries: int, rounds: int) -> np.ndarray:
    """Codebooks ``[part, entry, dimension]`` of ``rows(vec_id, whole)``, whose vectors are integers of one length.

    They start as the parts of the rows with the smallest ids.  In each round
    every distinct part goes to its nearest entry, weighted by its number of
    rows, and each entry becomes the floor of its parts' mean.
    """
    first = rows.orderBy(F.col("vec_id").asc_nulls_last(), "whole").limit(entries).select("whole").toArrow()["whole"]
    books = _matrix(first.combine_chunks()).reshape(len(first), parts, -1).transpose(1, 0, 2).copy()
    width = books.shape[2]
    cut = F.array(*[F.struct(F.lit(k).alias("part"), F.slice("whole", k * width + 1, width).alias("point"))
                    for k in range(parts)])
    points = (rows.select(F.inline(cut)).groupBy("part", "point").agg(F.count("*").alias("weight"))
              .repartitionByRange("part", "point").sortWithinPartitions("part", "point"))
    points = cut_lineage(points)
    for _ in range(rounds):
        # One row for each used entry comes back.
        found = _entry_sums(points, books).toArrow()
        part, entry, n, *sums = (found[c].to_numpy() for c in found.column_names)
        books[part, entry] = np.column_stack(sums) // n[:, None]
    return books


def encode(rows: DataFrame, books: np.ndarray) -> DataFrame:
    """``rows`` with ``code``, two hex digits for each part, and ``error``, the squared distance from the coded vector."""
    parts, _, width = books.shape

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = _matrix(batch["whole"])
            codes, errors = np.empty((len(values), parts), np.uint8), np.zeros(len(values), np.int64)
            for k in range(parts):
                points, back = np.unique(values[:, k * width:(k + 1) * width], axis=0, return_inverse=True)
                code, error = nearest_entries(points, books[k])
                codes[:, k] = code[back]
                errors += error[back]
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["label"], pa.array([c.tobytes().hex() for c in codes], pa.string()), pa.array(errors)],
                names=["vec_id", "label", "code", "error"])

    kinds = ", ".join(f"{c} {rows.schema[c].dataType.simpleString()}" for c in ("vec_id", "label"))
    return rows.mapInArrow(scan, f"{kinds}, code string, error long")


def scaled(vector: str, scale: int) -> Column:
    """The vector's components times ``scale``, rounded down; null if one is null or not finite."""
    v = F.col(vector).cast("array<double>")
    finite = F.coalesce(F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))
    most = F.lit(float(LARGEST))
    return F.when(finite, F.transform(v, lambda x: F.floor(F.greatest(-most, F.least(most, x * scale))).cast("int")))


def codes_digest(books: np.ndarray) -> str:
    """SHA-256 of all components in decimal, by part, entry and dimension, joined by commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def compress(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024) -> DataFrame:
    """``vec_id, code, error, label_error, codebooks_sha256`` of ``vectors(vec_id, embedding, label)``.

    Vectors become integers (``scale`` times each component, rounded down) and
    are cut into ``parts`` equal parts, each with a codebook of at most 256
    ``entries``.  ``label_error`` is the error summed over equal labels, null
    being one of them.

    Vectors that are null or hold a null or non-finite component are left out.
    All others must have one length, a multiple of ``parts``.  Repeated rows
    each get a row and weigh as much; with fewer rows than entries the
    codebooks are shorter.  An empty table gives no rows.
    """
    if not 0 < entries <= 256:
        raise ValueError("a code has two hex digits for each part, so there can be 1 to 256 entries")
    rows = vectors.select("vec_id", "label", scaled("embedding", scale).alias("whole")).where("whole is not null")
    shortest, longest = rows.agg(F.min(F.size("whole")), F.max(F.size("whole"))).first()
    if shortest is None:
        books = np.zeros((parts, 1, 1), np.int64)
    elif shortest != longest or not shortest or shortest % parts:
        raise ValueError(f"vectors must have one length that {parts} divides, found {shortest} to {longest}")
    else:
        books = fit_codebooks(rows, parts, entries, rounds)
    coded = cut_lineage(encode(rows, books))
    sums = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return (coded.join(sums, F.col("label").eqNullSafe(F.col("_label")))
            .select("vec_id", "code", "error", "label_error", F.lit(codes_digest(books)).alias("codebooks_sha256")))
