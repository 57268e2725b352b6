"""Quality of documents by co-training a text-content view and a page-metadata view."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helixframe.llm.common import chosen_rows, fit_logistic, labelled_sample, probability
from helixframe.session import cut_lineage

# Bytes counted one by one in the content view, and classes of bytes.
MARKS = b"|#$%&*!?.,;:<>{}[]()=_/\\-\"'@+~^`"
_CLASSES = np.zeros((256, len(MARKS) + 4))
for _i, _b in enumerate(MARKS):
    _CLASSES[_b, _i] = 1
for _i, (_from, _to) in enumerate(((65, 90), (97, 122), (48, 57), (128, 255))):
    _CLASSES[_from:_to + 1, len(MARKS) + _i] = 1
CONTENT, PAGE = _CLASSES.shape[1] + 5, 40


def content_view(text: str) -> np.ndarray:
    """What the text is made of: shares of marks and letters, repetition, word lengths."""
    data = text.encode()
    words = text.split()
    shares = np.sqrt(np.bincount(np.frombuffer(data, np.uint8), minlength=256) @ _CLASSES / max(1, len(data)))
    n = max(1, len(words))
    again = sum(map(str.__eq__, words, words[1:])) / n
    squeezed = len(zlib.compress(data, 1)) / (len(data) + 40)
    return np.append(shares, [len(set(words)) / n ** 0.9, again, squeezed, min(30, len(data) / n) / 10, not words])


def page_view(lang: str | None, source: str | None, n_chars: int | None, lines: int) -> np.ndarray:
    """What is known about the page: its language and source in hashed places, its length and its lines."""
    out = np.zeros(PAGE)
    out[zlib.crc32(b"l" + (lang or "").encode()) % 12] = 1
    out[12 + zlib.crc32(b"s" + (source or "").encode()) % 24] = 1
    size = np.log1p(max(0, n_chars or 0))
    out[36:] = size / 5, (size / 5) ** 2, np.log1p(lines) / 3, size / 5 - np.log1p(lines) / 3
    return out


@dataclass
class Views:
    """Weights of both views and of their combination, the intercepts last."""

    content: np.ndarray
    page: np.ndarray
    both: np.ndarray

    def score(self, content: np.ndarray, page: np.ndarray) -> np.ndarray:
        z = np.column_stack([content @ self.content[:-1] + self.content[-1], page @ self.page[:-1] + self.page[-1]])
        return probability(np.clip(z, -12, 12) @ self.both[:-1] + self.both[-1])


#: From the views' weights as teachers and as learners to what the unlabelled documents add to each view's fit:
#: the second derivatives with the gradient as last column, and the number of documents.
Lend = Callable[[list[np.ndarray], list[np.ndarray]], list[tuple[np.ndarray, float]]]


def _slopes(x: np.ndarray, y: np.ndarray, w: np.ndarray) -> np.ndarray:
    """Second derivatives of the logistic loss over the rows of ``x``, and its gradient as last column."""
    p = probability(x @ w)
    return np.column_stack([(x * (p * (1 - p))[:, None]).T @ x, x.T @ (p - y)])


def _ones(x: np.ndarray) -> np.ndarray:
    return np.column_stack([x, np.ones(len(x))])


def co_train(content: np.ndarray, page: np.ndarray, y: np.ndarray, lend: Lend, rounds: int = 4) -> Views:
    """Fit both views to the labelled rows, ``y`` 1 good and 0 poor, and to what they lend each other.

    In each round a view labels the unlabelled documents that it is sure of for
    the other one.  Each lent label weighs half as much as a true one, and all
    of them together at most half as much as all true ones, however many
    documents there are.  A fifth of the labelled rows is kept aside to
    calibrate and combine the two.
    """
    aside = np.arange(0, len(y), 5)
    train = np.setdiff1d(np.arange(len(y)), aside)
    if len(np.unique(y[train])) < 2 or len(np.unique(y[aside])) < 2:
        train = aside = np.arange(len(y))
    views = [_ones(content), _ones(page)]
    fitted = [fit_logistic(v[train, :-1], y[train]) for v in views]
    for _ in range(rounds):
        teachers = fitted
        for _ in range(10):
            lent, moves = lend(teachers, fitted), []
            for v, w, (slopes, n) in zip(views, fitted, lent):
                total = _slopes(v[train], y[train], w) + slopes * (0.5 * min(1, len(train) / max(1, n)))
                shrink = np.append(np.ones(len(w) - 1), 1e-3)
                step = np.linalg.solve(total[:, :-1] + np.diag(shrink), total[:, -1] + shrink * w)
                moves.append(step * min(1, 5 / max(1e-9, np.abs(step).max())))
            fitted = [w - m for w, m in zip(fitted, moves)]
            if max(np.abs(m).max() for m in moves) < 0.01:
                break
    z = np.column_stack([np.clip(v[aside] @ w, -12, 12) for v, w in zip(views, fitted)])
    return Views(*fitted, fit_logistic(z, y[aside], ridge=0.1))


def _columns(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.col("lang").cast("string"),
                       F.col("source").cast("string"), F.col("n_chars").cast("long"))


def _views(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    content, page = [], []
    for text, lang, source, n in zip(batch["text"], *(batch[c].to_pylist() for c in ("lang", "source", "n_chars"))):
        text = text.as_py() or ""
        content.append(content_view(text))
        page.append(page_view(lang, source, n, text.count("\n")))
    return np.array(content).reshape(-1, CONTENT), np.array(page).reshape(-1, PAGE)


def features(docs: DataFrame) -> DataFrame:
    """``doc_id, x``: both views of every document, stored, so that each text is read once."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.column_stack(_views(batch)).astype(np.float32)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(list(x), pa.list_(pa.float32()))],
                                             names=["doc_id", "x"])

    return cut_lineage(_columns(docs).mapInArrow(scan, "doc_id long, x array<float>"))


def _matrices(x: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    x = x.flatten().to_numpy(zero_copy_only=False).reshape(-1, CONTENT + PAGE).astype(float)
    return x[:, :CONTENT], x[:, CONTENT:]


def _lender(stored: DataFrame, labelled: pa.Array, sure: float) -> Lend:
    """Sums over all documents but the labelled ones; only the sums, of a fixed size, reach the driver."""
    sizes = (CONTENT + 1, PAGE + 1)

    def lend(teachers: list[np.ndarray], learners: list[np.ndarray]) -> list[tuple[np.ndarray, float]]:
        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            slopes, counts = [np.zeros((n, n + 1)) for n in sizes], np.zeros(2)
            for batch in batches:
                views = [_ones(v) for v in _matrices(batch.filter(pc.invert(pc.is_in(batch["doc_id"], labelled)))["x"])]
                for i, (own, other) in enumerate((views, views[::-1])):
                    p = probability(other @ teachers[1 - i])
                    certain = (p >= sure) | (p <= 1 - sure)
                    slopes[i] += _slopes(own[certain], p[certain] >= 0.5, learners[i])
                    counts[i] += certain.sum()
            values = np.concatenate([*map(np.ravel, slopes), counts])
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values), dtype=np.int32)), pa.array(values)],
                                             names=["cell", "value"])

        sums = stored.mapInArrow(scan, "cell int, value double").groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
        first, second = (n * (n + 1) for n in sizes)
        cells = np.zeros(first + second + 2)
        cells[sums["cell"].to_numpy()] = sums["value"].to_numpy()
        return [(cells[:first].reshape(sizes[0], -1), cells[-2]), (cells[first:-2].reshape(sizes[1], -1), cells[-1])]

    return lend


def fit(stored: DataFrame, labels: DataFrame, sample_rows: int = 20_000, sure: float = 0.95) -> Views | None:
    """Co-train on at most ``sample_rows`` labelled documents and on all others; None without labels of both kinds.

    ``stored`` comes from ``features``.  Of several rows with one id a single one is learnt from.
    """
    known = (labelled_sample(stored, labels, "quality", sample_rows).groupBy("doc_id")
             .agg(F.min(F.struct("x", "y")).alias("r")).select("doc_id", "r.*").toArrow().sort_by("doc_id").combine_chunks())
    y = known["y"].to_numpy().astype(float)
    if len(np.unique(y)) < 2:
        return None
    return co_train(*_matrices(known["x"].combine_chunks()), y, _lender(stored, known["doc_id"].combine_chunks(), sure))


def quality(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000, least: float = 0.5) -> DataFrame:
    """``doc_id, quality, kept`` for every row; ``quality`` is the chance that a reader calls the document good.

    Null and empty texts are scored like any other, and repeated rows each get
    the same score.  Without labels of both kinds every document is kept, with
    a null quality.  An empty table gives an empty result.
    """
    stored = features(docs)
    views = fit(stored, labels, sample_rows)
    if views is None:
        return stored.select("doc_id", F.lit(None).cast("double").alias("quality"), F.lit(True).alias("kept"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            p = views.score(*_matrices(batch["x"]))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(p), pa.array(p >= least)],
                                             names=["doc_id", "quality", "kept"])

    return stored.mapInArrow(scan, "doc_id long, quality double, kept boolean")


def good_documents(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000, least: float = 0.5) -> DataFrame:
    """The rows, with all their columns, whose quality is at least ``least``; all of them without labels of both kinds."""
    views = fit(features(docs), labels, sample_rows)
    return docs if views is None else chosen_rows(docs, lambda: lambda batch: views.score(*_views(batch)) >= least)
