"""Toxicity of whole texts by a weighted finite-state grammar over clauses."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helixframe.llm.common import chosen_rows, fit_logistic, labelled_sample, probability
from helixframe.session import cut_lineage

# Word classes of the grammar in English, German, French and Spanish.  Insults are learnt from labels as well.
INSULTS = "idiot moron stupid loser scum trash worthless pathetic disgusting dumm abschaum connard imbécile estúpido"
THREATS = "kill hurt destroy shoot stab strangle töten umbringen tuer frapper matar golpear"
TARGETS = "you your yourself u they them he she du dich ihr euch tu toi vous tú usted ustedes"
NEGATIONS = "not no never neither nor isn't aren't nicht kein keine nie ne pas jamais nunca jamás"
REPORTS = "said says wrote claims claimed called reported quoted sagte schrieb dit écrit dijo escribió"

OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT = range(6)
TOKEN = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?|[.!?;:\n]")
ENDS = frozenset(".!?;:\n")
#: Lengths of word beginnings that may carry a weight besides the whole word.
STEMS = (4, 5, 6)

# The clause transducer: a state says what came before in the clause; reading a word class may change it.
PLAIN, AIMED, DENIED, TOLD = range(4)
STEP = {(PLAIN, TARGET): AIMED, (PLAIN, NEGATION): DENIED, (AIMED, NEGATION): DENIED,
        (PLAIN, REPORT): TOLD, (AIMED, REPORT): TOLD, (DENIED, REPORT): TOLD}
FEATURES = 12


@dataclass
class Grammar:
    """Learnt weights of words and stems, and the weights of the clause features, the intercept last."""

    weights: dict[str, float]
    clause: np.ndarray | None = None


class Lexicon(dict):
    """The first transducer: a word to its class and weight."""

    def __init__(self, weights: dict[str, float]):
        super().__init__()
        self.weights = weights
        self.fixed = {w: (k, 1.0) for k, words in ((TARGET, TARGETS), (NEGATION, NEGATIONS), (REPORT, REPORTS),
                                                   (THREAT, THREATS), (INSULT, INSULTS)) for w in words.split()}

    def __missing__(self, word: str) -> tuple[int, float] | None:
        learnt = max((self.weights.get(s, 0.0) for s in (word, *(word[:n] + "*" for n in STEMS if len(word) > n))))
        found = (INSULT, learnt) if learnt > 0 else self.fixed.get(word)
        if len(self) > 500_000:
            self.clear()
        self[word] = found
        return found


def clause_features(text: str, lexicon: Lexicon) -> np.ndarray:
    """Sums of weights of matched words by the state they are read in, and how many clauses match at all.

    The text is read clause by clause; a clause without an insult or a threat adds nothing.
    """
    out = np.zeros(FEATURES)
    tokens = TOKEN.findall(text.lower())
    found = [(i, *hit) for i, hit in enumerate(map(lexicon.__getitem__, tokens)) if hit]
    if not any(kind in (INSULT, THREAT) for _, kind, _ in found):
        return out
    state, last, matched = PLAIN, 0, False
    for i, kind, weight in found:
        if any(t in ENDS for t in tokens[last:i]):
            state, matched = PLAIN, False
        last = i
        if kind in (INSULT, THREAT):
            out[state + 4 * (kind == THREAT)] += weight
            out[8] = max(out[8], weight)
            out[9] += not matched
            out[10] += 1
            matched = True
        else:
            state = STEP.get((state, kind), state)
    out[:8] = np.log1p(out[:8])
    out[9:11] = np.log1p(out[9:11])
    out[11] = out[10] / np.log(2 + len(tokens))
    return out


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per word and stem, the documents of either label that hold it, summed over a partition."""
    seen: tuple[Counter, Counter] = (Counter(), Counter())
    for batch in batches:
        for text, y in zip(batch["text"].to_pylist(), batch["y"].to_pylist()):
            words = {t for t in TOKEN.findall((text or "").lower()) if len(t) > 2}
            seen[y > 0].update(words | {w[:n] + "*" for w in words for n in STEMS if len(w) > n})
    words = [w for w in seen[1]]  # what no toxic document holds never gets a weight
    yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array([seen[1][w] for w in words], pa.int64())],
                                     names=["word", "toxic"])
    # The other label's counts are only needed for words that some partition saw in a toxic document.
    clean = list(seen[0].items())
    for i in range(0, len(clean), 50_000):
        part = clean[i:i + 50_000]
        yield pa.RecordBatch.from_arrays([pa.array([w for w, _ in part], pa.string()),
                                          pa.array([-n for _, n in part], pa.int64())], names=["word", "toxic"])


def fit(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000) -> Grammar:
    """Learn the grammar from at most ``sample_rows`` labelled documents.

    A word or stem is an insult if it occurs in far more toxic documents than
    chance allows among all words looked at.
    """
    sample = cut_lineage(labelled_sample(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")),
                                         labels, "toxic", sample_rows))
    size = {r["y"] > 0: r["count"] for r in sample.groupBy("y").count().collect()}
    toxic, clean = size.get(True, 0), size.get(False, 0)
    if not toxic or not clean:
        return Grammar({})
    counts = (sample.select("text", "y").mapInArrow(_count_words, "word string, toxic long").groupBy("word")
              .agg(F.sum(F.greatest("toxic", F.lit(0))).alias("a"), F.sum(F.greatest(-F.col("toxic"), F.lit(0))).alias("b")))
    share = (F.col("a") + F.col("b")) / (toxic + clean)
    rate = F.col("a") / toxic
    # Log-likelihood ratio of the word's share among toxic documents against its share among all.
    gain = F.col("a") * F.log(rate / share)
    odds = F.log((F.col("a") + 0.5) / (toxic + 1)) - F.log((F.col("b") + 0.5) / (clean + 1))
    # The gain bounds the number of kept words: each accounts for at least 12 units of a bounded sample.
    kept = counts.where((F.col("a") >= 4) & (gain > 12) & (odds > 2.5)).select("word", odds.alias("w"))
    grammar = Grammar({r["word"]: r["w"] for r in kept.collect()})

    rows = sample.select("text", "y").mapInArrow(_featured(grammar), "y int, x array<double>").toArrow()
    x = np.array(rows["x"].to_pylist())
    grammar.clause = fit_logistic(x, (rows["y"].to_numpy() > 0).astype(float), ridge=0.1)
    return grammar


def _featured(grammar: Grammar):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon(grammar.weights)
        for batch in batches:
            x = [clause_features(t or "", lexicon).tolist() for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["y"], pa.array(x, pa.list_(pa.float64()))], names=["y", "x"])
    return scan


def judged(grammar: Grammar):
    """The toxicity of each text of a batch, from 0 to 1."""
    # Without labels of both kinds any matched clause counts as toxic.
    clause = grammar.clause if grammar.clause is not None else np.array([0.0] * 9 + [4.0, 0.0, 0.0, -2.0])
    lexicon = Lexicon(grammar.weights)

    def judge(batch: pa.RecordBatch) -> np.ndarray:
        x = np.array([clause_features(t.as_py() or "", lexicon) for t in batch["text"]]).reshape(-1, FEATURES)
        return probability(x @ clause[:-1] + clause[-1])
    return judge


def score(docs: DataFrame, grammar: Grammar) -> DataFrame:
    """``doc_id, score, predicted`` for every row; empty and null texts get the score of a text without a match."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        judge = judged(grammar)
        for batch in batches:
            p = judge(batch)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(p), pa.array((p >= 0.5).astype(np.int32))],
                                             names=["doc_id", "score", "predicted"])

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(scan, "doc_id long, score double, predicted int"))


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept out of training: crc32 of its id as text is divisible by 5."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("long").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def toxic_documents(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every document, learnt from the labels of those not held out."""
    grammar = fit(docs, labels.where(~held_out()), sample_rows)
    return score(docs, grammar).select("doc_id", held_out().alias("held_out"), "score", "predicted")


def clean_documents(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000) -> DataFrame:
    """The documents, with all their columns, that the grammar does not find toxic."""
    grammar = fit(docs, labels.where(~held_out()), sample_rows)

    def judge():
        toxicity = judged(grammar)
        return lambda batch: toxicity(batch) < 0.5

    return chosen_rows(docs, judge)
