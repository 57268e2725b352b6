"""Passages of benchmark items found in documents, against brute force on made-up texts."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from helixframe.llm import phrase_index

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def split(text):
    return WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(text, items, window):
    doc, hit, names = split(text), set(), set()
    for name, item in items:
        item = split(item)
        size = min(window, len(item))
        for s in range(len(item) - size + 1 if item else 0):
            for p in range(len(doc) - size + 1):
                if doc[p:p + size] == item[s:s + size]:
                    hit.update(range(p, p + size))
                    names.add(name)
    return len(doc), len(hit), sorted({str(n) for n in names if n is not None})


def near(text, item, slop):
    """Whether a one-window item's words all stand around an occurrence of its rarest word."""
    doc, item = split(text), split(item)
    rare = min(item, key=lambda w: (doc.count(w), item.index(w)))
    return any(all(w in doc[max(0, p - slop):p + slop + 1] for w in item) for p, w in enumerate(doc) if w == rare)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    vocabulary = ["a", "b", "É9", "σ", *("".join(rng.choices("abcd", k=3)) for _ in range(40))]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([1, 3, 9, 10, 11, 60])))) for i in range(30)]
    items += [(30, None), (31, " .,"), (32, items[5][1]), items[5], (None, "only here " * 6), (10, "x" + items[4][1])]
    docs = []
    for i in range(120):
        text = rng.choices(vocabulary, k=rng.choice([0, 5, 30, 200]))
        for _ in range(rng.randrange(3)):
            source = (items[rng.randrange(30)][1]).split()
            cut = rng.randrange(len(source))
            text[len(text) // 2:len(text) // 2] = source[cut // 2:cut // 2 + 14]
        docs.append((i, rng.choice([" ", ", ", "\n"]).join(text).upper()))
    return docs + [docs[3], (200, None), (201, "Only HERE, " * 9), (None, docs[7][1])], items


@pytest.mark.parametrize("block", [1 << 21, 150])
def test_passages_equal_brute_force(spark, texts, monkeypatch, block):
    docs, items = texts
    monkeypatch.setattr(phrase_index, "BLOCK", block)
    table = spark.createDataFrame([(*d, "clash") for d in docs], "doc_id long, text string, items string")
    got = phrase_index.passages_in_documents(table, spark.createDataFrame(items, "item_id long, text string")).collect()
    key = lambda r: (r[0] is None, r[0] or 0)
    expected = sorted([(i, *brute_force(t, items, 10)) for i, t in docs], key=key)
    assert sorted([(r.doc_id, r.n_words, r.n_hit, r["items"]) for r in got], key=key) == expected
    assert all(set(r["items"]) <= set(r.near_items) for r in got)


def test_scattered_words_are_near(spark):
    item = "one two three four five six seven eight nine ten"
    docs = [(1, "ten nine eight and seven six of five four, three two one"), (2, "one two three " + "x " * 40 + item[14:]),
            (3, item), (4, "one two three four five six seven eight nine")]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    got = phrase_index.passages_in_documents(table, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert {r.doc_id: len(r.near_items) for r in got.collect()} == {i: int(near(t, item, 15)) for i, t in docs}
    assert {r.doc_id for r in got.collect() if r.n_hit} == {3}


def test_empty_tables(spark, texts):
    docs = spark.createDataFrame(texts[0], "doc_id long, text string")
    items = spark.createDataFrame(texts[1], "item_id long, text string")
    assert phrase_index.passages_in_documents(docs.limit(0), items).count() == 0
    assert phrase_index.passages_in_documents(docs, items.limit(0)).where("n_hit = 0").count() == len(texts[0])


def test_an_index_file_holds_few_segments(spark, monkeypatch):
    monkeypatch.setattr(phrase_index, "SEGMENT", 100)
    docs = spark.createDataFrame([(i, f"w{i} " * 50) for i in range(60)], "doc_id long, text string").coalesce(1)
    files = phrase_index.build_index(docs).groupBy(F.input_file_name()).count().collect()
    assert sum(f["count"] for f in files) == 60 and max(f["count"] for f in files) <= phrase_index.FILE_SEGMENTS
