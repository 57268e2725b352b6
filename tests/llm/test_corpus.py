"""Corpus operators against brute force, exact round trips and held-out labels, on small rows made up here."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import Row

import corpus_pipeline
from helixframe.llm import (chat_threads, licences, mixing, near_copies, packing, quality, sharding, toxicity,
                            vector_links, vector_search)
from helixframe.llm.common import connected_components

DOCS = "doc_id long, text string, lang string, source string, n_chars long, size string"


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts: near-copies in a chain, repeated rows, null, empty and blank texts, one very long text."""
    rng = random.Random(1)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(800)]
    texts = []
    for i in range(60):
        text = [rng.choice(words) for _ in range(rng.choice([3, 40, 200]))]
        for _ in range(4):
            texts.append(" ".join(text))
            text = list(text)
            text[rng.randrange(len(text))] = rng.choice(words)
    texts += [None, None, "", "  \n ", "one", "ONE", texts[5], "long " * 30_000]
    rows = [(i, t, "en", None if i % 9 == 0 else f"s{i % 4}", len(t or ""), "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[7], (None, "no id at all", None, "s1", None, None)], DOCS).cache()


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, k) for k in range(101, 130)] + [(7, 7), (None, 3)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)}


def test_packed_pieces_give_back_every_token(spark, docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    packed = packing.pack_documents(docs, path, capacity=256).toPandas()
    for row in docs.where("doc_id is not null").dropDuplicates(["doc_id"]).collect():
        ids = np.array([*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 1], "<u4")
        for p in packed[packed.doc_id == row.doc_id].itertuples():
            part = ids[p.start:p.start + p.length]
            assert len(part) == p.length and zlib.crc32(part.tobytes()) == p.ids_crc32
    for _, s in packed.sort_values("offset").groupby("sequence_id"):
        assert (s.offset == s.length.cumsum() - s.length).all() and s.length.sum() <= 256
    assert packed.sequence_id.nunique() <= -(-packed.length.sum() // 256) + 1
    assert packing.pack_documents(docs.limit(0), path).count() == 0


def test_chunks_tokenise_like_whole_texts():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    t = packing.ChunkTokenizer(path)
    for text in ["Don't, you'll.  12 3a", "a\x1cb c", "É é ß İ", "<|endoftext|> <|ENDOFTEXT|>", "x\t\ny", "!?, ..", ""]:
        assert np.frombuffer(t.encode(text), "<u4").tolist() == t.tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("percent", [80, 85])
def test_near_copies_equal_brute_force(docs, percent):
    got = near_copies.near_copies(docs, percent).where("doc_id is not null").toPandas().drop_duplicates("doc_id").set_index("doc_id")
    sets = {}
    for row in docs.where("doc_id is not null").collect():
        w = (row.text or "").encode().lower().split()
        sets[row.doc_id] = {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    part = {i: i for i in sets}
    for _ in sets:  # the smallest id spreads over links until nothing changes
        before = dict(part)
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    part[a] = part[b] = min(part[a], part[b])
        if part == before:
            break
    assert got.component_id.to_dict() == part
    assert got.n_shingles.to_dict() == {i: len(s) for i, s in sets.items()}


def test_every_pair_just_over_the_limit_is_found(spark):
    """Made-up texts of made-up words: each pair shares a little over 80 percent of its shingles."""
    rng, rows = random.Random(4), []
    for i in range(1500):
        words = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(rng.randrange(60, 250))]
        n = len(words) - 4  # shingles; a cut at the end leaves the share that stays
        rows += [(2 * i, " ".join(words)), (2 * i + 1, " ".join(words[:-(-n * 80 // 100) + 4]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert near_copies.near_copies(docs).where("kept").count() == 1500
    assert corpus_pipeline.drop_near_copies(spark, docs, "").count() == 1500


def test_shards_keep_equal_texts_together(docs):
    got = sharding.shard_documents(docs, 5).toPandas()
    assert len(got) == docs.count()
    sums = got.groupby("shard")["size"].sum()
    assert got.groupby("text_crc32").shard.nunique().max() == 1
    assert sums.drop(sums.idxmax()).max() - sums.min() < 100  # the very long text fills a shard alone
    assert all(sorted(s) == list(range(len(s))) for _, s in got.groupby("shard").slot)


def test_mix_meets_its_targets(docs):
    whole = docs.where("doc_id is not null").dropDuplicates(["doc_id"]).drop("size")
    got = mixing.mix(whole).toPandas()
    by = got.groupby("source", dropna=False).agg(target=("target", "first"), taken=("taken", "sum"), size=("size", "sum"))
    assert abs(by.target.sum() - by["size"].sum()) < 1e-6 * by["size"].sum()
    assert (abs(by.taken - by.target) <= 128).all() and (got.taken <= 3 * got["size"]).all()
    texts = mixing.mixed_documents(whole).toPandas()
    assert sum(len(t.encode().split()) for t in texts.text) == got.taken.sum()
    assert list(texts.columns) == whole.columns
    again = mixing.mix(whole.repartition(7)).toPandas()
    assert again.set_index("doc_id").taken.to_dict() == got.set_index("doc_id").taken.to_dict()


def test_highest_quotients():
    shares = [53.0, 24.0, 23.0, 0.0]
    for seats in range(0, 40):
        given = [0, 0, 0, 0]
        for _ in range(seats):
            best = max(range(3), key=lambda i: (shares[i] / (2 * given[i] + 1), -i))
            given[best] += 1
        assert mixing.sainte_lague(shares, seats) == given


def test_vectors_link_and_search_like_brute_force(spark):
    rng = np.random.default_rng(2)
    v = rng.standard_normal((600, 16))
    v[100:160] = v[100] + 0.05 * rng.standard_normal((60, 16))
    v[200:210] = v[200]
    rows = [(i, [float(c) for c in x], i % 2) for i, x in enumerate(v)]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, [None] * 16, 1), (904, rows[200][1], None)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    got = vector_links.near_vectors(table).toPandas().set_index("vec_id").sort_index()
    u = v / np.linalg.norm(v, axis=1, keepdims=True)
    cosine = u @ u.T
    same = np.arange(600)[:, None] % 2 == np.arange(600) % 2
    links = (cosine >= 0.93) & same & ~np.eye(600, dtype=bool)
    assert got.n_links[:600].tolist() == links.sum(1).tolist()
    assert (got.n_links[600:] == 0).all() and got.kept[600:].all() and len(got) == 605
    near = vector_search.nearest(table.where("vec_id < 600 or vec_id > 904 or label = 1")).toPandas()
    np.fill_diagonal(cosine, -2)
    best = {q: set(np.lexsort((np.arange(600), -cosine[q].round(12)))[:5]) for q in range(0, 600, 50)}
    assert sum(len(set(x.vec_id) & best[q]) for q, x in near.groupby("query_id")) >= 0.9 * 5 * len(best)


def test_held_out_labels_are_predicted(spark):
    """Made-up words; one made-up stem stands for an insult, runs of marks for junk."""
    rng = random.Random(3)
    rows, labels = [], []
    for i in range(900):
        words = ["".join(rng.choices("aeioulmnrst", k=6)) for _ in range(60)]
        toxic, poor = i % 6 == 0, i % 5 == 0
        if toxic:
            words[10] = words[40] = "grobz" + rng.choice(["ik", "ak", "el"])
        rows.append((i, " ".join(w + "###" * poor for w in words), "en", "s", 400, None))
        labels.append(Row(doc_id=i, quality=int(not poor), toxic=int(toxic)))
    rows += [(900, None, None, None, None, None), (901, "", None, None, None, None)]
    docs, labels = spark.createDataFrame(rows, DOCS), spark.createDataFrame(labels)
    got = toxicity.toxic_documents(docs, labels).toPandas().set_index("doc_id")
    held = got[got.held_out & (got.index < 900)]
    assert ((held.predicted == 1) == (held.index % 6 == 0)).mean() > 0.97
    assert got.score.between(0, 1).all() and len(got) == 902
    good = quality.quality(docs, labels).toPandas().set_index("doc_id").sort_index()
    assert (good.kept[:900] == (np.arange(900) % 5 != 0)).mean() > 0.97
    assert quality.quality(docs, labels.limit(0)).where("kept").count() == 902
    assert toxicity.toxic_documents(docs.limit(0), labels).count() == 0


def test_a_directory_passes_its_licence_down(spark):
    files = spark.createDataFrame([
        (1, "a/LICENSE", "Released under the MIT License."), (2, "a/b/c.py", "x = 1"),
        (3, "a/b/d.py", "# Licensed under the Apache License, Version 2.0.\nx = 2"), (4, "z/e.py", None), (5, None, "")],
        "id long, path string, text string")
    got = {r.id: (r.licence, r.found_in) for r in licences.licences(files).collect()}
    assert got == {1: ("MIT", "file"), 2: ("Apache-2.0", "a/b"), 3: ("Apache-2.0", "file"), 4: (None, None), 5: (None, None)}


def test_quotes_link_replies(spark):
    """A made-up chat: turn 3 quotes turn 0, so it opens a thread of its own."""
    chat = spark.createDataFrame([
        (1, 0, "user", "How do I sort?\nAnd how do I count?"), (1, 1, "assistant", "> How do I sort?\nUse sort."),
        (1, 2, "user", ">> How do I sort?\n> Use sort.\nThanks."), (1, 3, "assistant", "> and  how do I COUNT?\nUse count."),
        (1, 3, "assistant", "> and  how do I COUNT?\nUse count."), (None, 1, None, "alone"), (2, 0, "user", None)],
        "conv_id long, turn long, role string, text string")
    got = {(r.conv_id, r.thread, r.answers): r.text for r in chat_threads.threads(chat).collect()}
    assert got == {(1, 0, None): "<|user|>\nHow do I sort?\nAnd how do I count?\n<|assistant|>\nUse sort.\n<|user|>\nThanks.",
                   (1, 3, 0): "<|assistant|>\nUse count.", (None, 1, None): "<|unknown|>\nalone"}


@pytest.mark.parametrize("shard_rows", [8192, 300])
def test_a_dense_group_has_exact_link_counts(spark, shard_rows):
    """Made-up vectors: 1,500 of 2,000 lie close together, so that most but not all pairs of them are linked."""
    rng = np.random.default_rng(9)
    v = rng.standard_normal((2000, 8))
    v[:1500] = v[0] + 0.25 * rng.standard_normal((1500, 8))
    rows = [(i, [float(c) for c in x], 1) for i, x in enumerate(v)]
    table = spark.createDataFrame([*rows, rows[3], (None, rows[3][1], 1)], "vec_id long, embedding array<double>, label int")
    got = vector_links.near_vectors(table, shard_rows=shard_rows).where("vec_id is not null").toPandas().drop_duplicates().set_index("vec_id").sort_index()
    u = v / np.linalg.norm(v, axis=1, keepdims=True)
    links = (u @ u.T >= 0.93) & ~np.eye(2000, dtype=bool)
    assert got.n_links.tolist() == links.sum(1).tolist()
    part = np.arange(2000)
    while True:
        least = np.minimum(part, np.where(links, part, 2000).min(1))
        if (least == part).all():
            break
        part = least
    assert got.component_id.tolist() == part.tolist()
    assert vector_links.near_vectors(table.limit(0)).count() == 0


def test_a_stored_graph_is_the_same_graph():
    rng = np.random.default_rng(1)
    units = rng.standard_normal((700, 8))
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    graph = vector_links.SmallWorld.built(units)
    again = vector_links.SmallWorld.from_rows(units, graph.rows())
    assert len(graph.layers) == len(again.layers) > 1
    assert all((a == b).all() for a, b in zip(graph.layers, again.layers))


def test_the_exact_search_finds_every_nearest_vector():
    """Made-up vectors: groups, repeated ones and opposite ones, in more and fewer dimensions than there are projections."""
    rng = np.random.default_rng(6)
    for size in (3, 16, 100):
        v = rng.standard_normal((700, size))
        v[:200] = v[0] + 0.3 * rng.standard_normal((200, size))
        v[300:310], v[400] = v[300], -v[0]
        v /= np.linalg.norm(v, axis=1, keepdims=True)
        cosine = v[::10] @ v.T
        least = np.sort(cosine, axis=1)[:, -6]
        exact = vector_search.collision_search(v, v[::10], 6, exact=True)
        assert all((np.sort(c[found])[-6:] >= low - 1e-9).all() for c, found, low in zip(cosine, exact, least))
        usual = vector_search.collision_search(v, v[::10], 6)
        assert np.mean([(c[found] >= low).sum() >= 6 for c, found, low in zip(cosine, usual, least)]) > 0.5
        assert [len(f) for f in vector_search.collision_search(v[:4], v[:2], 6)] == [4, 4]


def test_unlabelled_documents_all_lend_to_the_quality_classifier(spark):
    """Made-up features; the sums over all partitions equal one sum over the rows without a sampled label."""
    import pyarrow as pa

    rng = np.random.default_rng(5)
    x = rng.standard_normal((500, quality.CONTENT + quality.PAGE)).round(3)
    stored = spark.createDataFrame([(i if i % 50 else None, r.tolist()) for i, r in enumerate(x)], "doc_id long, x array<float>")
    teachers = [rng.standard_normal(n + 1) for n in (quality.CONTENT, quality.PAGE)]
    learners = [w / 9 for w in teachers]
    got = quality._lender(stored.repartition(5), pa.array([1, 2, 3], pa.int64()), 0.95)(teachers, learners)
    rows = np.delete(x.astype(np.float32).astype(float), [1, 2, 3], axis=0)
    views = [np.column_stack([v, np.ones(len(v))]) for v in (rows[:, :quality.CONTENT], rows[:, quality.CONTENT:])]
    for i, (slopes, n) in enumerate(got):
        taught = 1 / (1 + np.exp(-views[1 - i] @ teachers[1 - i]))
        sure = (taught >= 0.95) | (taught <= 0.05)
        own = views[i][sure]
        p = 1 / (1 + np.exp(-own @ learners[i]))
        assert n == sure.sum() > 0
        assert np.allclose(slopes[:, -1], own.T @ (p - (taught[sure] > 0.5)))
        assert np.allclose(slopes[:, :-1], np.einsum("ni,nj,n->ij", own, own, p * (1 - p)))
