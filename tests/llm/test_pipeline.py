"""The corpus pipeline over small tables made up here, with repeated rows, ids used twice, nulls and no rows."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from helixframe.llm import mixing, near_copies

DOCS = "doc_id long, text string, lang string, source string, n_chars long, target string"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    return [" ".join("".join(rng.choices("aeioulmnrst", k=6)) for _ in range(80)) for _ in range(60)]


def test_one_of_each_group_stays_whatever_the_ids(spark, texts):
    rows = [(1, texts[0]), (1, texts[0]), (1, texts[0]), (2, texts[0] + " end"), (3, texts[1]), (3, texts[2]), (4, texts[2]),
            (None, texts[3]), (None, texts[3]), (None, None), (5, ""), (6, ""), (7, texts[4])]
    docs = spark.createDataFrame([(i, t, "en", "s", 1, "clash") for i, t in rows], DOCS)
    got = near_copies.without_copies(docs)
    assert got.columns == docs.columns
    kept = [r.text for r in got.collect()]
    assert sorted(t or "" for t in kept if t not in (texts[0], texts[0] + " end")) == sorted(["", "", "", *texts[1:5]])
    assert len(kept) == 8
    assert near_copies.without_copies(docs.limit(0)).count() == 0


def test_shards_pick_their_quotas_from_the_whole_source():
    for size, quotas in ((1000, [3, 4, 3]), (7, [0, 1, 0]), (0, [1, 1]), (90, [0, 0]), (100, [2, 2, 1])):
        found = mixing.stretches(size, quotas, 64)
        assert [a for a, _, _ in found] == [0, *(b for _, b, _ in found)][:len(found)]
        assert not found or found[-1][1] == size
        assert abs(sum(w for _, _, w in found) - (min(64 * sum(quotas), 3 * size) if found else 0)) <= 3 * len(quotas)


def test_every_stage_takes_odd_rows(spark, texts, tmp_path):
    rows = [(i, t, "en", None if i % 7 == 0 else f"s{i % 3}", len(t), "clash") for i, t in enumerate(texts)]
    rows += [rows[5], (60, None, None, None, None, None), (None, "", None, "s1", 0, None)]
    docs = spark.createDataFrame(rows, DOCS)
    labels = spark.createDataFrame([(i, 1 if i % 2 else 0, 0) for i in range(0)], "doc_id long, quality int, toxic int")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, str(tmp_path)).columns == docs.columns
    packed = corpus_pipeline.run(spark, str(tmp_path)).toPandas()
    assert set(packed.doc_id) <= set(range(60)) and packed.doc_id.nunique() > 30
    assert (packed.groupby("sequence_id").length.sum() <= 4096).all()
    assert mixing.mix(docs).where("taken > 3 * size").count() == 0
