"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, folder)``, works on all that the stage before
kept and returns a DataFrame, which is written as Parquet and read again.
Every stage takes nulls in any column, repeated rows and empty tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from helixframe.llm import mixing, near_copies, packing, quality, queries, toxicity
from helixframe.session import cut_lineage
from helixframe.sources.tables import read_table


def drop_poor_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier rejects go; without labels of both kinds all stay."""
    return quality.good_documents(docs, read_table(spark, folder, "labels"))


def drop_toxic_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity grammar rejects go; null and empty texts stay."""
    return toxicity.clean_documents(docs, read_table(spark, folder, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-copies stays, and one of repeated rows."""
    return near_copies.without_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sources are repeated or cut to their target weights; documents without words go, as they add nothing to the mix."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every remaining document gets its place in a training sequence, also each repeat that the mix holds."""
    return packing.pack_documents(docs, queries.packing_tokenizer())


STAGES = [
    ("quality", drop_poor_documents),
    ("toxicity", drop_toxic_documents),
    ("near-copies", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents`` of a folder."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES[:-1]:
        docs = cut_lineage(stage(spark, docs, folder))
    return STAGES[-1][1](spark, docs, folder)
