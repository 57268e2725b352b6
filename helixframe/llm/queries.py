"""The corpus operators over a folder of tables; each function takes ``(spark, folder)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helixframe.llm import (licences, mixing, near_copies, packing, phrase_index, quality, sharding, toxicity,
                            vector_codes, vector_links, vector_search)
from helixframe.sources.tables import read_table

#: The tokenizer file of packed sequences, in the folder that TOKENIZER_DIR names.
PACKING_TOKENIZER = "word_bpe_49k.json"


def packing_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], PACKING_TOKENIZER)


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack every document into sequences of at most 4096 tokens."""
    return packing.pack_documents(read_table(spark, folder, "documents"), packing_tokenizer())


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Deal every document into 24 shards of near-equal bytes, equal texts together."""
    return sharding.shard_documents(read_table(spark, folder, "documents"))


def near_copies_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Find near-copies among all documents and keep one of each group."""
    return near_copies.near_copies(read_table(spark, folder, "documents"), percent=85)


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Mix the sources of all documents to their target weights."""
    mixed = mixing.mix(read_table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source")


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Link near-copies among all embeddings of one label and keep one of each group."""
    return vector_links.near_vectors(read_table(spark, folder, "embeddings"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    return vector_search.nearest(read_table(spark, folder, "embeddings"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity."""
    return toxicity.toxic_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score the quality of every document."""
    return quality.quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def page_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licence of every web page, its own or inherited from its site's directories."""
    files = licences.page_files(read_table(spark, folder, "pages"))
    return licences.licences(files).withColumnRenamed("id", "page_id")


def vector_code_table(spark: SparkSession, folder: str) -> DataFrame:
    """A four-byte code for every embedding, with its error."""
    return vector_codes.compress(read_table(spark, folder, "embeddings"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document stand in a passage of the benchmark, and a digest of the items they come from."""
    found = phrase_index.passages_in_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), F.size("near_items").cast("long").alias("n_near_items"))
