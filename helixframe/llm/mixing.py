"""Mixing sources to target weights by Sainte-Laguë apportionment of equal-token blocks."""

from __future__ import annotations

import heapq
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from helixframe.llm.common import WORD, word_count
from helixframe.session import cut_lineage


def capped_targets(sizes: Sequence[int], weights: Sequence[float], most: float = 3.0) -> list[float]:
    """Shares of the total size by weight; none above ``most`` times its own size, the excess reshared by weight."""
    targets, free = [0.0] * len(sizes), [i for i, s in enumerate(sizes) if s > 0]
    left = float(sum(sizes))
    while free:
        unit = left / sum(weights[i] for i in free)
        over = [i for i in free if weights[i] * unit > most * sizes[i]]
        if not over:
            for i in free:
                targets[i] = weights[i] * unit
            break
        for i in over:
            targets[i] = most * sizes[i]
            left -= targets[i]
        free = [i for i in free if i not in set(over)]
    return targets


def sainte_lague(shares: Sequence[float], seats: int) -> list[int]:
    """Whole seats by the highest quotients share / 1, share / 3, share / 5 and so on; ties to the earlier party."""
    total = sum(shares)
    if not total:
        return [0] * len(shares)
    # Every party surely gets what a slightly too large divisor gives it; the highest quotients fill the rest.
    divisor, given = total / max(seats, 1), None
    while given is None or sum(given) > seats:
        given = [int(s / divisor + 0.5) for s in shares]
        divisor *= 1 + 1 / (2 * max(seats, 1)) + 1e-9
    heap = [(-s / (2 * g + 1), i) for i, (s, g) in enumerate(zip(shares, given)) if s > 0]
    heapq.heapify(heap)
    for _ in range(seats - sum(given)):
        _, i = heap[0]
        given[i] += 1
        heapq.heapreplace(heap, (-shares[i] / (2 * given[i] + 1), i))
    return given


def source_quotas(sizes: list[tuple[str | None, int]], weights: dict | None, block: int, shards: int) -> list[dict]:
    """Per source its target and, shard by shard, its quota of blocks.

    Without ``weights`` the sources, by code point and null last, weigh 1, 2, 3 and so on in turn.  Seats never go
    back as their number grows, so a shard's quotas are those that its share of the seats adds.
    """
    sizes = sorted(sizes, key=lambda s: (s[0] is None, (s[0] or "").encode("utf-32-be")))
    weigh = [weights.get(s, 0.0) if weights else 1 + i % 3 for i, (s, _) in enumerate(sizes)]
    targets = capped_targets([n for _, n in sizes], weigh)
    blocks = round(sum(targets) / block)
    ends = [sainte_lague(targets, blocks * (k + 1) // shards) for k in range(shards)]
    return [{"source": s, "source_size": n, "target": t, "quotas": [a[i] - (b[i] if b else 0) for a, b in
             zip(ends, [None, *ends])]} for i, ((s, n), t) in enumerate(zip(sizes, targets))]


def stretches(size: int, quotas: Sequence[int], block: int, most: int = 3) -> list[tuple[int, int, int]]:
    """``(start, end, words)`` per shard: the stretch of a source that a shard picks from, and how much it picks.

    The stretches are as long as the quotas are large, and together they are the whole source.
    """
    ends = [size * sum(quotas[:k + 1]) // max(1, sum(quotas)) for k in range(len(quotas))]
    return [(a, b, min(q * block, most * (b - a))) for a, b, q in zip([0, *ends], ends, quotas) if b > a]


def mix(docs: DataFrame, weights: dict | None = None, block: int = 64, shards: int = 8, seed: int = 11) -> DataFrame:
    """Add ``size, source_size, target, taken`` to ``docs(doc_id, text, source)``.

    A source's documents are laid end to end in a seeded order and dealt to the
    shards as stretches.  From the start of its stretch each shard takes as many
    blocks of ``block`` words as its quota says, going round again where the
    quota exceeds the stretch; only the document where it ends is taken in part.
    Equal input gives an equal mix, whatever its order.  ``taken`` counts words,
    repeats included, and never exceeds three times ``size``.

    The recipe has one row per source and is worked out on the driver; the
    documents never leave the executors.  A null source is a source of its own;
    empty and null texts have size 0 and nothing is taken of them.  Repeated rows
    are documents of their own.  Columns of ``docs`` with one of the new names
    are replaced.
    """
    order = F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("_size"))
    rows = (docs.drop("size", "source_size", "target", "taken")
            .withColumn("_size", word_count("text")).withColumn("_order", order))
    facts = cut_lineage(rows.select("source", "_order", "_size"))
    buckets = max(1, facts.count() // 5_000)
    # The upper bits of the order name its bucket: a source of any size is laid out by many tasks.
    bucket = F.floor((F.col("_order").cast("double") / 2.0 ** 64 + 0.5) * buckets)
    per_bucket = facts.groupBy("source", bucket.alias("_bucket")).agg(F.sum("_size").alias("_sum"))
    by_source = Window.partitionBy("source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = per_bucket.select("source", "_bucket", F.coalesce(F.sum("_sum").over(by_source), F.lit(0)).alias("_from"))

    sizes = [(r["source"], r["n"]) for r in facts.groupBy("source").agg(F.sum("_size").alias("n")).collect()]
    recipe = docs.sparkSession.createDataFrame(
        [(q["source"], q["source_size"], q["target"], stretches(q["source_size"], q["quotas"], block))
         for q in source_quotas(sizes, weights, block, shards)],
        "source string, source_size long, target double, _picks array<struct<start: long, end: long, words: long>>")
    plan = starts.join(recipe, starts["source"].eqNullSafe(recipe["source"])).drop(recipe["source"])

    rows = rows.withColumn("_bucket", bucket)
    within = F.sum("_size").over(Window.partitionBy("source", "_bucket").orderBy("_order", "doc_id")
                                 .rowsBetween(Window.unboundedPreceding, -1))
    laid = rows.withColumn("_within", F.coalesce(within, F.lit(0)))
    plan = plan.select(F.col("source").alias("_s"), F.col("_bucket").alias("_b"), "source_size", "target", "_picks",
                       "_from")
    laid = laid.join(plan, laid["source"].eqNullSafe(plan["_s"]) & (laid["_bucket"] == plan["_b"]))
    at = F.col("_from") + F.col("_within")

    def picked(pick):
        """Words that a shard takes of the part of a document that lies in its stretch."""
        start, end, length = F.greatest(at, pick["start"]), F.least(at + F.col("_size"), pick["end"]), pick["end"] - pick["start"]
        rounds = F.floor(pick["words"] / length)
        part = F.least(end, pick["start"] + pick["words"] - rounds * length) - start
        return rounds * F.greatest(end - start, F.lit(0)) + F.greatest(part, F.lit(0))

    taken = F.aggregate("_picks", F.lit(0).cast("long"), lambda total, pick: total + picked(pick))
    return (laid.withColumn("taken", taken)
            .withColumn("size", F.col("_size"))
            .drop("_size", "_order", "_bucket", "_within", "_s", "_b", "_picks", "_from"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself, with the columns of ``docs``: a row for each time a document is taken.

    A document taken in part keeps its first words and the white space between them.
    """
    plan = mix(docs.select(F.struct("*").alias("_row"), "doc_id", "text", "source"), **options).where("taken > 0")
    whole, rest = F.floor(F.col("taken") / F.col("size")), F.col("taken") % F.col("size")
    taken = plan.select("_row", whole.alias("_whole"), rest.alias("_rest"),
                        F.explode(F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size")))).alias("_time"))
    # Each part is a word with the white space after it; white space before the first word is a part as well.
    parts = F.split("_row.text", rf"(?<=[\x20\x09-\x0D])(?={WORD[:-1]})")
    n = F.col("_rest") + F.col("_row.text").rlike(r"^[\x20\x09-\x0D]").cast("int")
    text = F.when(F.col("_time") > F.col("_whole"), F.array_join(F.slice(parts, F.lit(1), n.cast("int")), "")) \
        .otherwise(F.col("_row.text"))
    return taken.select(F.col("_row").withField("text", text).alias("r")).select("r.*")
