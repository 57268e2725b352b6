"""Chat logs as training conversations: quotations linked to what they quote, replies in order, quotes left out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from helixframe.session import cut_lineage

#: Messages of one thread that a row of the result may hold, by their turn numbers.
PART = 256
#: Words of a quotation that are compared at a time.
WORDS = 4
QUOTE = r"^\s*>"


def _plain(line: Column) -> Column:
    """A line without quote marks, case and spacing."""
    return F.lower(F.trim(F.regexp_replace(F.regexp_replace(line, r"^[\s>]+", ""), r"\s+", " ")))


def _level(line: Column) -> Column:
    return F.length(F.regexp_replace(F.regexp_extract(line, r"^((?:\s*>)*)", 1), r"\s", ""))


def _votes(passages: DataFrame) -> DataFrame:
    """``conv_id, turn, source, n`` from distinct ``passages(conv_id, turn, level, passage)``.

    The source of a quoted passage (level 1) is the last earlier turn that holds it as its own (level 0), or null.
    """
    earlier = Window.partitionBy("conv_id", "passage").orderBy("turn").rangeBetween(Window.unboundedPreceding, -1)
    source = F.max(F.when(F.col("level") == 0, F.col("turn"))).over(earlier)
    return (passages.withColumn("source", source).where("level = 1")
            .groupBy("conv_id", "turn", "source").agg(F.count("*").alias("n")))


def _runs(written: DataFrame, level: int) -> DataFrame:
    """``conv_id, turn, level, words``: neighbouring lines of one level as one text, however they were wrapped."""
    joined = F.array_join(F.transform("lines", lambda x: F.when(_level(x) == level, _plain(x)).otherwise("\n")), " ")
    words = F.transform(F.split(joined, "\n"), lambda run: F.regexp_extract_all(run, F.lit(r"[\p{L}\p{M}\p{N}]+"), F.lit(0)))
    return (written.select("conv_id", "turn", F.lit(level).alias("level"), F.explode(words).alias("words"))
            .where(F.size("words") > 0))


def _window_votes(written: DataFrame, broken: DataFrame) -> DataFrame:
    """Votes for the sources of the ``broken(conv_id, turn)`` messages by windows of ``WORDS`` words.

    A shorter quotation is one window, looked for among all windows of its length.
    """
    cited = _runs(written.join(broken, ["conv_id", "turn"], "left_semi"), 1) \
        .withColumn("size", F.least(F.size("words"), F.lit(WORDS)))
    own = _runs(written, 0).join(cited.select("conv_id", "size").distinct(), "conv_id").where(F.size("words") >= F.col("size"))
    windows = F.transform(F.sequence(F.lit(1), F.size("words") - F.col("size") + 1),
                          lambda i: F.xxhash64(F.slice("words", i, F.col("size"))))
    return _votes(cited.unionByName(own).select("conv_id", "turn", "level", F.explode(windows).alias("passage")).distinct())


def threads(messages: DataFrame) -> DataFrame:
    """``conv_id, thread, answers, part, n_messages, text`` from ``messages(conv_id, turn, role, text)``.

    A message answers the latest earlier message of its conversation that most
    of its singly quoted lines come from; deeper levels were quoted by that
    message in turn.  Where a quoted line is no whole line of an earlier
    message, as it was wrapped anew or quoted in part, short runs of words are
    compared instead of lines.  Without a quote that can be placed it answers
    the message before it.  The first answer to a message continues its thread, any
    other opens a new one, named after its own turn, with the turn it
    ``answers``.  So each message of a thread replies to the one before it.

    ``text`` holds the messages as ``<|role|>`` lines followed by their own
    words; a thread of over 256 turns comes in parts.  Messages of nothing but
    quotes keep their place but are not written.  Repeated rows count once,
    and different rows of one turn are one message.  Rows without a
    conversation or a turn are conversations of their own; a null role is
    ``unknown``.
    """
    rows = messages.select("conv_id", F.col("turn").cast("long"), F.coalesce("role", F.lit("unknown")).alias("role"),
                           F.coalesce("text", F.lit("")).alias("text")).distinct()
    lines = F.split("text", "\r?\n")
    own = F.trim(F.array_join(F.filter(lines, lambda x: ~x.rlike(QUOTE)), "\n"))
    placed = F.col("conv_id").isNotNull() & F.col("turn").isNotNull()
    written = cut_lineage(rows.where(placed).select("conv_id", "turn", "role", own.alias("own"), lines.alias("lines")))

    line = written.select("conv_id", "turn", F.explode("lines").alias("line"))
    line = line.select("conv_id", "turn", _level(F.col("line")).alias("level"), _plain(F.col("line")).alias("plain"))
    line = line.where("level <= 1 and plain <> ''").select("conv_id", "turn", "level", F.xxhash64("plain").alias("passage"))
    votes = cut_lineage(_votes(line.distinct())).withColumn("by_words", F.lit(False))
    broken = cut_lineage(votes.where("source is null").select("conv_id", "turn"))
    if not broken.isEmpty():
        votes = votes.union(_window_votes(written, broken).withColumn("by_words", F.lit(True)))
    quoted = (votes.where("source is not null").groupBy("conv_id", "turn")
              .agg(F.max(F.struct("by_words", "n", "source"))["source"].alias("quotes")))

    turns = written.select("conv_id", "turn").distinct()
    before = F.lag("turn").over(Window.partitionBy("conv_id").orderBy("turn"))
    replies = (turns.withColumn("before", before).join(quoted, ["conv_id", "turn"], "left")
               .select("conv_id", "turn", F.coalesce("quotes", "before").alias("answers")))
    first = replies.where("answers is not null").groupBy("conv_id", "answers").agg(F.min("turn").alias("turn"))
    up = cut_lineage(replies.join(first.select("conv_id", "turn", F.col("answers").alias("up")), ["conv_id", "turn"], "left")
                     .select("conv_id", "turn", "answers", F.coalesce("up", "turn").alias("up")))
    while True:  # each pass doubles the steps that a message looks back
        ahead = up.select("conv_id", F.col("turn").alias("up"), F.col("up").alias("next"))
        moved = cut_lineage(up.join(ahead, ["conv_id", "up"]).select("conv_id", "turn", "answers", F.col("next").alias("up"),
                                                                     (F.col("next") != F.col("up")).alias("changed")))
        up = moved.drop("changed")
        if moved.where("changed").isEmpty():
            break

    opens = up.where("turn = up").select("conv_id", "up", F.col("answers").alias("opened_by"))
    spoken = (written.where("own <> ''").join(up.select("conv_id", "turn", "up"), ["conv_id", "turn"])
              .groupBy("conv_id", "up", F.floor(F.col("turn") / PART).alias("part"))
              .agg(F.array_sort(F.collect_list(F.struct("turn", "role", "own"))).alias("m")))
    told = F.array_join(F.transform("m", lambda m: F.concat(F.lit("<|"), m["role"], F.lit("|>\n"), m["own"])), "\n")
    joined = (spoken.join(opens, ["conv_id", "up"])
              .select("conv_id", F.col("up").alias("thread"), F.col("opened_by").alias("answers"), "part",
                      F.size("m").alias("n_messages"), told.alias("text")))
    alone = (rows.where(~placed).where(own != "")
             .select("conv_id", F.col("turn").alias("thread"), F.lit(None).cast("long").alias("answers"),
                     F.lit(0).cast("long").alias("part"), F.lit(1).alias("n_messages"),
                     F.concat(F.lit("<|"), "role", F.lit("|>\n"), own).alias("text")))
    return joined.union(alone)
