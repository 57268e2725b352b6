"""Quotations that are wrapped anew or shortened, in a chat made up here."""

from __future__ import annotations

import textwrap

from helixframe.llm import chat_threads


def test_wrapped_and_partial_quotes_find_their_source(spark):
    long = ("The sorted list should keep the order of equal entries, because the report below it shows them by date "
            "and nobody wants to see them jump about between two runs of the same program.")
    other = "Counting is another matter: the totals in the last column are too high by one wherever a row is empty."
    chat = [(0, long), (1, other), (2, "No idea, sorry."),
            (3, textwrap.fill(long, 40, initial_indent="> ", subsequent_indent="> ") + "\nUse a stable sort."),
            (4, "> the totals in the last column are too high\nCount full rows only."),
            (5, "> no idea\nNever mind."), (6, "> words that nobody wrote here\nWho said that?")]
    rows = spark.createDataFrame([(1, t, "user", x) for t, x in chat], "conv_id long, turn long, role string, text string")
    got = {r.thread: (r.answers, r.n_messages) for r in chat_threads.threads(rows).collect()}
    # Turn 1 answers 0, 2 answers 1, 5 answers 2 and 6 answers 5; turns 3 and 4 go back to 0 and 1.
    assert got == {0: (None, 5), 3: (0, 1), 4: (1, 1)}
