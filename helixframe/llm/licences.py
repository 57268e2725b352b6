"""Licences of files: notices matched to templates by sparse TF-IDF cosine, directories passing theirs down."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from helixframe.session import cut_lineage

#: Usual wordings of licence notices, by SPDX identifier.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-3.0", "SPDX-License-Identifier: GPL-3.0-or-later"),
    ("GPL-2.0", "This program is licensed under the GNU General Public License, version 2"),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3"),
    ("BSD-3-Clause", "Licensed under the 3-clause BSD License"),
    ("BSD-2-Clause", "Licensed under the 2-clause BSD License"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June 2007"),
    ("GPL-2.0", "GNU General Public License Version 2, June 1991"),
    ("LGPL-3.0", "GNU Lesser General Public License Version 3, 29 June 2007"),
    ("LGPL-2.1", "GNU Lesser General Public License Version 2.1, February 1999"),
    ("AGPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007"),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote"
                     " products derived from this software without specific prior written permission"),
    ("proprietary", "All rights reserved"),
]
#: A licence that is another one with a clause more counts before it.
EXTENDED = "BSD-3-Clause"
#: What a passage must mention to be compared with the templates.
CUE = r"(?i)licen[cs]|spdx|public domain|permission is hereby|copyright|rights\s+reserved|redistribution and use|endorse or promote"
#: Line ends inside a paragraph, with the comment marks that follow them.
WRAPPED = r"\n[ \t]*(?:#+|//+|\*+|;+|--+)?[ \t]*(?=\S)"
#: Passages that leave the terms to the directory: they name its licence file, or only an owner and a year.
POINTER = r"(?i)\b(licen[cs]e|copying)(\.\w+)? file\b|\bsee (the )?(licen[cs]e|copying)\b"
OWNER = r"(?i)^\W*copyright\b(?!.*(licen[cs]|rights\s+reserved|\b(not|may|must)\b)).*\b(19|20)\d\d\b"
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|notice|unlicense)([.-]\w+)*$"


def _terms(text: str) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"([a-z]+|[0-9]+(?:\.[0-9]+)*)"), 1)


def licences(files: DataFrame, least: float = 0.6) -> DataFrame:
    """``id, licence, score, found_in`` for every row of ``files(id, path, text)``.

    Every line or sentence of a text that mentions a licence is compared with
    the templates, sentences also across line ends; term frequencies come from all such passages.  A file
    without a notice of its own takes the licence of its nearest ancestor
    directory that has one: from its licence files or, where it has none, from
    the notices of its files if they all name the same licence.  ``found_in``
    is ``file`` or the directory.

    A notice that no template matches makes the licence ``unknown``, without a
    score, so that nothing is inherited in its place.  Reserved rights are
    ``proprietary``, unless the same file grants a licence or names the
    directory's licence file.

    Files without any licence, and without a path to inherit by, get nulls.  A
    path without a slash lies in the top folder, which passes its licence to
    all others.  Rows are told apart by id and path; equal ones each get a row.
    An empty table gives no rows.
    """
    files = files.select("id", F.col("path").cast("string"), F.col("text").cast("string"))
    name, folder = F.element_at(F.split("path", "/"), -1), F.regexp_replace("path", "(^|/)[^/]*$", "")
    lines, sentences = F.split("text", r"\n|(?<=[.;!?])\s"), F.split(F.regexp_replace("text", WRAPPED, " "), r"\n|(?<=[.;!?])\s")
    passages = F.array(F.struct(F.lit(False).alias("joined"), lines.alias("all")),
                       F.struct(F.lit(True).alias("joined"), F.array_except(sentences, lines).alias("all")))
    noted = (files.where(F.col("text").rlike(CUE)).select("id", "path", F.inline(passages))
             .select("id", "path", "joined", F.explode("all").alias("passage")).where(F.col("passage").rlike(CUE)))
    # Equal passages are compared once, however many files hold them.
    noted = cut_lineage(noted.select("id", "path", "joined", "passage", F.xxhash64("passage").alias("p")))
    passages = noted.groupBy("p").agg(F.first("passage").alias("passage"), F.count("*").alias("n"))
    spark = files.sparkSession
    templates = spark.createDataFrame([(i, x, t) for i, (x, t) in enumerate(TEMPLATES)], "t int, licence string, text string")

    counts = cut_lineage(passages.select("p", "n", F.explode(_terms("passage")).alias("term"))
                         .groupBy("p", "n", "term").agg(F.count("*").alias("tf")))
    known = templates.select("t", "licence", F.explode(_terms("text")).alias("term")).groupBy("t", "licence", "term") \
        .agg(F.count("*").alias("tf"))
    total = noted.count() + len(TEMPLATES)
    held = (counts.select("term", "n").union(known.select("term", F.lit(1).alias("n"))).groupBy("term")
            .agg((F.log(F.lit(total) / F.sum("n")) + 1).alias("idf")))
    vector = counts.join(held, "term").withColumn("w", F.col("tf") * F.col("idf"))
    model = cut_lineage(known.join(held, "term").withColumn("w", F.col("tf") * F.col("idf")))
    norm = vector.groupBy("p").agg(F.sqrt(F.sum(F.col("w") ** 2)).alias("np"))
    model_norm = model.groupBy("t").agg(F.sqrt(F.sum(F.col("w") ** 2)).alias("nt"))
    # The templates' terms are a fixed table of a few hundred rows.
    dots = (vector.join(F.broadcast(model.select("t", "licence", "term", F.col("w").alias("v"))), "term")
            .groupBy("p", "t", "licence").agg(F.sum(F.col("w") * F.col("v")).alias("dot")))
    scored = dots.join(norm, "p").join(F.broadcast(model_norm), "t").withColumn("score", F.col("dot") / F.col("np") / F.col("nt"))
    best = (scored.where(F.col("score") >= least).groupBy("p")
            .agg(F.max(F.struct("score", "licence")).alias("best")).select("p", "best"))
    # What a file grants counts before a pointer to the directory's licence, that before reserved rights and unknown terms.
    rank = (F.when(F.col("best.licence") == EXTENDED, 4).when(F.col("best.licence") != "proprietary", 3).when(F.col("passage").rlike(POINTER), 2)
            .when(F.col("best").isNotNull(), 1).otherwise(0))
    said = F.struct(rank.alias("rank"), F.col("best.score").alias("score"),
                    F.coalesce("best.licence", F.lit("unknown")).alias("licence"))
    # A sentence across lines only adds a licence; its lines have said the rest.
    counts_as = F.when(F.col("joined"), F.coalesce(F.col("best.licence") != "proprietary", F.lit(False))).otherwise(
        F.col("best").isNotNull() | ~F.col("passage").rlike(OWNER))
    own = cut_lineage(noted.join(best, "p", "left").where(counts_as)
                      .groupBy("id", "path").agg(F.max(said).alias("best")).where("best.rank <> 2"))

    stated = (own.where("path is not null").select(folder.alias("dir"), name.rlike(LICENCE_FILE).alias("named"), "best")
              .groupBy("dir").agg(F.max(F.when(F.col("named"), F.col("best"))).alias("by_file"),
                                  F.min("best.licence").alias("least"), F.max("best.licence").alias("most"),
                                  F.max("best").alias("best")))
    ruled = cut_lineage(stated.where("by_file is not null or (least = most and least <> 'unknown')")
                        .select(F.col("dir").alias("up"), F.coalesce("by_file", "best").alias("passed")))
    parts = F.split("dir", "/")
    ancestors = (files.where("path is not null").select(folder.alias("dir")).distinct()
                 .select("dir", F.explode(F.transform(F.sequence(F.lit(0), F.size(parts)),
                                                      lambda n: F.array_join(F.slice(parts, 1, n), "/"))).alias("up")))
    passed = (ancestors.join(ruled, "up").groupBy("dir")
              .agg(F.max(F.struct(F.length("up").alias("depth"), "up", "passed")).alias("from")))
    return (files.select("id", "path", folder.alias("dir"))
            .join(own.select(F.col("id").alias("own_id"), F.col("path").alias("own_path"), "best"),
                  F.col("id").eqNullSafe(F.col("own_id")) & F.col("path").eqNullSafe(F.col("own_path")), "left")
            .join(passed, "dir", "left")
            .select("id", F.coalesce("best.licence", "from.passed.licence").alias("licence"),
                    F.when(F.col("best").isNotNull(), F.col("best.score")).otherwise(F.col("from.passed.score")).alias("score"),
                    F.when(F.col("best").isNotNull(), "file").otherwise(F.col("from.up")).alias("found_in")))


def page_files(pages: DataFrame) -> DataFrame:
    """Web pages as files: the address without scheme, query and fragment as path, the markup left out."""
    path = F.regexp_replace(F.regexp_replace("url", r"^\w+://", ""), r"[?#].*$", "")
    plain = F.regexp_replace("html", r"<[^>]*>", "\n")
    # A site's first page lies in the site's folder, not above all sites.
    inside = F.regexp_replace(F.regexp_replace(path, "/$", ""), "^([^/]*)$", "$1/")
    return pages.select(F.col("page_id").alias("id"), inside.alias("path"),
                        F.when(F.col("html").rlike(CUE), plain).alias("text"))
