"""Notices that grant nothing, on small files made up here."""

from __future__ import annotations

from helixframe.llm import licences


def test_a_notice_without_a_known_licence_inherits_nothing(spark):
    files = spark.createDataFrame([
        (1, "a/LICENSE", "Released under the MIT License."), (2, "a/b.py", "# Copyright 2020 A. Writer\nx = 1"),
        (3, "a/c.py", "# All rights reserved.\nx = 2"), (4, "a/d.py", "# Licensed to members of the club only.\nx = 3"),
        (5, "a/e.py", "# All rights reserved.\n# Licensed under the Apache License, Version 2.0."),
        (6, "a/f.py", "# All rights reserved.\n# The terms are in the LICENSE file."),
        (7, "a/own/LICENSE", "A licence for nobody but the owner's many cats."), (8, "a/own/g.py", "x = 4"),
        (9, "a/sub/h.py", "# Finds the licence plates of cars."), (10, "a/sub/i.py", "x = 5")],
        "id long, path string, text string")
    got = {r.id: (r.licence, r.found_in) for r in licences.licences(files).collect()}
    assert got == {1: ("MIT", "file"), 2: ("MIT", "a"), 3: ("proprietary", "file"), 4: ("unknown", "file"),
                   5: ("Apache-2.0", "file"), 6: ("MIT", "a"), 7: ("unknown", "file"), 8: ("unknown", "a/own"),
                   9: ("unknown", "file"), 10: ("MIT", "a")}


def test_pages_keep_reserved_rights(spark):
    pages = spark.createDataFrame([
        (1, "https://x.example/en/1", "<p>Released under the MIT License.</p>"),
        (2, "https://x.example/en/2", "<p>All rights reserved.</p>")], "page_id long, url string, html string")
    got = {r.id: r.licence for r in licences.licences(licences.page_files(pages)).collect()}
    assert got == {1: "MIT", 2: "proprietary"}


BSD = """Copyright (c) 2020, A. Writer
All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.
"""
CLAUSE = """
3. Neither the name of Writer Ltd. nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""
GPL = """                    GNU GENERAL PUBLIC LICENSE
                       Version {}

 Copyright (C) 2007 Free Software Foundation, Inc. <https://fsf.org/>
 Everyone is permitted to copy and distribute verbatim copies
 of this license document, but changing it is not allowed.

  If this is what you want to do, use the GNU Lesser General
Public License instead of this License.
"""
MIT = """Copyright (c) 2020 A. Writer

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction. All rights reserved.
"""
APACHE = """                                 Apache License
                           Version 2.0, January 2004
                        http://www.apache.org/licenses/

   1. Definitions. "License" shall mean the terms and conditions for use.
"""


def test_usual_licence_files_are_named_and_the_top_folder_passes_its_own(spark):
    """Heads of well-known licence texts, with owners made up for the test."""
    texts = {"BSD-2-Clause": BSD, "BSD-3-Clause": BSD + CLAUSE, "GPL-3.0": GPL.format("3, 29 June 2007"),
             "GPL-2.0": GPL.format("2, June 1991"), "MIT": MIT, "Apache-2.0": APACHE}
    rows = [(i, f"{name}/LICENSE", text) for i, (name, text) in enumerate(texts.items())]
    got = {r.id: r.licence for r in licences.licences(spark.createDataFrame(rows, "id long, path string, text string")).collect()}
    assert list(got[i] for i in range(len(rows))) == list(texts)
    top = spark.createDataFrame([(1, "LICENSE", MIT), (2, "main.py", "x = 1"), (3, "a/b/c.py", None), (1, "a/d.py", "y = 2"), (1, "a/d.py", "y = 2")],
                                "id long, path string, text string")
    found = sorted((r.id, r.licence, r.found_in) for r in licences.licences(top).collect())
    assert found == [(1, "MIT", ""), (1, "MIT", ""), (1, "MIT", "file"), (2, "MIT", ""), (3, "MIT", "")]
    assert licences.licences(top.limit(0)).count() == 0
