"""License notices in made-up texts."""

from __future__ import annotations

import time

import pytest

from docmirror.llm.license_notices import Recogniser, find_license_notices, notices_in, usual_wordings

KNOWN = Recogniser(usual_wordings(), 0.34)
HEADER = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version {} of the License, or
# (at your option) any later version.
"""


def licenses(text):
    return [notice.license for _, _, notice in notices_in(text, KNOWN)]


def test_wrapped_notices_are_found_where_they_stand():
    wrapped = "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files"
    text = f"Some title\n{wrapped}\n\nAnother title\nReleased under the MIT License.\nmore"
    found = [(at, sentence, notice.license, notice.missing) for at, sentence, notice in notices_in(text, KNOWN)]
    short = "Released under the MIT License."
    assert found == [(text.index(wrapped), wrapped, "MIT", []), (text.index(short), short, "MIT", [])]


@pytest.mark.parametrize(("text", "license"), [
    ("Licensed under the MIT License.", "MIT"),
    ("SPDX-License-Identifier: MIT", "MIT"),
    ("// SPDX-License-Identifier: GPL-2.0-or-later", "GPL-2.0"),
    ("Licensed under the GNU General Public License, version 3.", "GPL-3.0"),
    ("This work is licensed under the GNU General Public License, version 1.", "GPL-1.0"),
    ("Licensed under the GNU Lesser General Public License v2.1", "LGPL-2.1"),
    (HEADER.format(2), "GPL-2.0"),
    (HEADER.format(3), "GPL-3.0"),
    (HEADER.format(3).replace("General", "Affero General"), "AGPL-3.0"),
    ("The code is available under the Apache License, Version 2.0, see below.", "Apache-2.0"),
    ("Licensed under CC BY-NC 4.0.", "CC-BY-NC-4.0"),
    ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", "CC-BY-SA-4.0"),
])
def test_usual_notices(text, license):
    assert licenses(text) == [license]
    assert licenses("word " * 500 + text.lstrip("#/ ") + " word" * 500) == [license]


@pytest.mark.parametrize("text", [
    "", "license", "She got her driving license under the guidance of people at MIT.",
    "Licensed under the GNU General Public License, version 9.", "You need permission to enter.",
])
def test_other_texts_have_no_notice(text):
    assert licenses(text) == []


def test_several_notices_in_one_sentence():
    assert licenses("Licensed under the MIT License or licensed under the Apache License, Version 2.0") == ["MIT", "Apache-2.0"]


@pytest.mark.parametrize("filler", ["--\n", " ", "a\n", "license ", "a. "])
def test_time_grows_with_the_text(filler):
    started = time.perf_counter()
    assert licenses("license " + filler * 100_000 + "\n\nReleased under the MIT License.") == ["MIT"]
    assert time.perf_counter() - started < 20


def test_rows_of_documents(spark):
    docs = spark.createDataFrame([(1, "Released under the MIT License."), (1, "Released under the MIT License."), (2, None), (3, ""), (4, "license")], "doc_id long, text string")
    rows = find_license_notices(docs).collect()
    assert [(r.doc_id, r.position, r.license, r.exact) for r in rows] == [(1, 0, "MIT", True)] * 2
