"""Recognise license notices by conditional compression.

A stretch of words that may be a notice is compressed alone and with each
known wording as a raw dictionary, which ranks the wordings by what they save.
Comparing words then confirms a wording and says exactly what differs: the
words that tell a license and its version apart must all be there.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docmirror.llm.documents import read


class Wording(NamedTuple):
    """A license identifier, a text that grants it, and the words of that text which no notice may lack."""

    license: str
    text: str
    telling: str


#: Identifier, full name and telling words of licenses that texts grant by name.
NAMED = (
    ("MIT", "MIT License", "MIT"),
    ("Apache-2.0", "Apache License, Version 2.0", "Apache 2.0"),
    ("MPL-2.0", "Mozilla Public License, v. 2.0", "Mozilla 2.0"),
    ("EPL-2.0", "Eclipse Public License, version 2.0", "Eclipse 2.0"),
    ("BSL-1.0", "Boost Software License, Version 1.0", "Boost 1.0"),
    ("BSD-2-Clause", "BSD 2-Clause License", "BSD 2-Clause"),
    ("BSD-3-Clause", "BSD 3-Clause License", "BSD 3-Clause"),
    ("BSD", "BSD License", "BSD"),
    ("ISC", "ISC License", "ISC"),
)
#: Identifier, name and version of the GNU licenses.
GNU = (
    ("GPL-1.0", "General", "1"),
    ("GPL-2.0", "General", "2"),
    ("GPL-3.0", "General", "3"),
    ("LGPL-2.0", "Library General", "2"),
    ("LGPL-2.1", "Lesser General", "2.1"),
    ("LGPL-3.0", "Lesser General", "3"),
    ("AGPL-3.0", "Affero General", "3"),
)
#: Short and full names of the Creative Commons conditions.
CREATIVE_COMMONS = (
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
)
#: Opening words of licenses that are usually given in full.
IN_FULL = (
    Wording("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files", "permission granted charge software"),
    Wording("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met", "redistribution source binary conditions"),
    Wording("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted", "permission copy distribute fee granted"),
    Wording("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "Mozilla 2.0"),
    Wording("CC0-1.0", "This work is dedicated to the public domain under CC0 1.0.", "CC0 1.0"),
    Wording("Unlicense", "This is free and unencumbered software released into the public domain.", "unencumbered public domain"),
)
GRANTS = ("Licensed under the {}", "Licensed under {}", "Released under the {}", "This work is licensed under the {}")
GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License"
    " as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
)


def usual_wordings() -> tuple[Wording, ...]:
    """The wordings by which texts usually grant a license: by name, by identifier, by header or in full."""
    named = list(NAMED)
    named += [(key, f"GNU {name} Public License, version {version}", f"{name} Public {version}") for key, name, version in GNU]
    for short, full in CREATIVE_COMMONS:
        for version in ("3.0", "4.0"):
            key = f"CC-{short}-{version}"
            named.append((key, f"Creative Commons {full} {version} International License", f"Commons {full} {version}"))
            named.append((key, f"CC {short} {version}", f"CC {short} {version}"))
    found = [*IN_FULL, *(Wording(key, grant.format(name), telling) for key, name, telling in named for grant in GRANTS)]
    for key, name, version in GNU:
        found.append(Wording(key, f"Licensed under version {version} of the GNU {name} Public License", f"{name} Public {version}"))
        found.append(Wording(key, GNU_HEADER.format(name, version), f"{name} Public {version}"))
    gnu = {key for key, _, _ in GNU}
    for key in dict.fromkeys(wording.license for wording in found):
        for name in (key, f"{key}-only", f"{key}-or-later") if key in gnu else (key,):
            found.append(Wording(key, f"SPDX-License-Identifier: {name}", f"SPDX-License-Identifier {name}"))
            found.append(Wording(key, f"Licensed under {name}", name))
    return tuple(found)


#: Words without which a text isn't looked at.
HINTS = r"(?i)licen[cs]e|permission|redistribution|public domain"
_HINT = re.compile(HINTS)
_WORD = re.compile(r"\w+(?:[.-]\w+)*")
_VERSION = re.compile(r"v?(\d+(?:\.\d+)*?)(?:\.0)*")


def _plain(text: str) -> list[str]:
    """Lower-case words; versions lose a leading v and trailing zeros, so v3, 3 and 3.0 are one."""
    return [version[1] if (version := _VERSION.fullmatch(word)) else word for word in _WORD.findall(text.lower().replace("licence", "license"))]


class Notice(NamedTuple):
    """The closest known notice, the share of bytes it saves, and the words that differ from it."""

    license: str
    saved: float
    missing: list[str]
    added: list[str]


class Recogniser:
    """Compares stretches of words with known wordings, remembering those seen lately."""

    def __init__(self, wordings: tuple[Wording, ...], most_different: float) -> None:
        self.plain = zstandard.ZstdCompressor(level=3)
        self.wordings = wordings
        self.words = [_plain(wording.text) for wording in wordings]
        self.telling = [frozenset(_plain(wording.telling)) for wording in wordings]
        self.longest = max(map(len, self.words), default=1)
        self.most_different = most_different
        self.primed = lru_cache(maxsize=None)(self._primed)
        self.closest = lru_cache(maxsize=1 << 15)(self._closest)

    def _primed(self, at: int) -> zstandard.ZstdCompressor:
        known = zstandard.ZstdCompressionDict(" ".join(self.words[at]).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        return zstandard.ZstdCompressor(level=3, dict_data=known)

    def _closest(self, block: str) -> tuple[int, int, Notice] | None:
        """First and last word (exclusive) of the notice in a block of plain words, and the wording it matches."""
        words = block.split(" ")
        there = set(words)
        # a wording can't be confirmed without its telling words, so the others needn't be compressed with
        likely = [at for at, telling in enumerate(self.telling) if telling <= there]
        if not likely:
            return None
        data = block.encode()
        alone = len(self.plain.compress(data))
        ranked = sorted(((1 - len(self.primed(at).compress(data)) / alone, -at) for at in likely), reverse=True)
        best, least = None, 0.0
        for saved, at in ranked:
            if found := self._differences(-at, words):
                first, last, missing, added = found
                # the share of differing words decides, then the longer wording; what is saved decides between equals
                unlike = (len(missing) + len(added)) / len(self.words[-at]) - len(self.words[-at]) / 1000
                if best is None or unlike < least:
                    best, least = (first, last, Notice(self.wordings[-at].license, saved, missing, added)), unlike
        return best

    def _differences(self, at: int, words: list[str]) -> tuple[int, int, list[str], list[str]] | None:
        wanted = self.words[at]
        same = [m for m in SequenceMatcher(None, wanted, words, autojunk=False).get_matching_blocks() if m.size]
        # a stray word far from the rest of the notice isn't part of it
        while len(same) > 1 and same[1].b - same[0].b - same[0].size > same[0].size:
            same.pop(0)
        while len(same) > 1 and same[-1].b - same[-2].b - same[-2].size > same[-1].size:
            same.pop()
        if not same:
            return None
        matched = {i for m in same for i in range(m.a, m.a + m.size)}
        covered = {i for m in same for i in range(m.b, m.b + m.size)}
        first, last = same[0].b, same[-1].b + same[-1].size
        missing = [word for i, word in enumerate(wanted) if i not in matched]
        added = [words[i] for i in range(first, last) if i not in covered]
        confirmed = self.telling[at] <= {wanted[i] for i in matched} and len(missing) + len(added) <= self.most_different * len(wanted)
        return (first, last, missing, added) if confirmed else None


def _sentences(text: str) -> Iterator[list[tuple[int, int]]]:
    """Places of the words of each sentence that has a hint; a sentence may be wrapped over lines, also of a comment.

    It ends at a blank line, or at its closing mark before a line break or a capital letter.
    """
    hints = [hint.start() for hint in _HINT.finditer(text)]
    passed, places = 0, []
    for word in _WORD.finditer(text):
        if places:
            gap = text[places[-1][1] : word.start()]
            closed = gap[:1] in (".", "!", "?") and ("\n" in gap or (gap[1:2].isspace() and word[0][0].isupper()))
            if closed or gap.count("\n") > 1:
                if passed < len(hints) and hints[passed] < places[-1][1]:
                    yield places
                places = []
                while passed < len(hints) and hints[passed] < word.start():
                    passed += 1
        places.append(word.span())
    if places and passed < len(hints):
        yield places


def notices_in(text: str, recogniser: Recogniser) -> Iterator[tuple[int, str, Notice]]:
    """Position, original wording and closest known notice of every notice.

    Sentences are read in stretches of twice the longest wording, so the work
    grows with the length of the text.
    """
    reach = recogniser.longest
    for places in _sentences(text):
        words = [(_plain(text[start:end]) or [""])[0] for start, end in places]
        open_parts, notices = [(0, len(words))], []
        while open_parts:
            at, stop = open_parts.pop()
            end = min(at + 2 * reach, stop)
            if at >= end:
                continue
            found = recogniser.closest(" ".join(words[at:end]))
            if found is None:
                if end < stop:
                    open_parts.append((at + reach, stop))
                continue
            first, last, notice = at + found[0], at + found[1], found[2]
            if end < stop and first >= at + reach:
                # it may go on past this stretch
                open_parts += [(first, stop), (at, first)]
                continue
            closing = places[last - 1][1]
            closing += text[closing : closing + 1] == "."
            notices.append((places[first][0], text[places[first][0] : closing], notice))
            open_parts += [(last, stop), (at, first)]
        yield from sorted(notices, key=lambda found: found[0])


def find_license_notices(
    docs: DataFrame, wordings: tuple[Wording, ...] | None = None, most_different: float = 0.34, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """A row for every license notice in a document.

    ``wordings`` are the known ones (the usual ones if not given). Returns the
    document's id, ``position`` (of the notice, in characters), ``sentence``
    (the notice as written), ``license``, ``saved`` (share that the known
    wording saves of the compressed size of the words around), ``missing`` and
    ``added`` words, and ``exact`` (no word differs). A notice has all telling
    words of its wording, and differs in at most ``most_different`` of its words.

    Null and empty texts have no notices; repeated rows repeat theirs.
    """
    likely = docs.select(F.col(f"`{id_col}`").alias(id_col), F.col(f"`{text_col}`").cast("string").alias("text")).where(F.col("text").rlike(HINTS))
    kind = likely.schema[id_col].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        recogniser = Recogniser(usual_wordings() if wordings is None else wordings, most_different)
        for batch in batches:
            rows, found = [], []
            for row, text in enumerate(batch.column("text").to_pylist()):
                for position, sentence, notice in notices_in(text, recogniser) if text else ():
                    rows.append(row)
                    found.append((position, sentence, *notice, not notice.missing and not notice.added))
            columns = list(zip(*found, strict=True)) or [()] * 7
            types = (pa.int64(), pa.string(), pa.string(), pa.float64(), pa.list_(pa.string()), pa.list_(pa.string()), pa.bool_())
            yield pa.record_batch(
                [batch.column(0).take(pa.array(rows, pa.int64())), *(pa.array(c, t) for c, t in zip(columns, types, strict=True))],
                names=[id_col, "position", "sentence", "license", "saved", "missing", "added", "exact"],
            )

    return likely.mapInArrow(
        scan, f"`{id_col}` {kind}, position long, sentence string, license string, saved double, missing array<string>, added array<string>, exact boolean"
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Every license notice in the documents, with what it adds to or lacks of the usual wording."""
    return find_license_notices(read(spark, folder, "documents").select("doc_id", "text"))
