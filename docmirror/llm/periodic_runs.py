"""Find stretches of words that repeat with a fixed period, and keep one period of each.

A suffix automaton of a text links every prefix to its shorter suffixes. Each
appended word walks the links from its prefix to the root and recolours them
with its position; the colours met on the way say where each suffix stood
last. A suffix last seen ``d`` words ago and at least ``d`` words long closes
a square, and its full length gives the start of the run around it.

As in a link-cut tree, the walk passes whole path segments of one colour at
once. The links don't change after the automaton is built, so the paths are
the tree's heavy ones, each with a stack of its segments.

Most text doesn't repeat itself nearby. Only stretches whose short word grams
do, which every run lies in, go through the automaton.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from docmirror.llm.arrays import NON_BLANK, Words, covered, gram_hashes, mix, ragged_ranges, text_slices, words_of
from docmirror.llm.documents import keyed, restored, schema_with, with_columns
from docmirror.llm.repeated_windows import join_words

Run = tuple[int, int, int]


def suffix_links(tokens: list[int]) -> tuple[list[int], list[int], list[int]]:
    """The suffix automaton's link and longest length of each state, and the state of each prefix."""
    links, lengths, steps = [-1], [0], [{}]
    prefixes: list[int] = []
    last = 0
    for token in tokens:
        state, at = len(links), last
        links.append(0)
        lengths.append(lengths[last] + 1)
        steps.append({})
        while at >= 0 and token not in steps[at]:
            steps[at][token] = state
            at = links[at]
        if at >= 0:
            seen = steps[at][token]
            if lengths[seen] > lengths[at] + 1:
                copy = len(links)
                links.append(links[seen])
                lengths.append(lengths[at] + 1)
                steps.append(dict(steps[seen]))
                links[seen] = copy
                while at >= 0 and steps[at].get(token) == seen:
                    steps[at][token] = copy
                    at = links[at]
                seen = copy
            links[state] = seen
        prefixes.append(state)
        last = state
    return links, lengths, prefixes


def heavy_tops(links: list[int], lengths: list[int]) -> list[int]:
    """The topmost state of each state's heavy path; a walk to the root meets few of them."""
    order = np.argsort(lengths, kind="stable").tolist()
    sizes = [1] * len(links)
    heavy = [-1] * len(links)
    for state in reversed(order[1:]):
        above = links[state]
        sizes[above] += sizes[state]
        if heavy[above] < 0 or sizes[state] > sizes[heavy[above]]:
            heavy[above] = state
    tops = list(range(len(links)))
    for state in order[1:]:
        if heavy[links[state]] == state:
            tops[state] = tops[links[state]]
    return tops


def runs_of(tokens: list[int], exponent: int, least: int) -> list[Run]:
    """``start, length, period`` of every maximal run of ``least`` tokens and ``exponent`` periods or more."""
    links, lengths, prefixes = suffix_links(tokens)
    tops = heavy_tops(links, lengths)
    segments: dict[int, list[tuple[int, int]]] = {}
    ends: dict[tuple[int, int], int] = {}
    for now, state in enumerate(prefixes):
        newest = -1
        while state > 0:
            top, depth = tops[state], lengths[state]
            path = segments.setdefault(top, [])
            latest = newest
            while path:
                longest, seen = path[-1]
                if seen > newest:
                    # deeper segments have older colours, and a colour counts where it is met deepest
                    latest = max(latest, seen)
                    period, length = now - seen, min(longest, depth)
                    if period + length >= least and length >= (exponent - 1) * period:
                        ends[now - period - length + 1, period] = now
                if longest > depth:
                    break
                path.pop()
                if longest == depth:
                    break
            path.append((depth, now))
            newest, state = latest, links[top]
    return sorted((start, end - start + 1, period) for (start, period), end in ends.items())


def repeating_stretches(words: Words, exponent: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Word ranges outside of which no run can lie.

    A run's words at one period's distance are equal over a gram's length and
    more, so every word of it is covered by grams that return nearby.
    """
    gram = min(max(least, exponent * period) - period for period in range(1, least + 1))
    counts = np.maximum(np.diff(words.offsets) - gram + 1, 0)
    starts = ragged_ranges(words.offsets[:-1], counts)
    if not len(starts):
        return starts, starts
    rows = np.repeat(np.arange(len(counts)), counts)
    # equal grams of a row become neighbours, in order of their place; a chance match only adds a stretch
    place = np.uint64((1 << int(len(starts)).bit_length()) - 1)
    hashes = mix(gram_hashes(words.hashes, gram)[starts] + rows.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    keys = np.sort((hashes & ~place) | np.arange(len(starts), dtype=np.uint64))
    at = (keys & place).astype(np.int64)
    same = (keys[1:] & ~place) == (keys[:-1] & ~place)
    gaps = np.where(same, starts[at[1:]] - starts[at[:-1]], len(words.starts))
    nearest = np.empty(len(starts), dtype=np.int64)
    nearest[at] = np.minimum(np.append(gaps, len(words.starts)), np.append(len(words.starts), gaps))
    close = starts[nearest < len(words.starts)]
    nearest = nearest[nearest < len(words.starts)]
    bounds = words.offsets[1:-1]
    while True:
        inside = covered(len(words.starts), close, close + gram)
        edge = np.append(True, inside[1:] != inside[:-1])
        edge[bounds[bounds < len(edge)]] = True
        heads = np.flatnonzero(edge)
        tails = np.append(heads[1:], len(inside))
        sizes = (tails - heads)[np.searchsorted(heads, close, side="right") - 1]
        # a stretch holds its run's periods several times, so grams that return later are of no use to it
        useful = (nearest * exponent <= sizes) & (sizes >= least)
        if useful.all():
            return heads[inside[heads]], tails[inside[heads]]
        close, nearest = close[useful], nearest[useful]


def _runs_of_slice(words: Words, exponent: int, least: int) -> np.ndarray:
    """``row, start, length, period`` of all runs, starts counted within rows."""
    found = []
    for first, last in zip(*repeating_stretches(words, exponent, least), strict=True):
        row = int(np.searchsorted(words.offsets, first, side="right")) - 1
        tokens = np.unique(words.hashes[first:last], return_inverse=True)[1].tolist()
        shift = int(first - words.offsets[row])
        found += [(row, start + shift, length, period) for start, length, period in runs_of(tokens, exponent, least)]
    return np.array(found, dtype=np.int64).reshape(-1, 4)


def collapse_periodic_runs(
    docs: DataFrame, exponent: int = 4, least: int = 6, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Texts with every periodic run of words cut down to its first period.

    A run is a stretch of at least ``least`` words and ``exponent`` (2 or more) times its smallest period, in which
    words one period apart are equal and which can't be extended. Returns the rows and columns of ``docs`` and,
    replacing columns of the same name, ``n_words``, ``runs`` (``start``, ``length`` and ``period`` in words, by start,
    then period) and ``collapsed_text`` (the words left, joined by one space: none that any run holds after its first
    period). Words are runs of characters other than space and the control blanks.

    Null and empty texts have no words and no runs; repeated rows are treated alike, and an empty table gives an
    empty one. A text is handled whole in one task, with about half a kilobyte for each word of its periodic parts.
    """
    if exponent < 2:
        raise ValueError("a run repeats its period at least twice")
    source = keyed(docs, id_col, text_col)

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column("text")):
                words = words_of(part, NON_BLANK, lower=False)
                rows, starts, lengths, periods = _runs_of_slice(words, exponent, least).T
                places = words.offsets[rows] + starts
                gone = covered(len(words.starts), places + periods, places + lengths)
                text, offsets = join_words(part.data, words, np.flatnonzero(~gone))
                bounds = np.searchsorted(rows, np.arange(part.rows + 1)).astype(np.int32)
                fields = [pa.array(column) for column in (starts, lengths, periods)]
                yield with_columns(
                    batch.slice(part.first_row, part.rows),
                    n_words=pa.array(np.diff(words.offsets)),
                    runs=pa.ListArray.from_arrays(pa.array(bounds), pa.StructArray.from_arrays(fields, names=["start", "length", "period"])),
                    collapsed_text=pa.Array.from_buffers(pa.string(), part.rows, [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(text)]),
                )

    results = "n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed_text string"
    done = source.mapInArrow(collapse, schema_with(source, results))
    return restored(done, docs, ["n_words", "runs", "collapsed_text"], id_col, text_col)
