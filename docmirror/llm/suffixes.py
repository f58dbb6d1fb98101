"""Multikey sorting of suffixes: one token at a time, only ties go deeper."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np


def multikey_sort(
    token_at: Callable[[np.ndarray, int], np.ndarray], suffixes: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Order suffixes by their first ``depth`` tokens.

    ``token_at(suffixes, level)`` reads the token at a distance from each
    suffix's start. Returns the order (stable: equal suffixes keep theirs) and,
    for each suffix in that order, whether it differs from the one before it.
    """
    tokens = token_at(suffixes, 0)
    order = np.argsort(tokens, kind="stable")
    tokens = tokens[order]
    new = np.append(True, tokens[1:] != tokens[:-1])[: len(order)]
    for level in range(1, depth):
        tied = np.flatnonzero(~(new & np.append(new[1:], True)))
        if not len(tied):
            break
        tokens = token_at(suffixes[order[tied]], level)
        group = np.cumsum(new[tied]) - 1
        differs = np.append(False, (tokens[1:] != tokens[:-1]) & (group[1:] == group[:-1]))
        mixed = np.zeros(group[-1] + 1, dtype=bool)
        mixed[group[differs]] = True
        chosen = mixed[group]
        if not chosen.any():
            continue
        tied, tokens, group = tied[chosen], tokens[chosen], group[chosen]
        inner = np.lexsort((tokens, group))
        order[tied] = order[tied][inner]
        tokens = tokens[inner]
        new[tied] |= np.append(True, (tokens[1:] != tokens[:-1]) | (group[1:] != group[:-1]))
    return order, new
