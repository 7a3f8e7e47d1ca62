"""Suffix arrays in numpy."""

from __future__ import annotations

import numpy as np


def suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Start positions of all suffixes, ordered by their first ``depth`` symbols or more.

    Larsson-Sadakane refinement: suffixes are grouped by a packed prefix, then
    each pass doubles the prefix by looking up the group in which the rest of the
    suffix lies, and sorts only groups that still hold several suffixes.
    Suffixes that agree that far stay in order of position. Symbols are small
    non-negative integers; 0 sorts like the end of the text.
    """
    n = len(symbols)
    if not n:
        return np.zeros(0, np.int64)
    bits = max(1, int(symbols.max()).bit_length())
    packed = max(1, min(62 // bits, depth, n))
    key = np.zeros(n, np.int64)
    for i in range(packed):
        key <<= bits
        key[:n - i] |= symbols[i:]
    order = np.argsort(key, kind="stable")
    ranked = key[order]
    first = np.ones(n + 1, bool)  # whether a group starts here
    np.not_equal(ranked[1:], ranked[:-1], out=first[1:n])
    del key, ranked
    rank = np.zeros(n + 1, np.int64)  # 1 + first place of the suffix's group; 0 past the end
    rank[order] = np.maximum.accumulate(np.where(first[:n], np.arange(1, n + 1), 0))
    done = packed
    while done < depth:
        places = np.flatnonzero(~(first[:n] & first[1:]))
        if not len(places):
            break
        starts = order[places]
        key = rank[starts] * (n + 1) + rank[np.minimum(starts + done, n)]
        again = np.argsort(key, kind="stable")
        starts, key = starts[again], key[again]
        order[places] = starts
        new = np.ones(len(places), bool)
        np.not_equal(key[1:], key[:-1], out=new[1:])
        first[places] = new
        rank[starts] = np.maximum.accumulate(np.where(new, places + 1, 0))
        done *= 2
    return order
