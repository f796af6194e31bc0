"""Suffix arrays of byte strings, in numpy.

A byte of zero may separate texts, but not follow another one: what lies past the
end counts as zeros.
"""

from __future__ import annotations

import numpy as np

LANE = 512  # positions that one lane of the prefix scan walks through


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Positions of ``text`` (bytes) in order of what follows them.

    Larsson and Sadakane: sort by the first eight bytes, then split the groups
    that are left by the rank of what follows, doubling the sorted length. Groups
    of one are never touched again."""
    n = len(text)
    padded, key = np.concatenate([text, np.zeros(8, np.uint8)]), np.zeros(n, np.uint64)
    for j in range(8):
        key = key << np.uint64(8) | padded[j : n + j]
    order = np.argsort(key)
    key = key[order]
    first = np.ones(n + 1, dtype=bool)  # whether a group starts at this place of the order
    first[1:n] = key[1:] != key[:-1]
    del key
    rank = np.full(n + 1, -1, dtype=np.int64)
    rank[order] = np.maximum.accumulate(np.where(first[:n], np.arange(n), 0))
    known = 8
    while len(open_ := np.flatnonzero(~(first[:n] & first[1:]))):
        at = order[open_]
        pair = rank[at] * (n + 1) + rank[np.minimum(at + known, n)] + 1
        by = np.argsort(pair)
        at, pair = at[by], pair[by]
        order[open_] = at
        first[open_[1:]] = pair[1:] != pair[:-1]
        rank[at] = np.maximum.accumulate(np.where(first[open_], open_, 0))
        known *= 2
    return order


def common_prefixes(text: np.ndarray, order: np.ndarray, limit: int) -> np.ndarray:
    """For each place of the order, how much a suffix shares with the one before,
    up to ``limit``.

    Kasai: from one position to the next, at most one byte of the common prefix
    is lost. The text is cut into lanes that are walked side by side."""
    n = len(order)
    before = np.full(n, n, dtype=np.int64)  # the suffix that comes before each position's
    before[order[1:]] = order[:-1]
    # Past its end the text differs from itself wherever it is read.
    a, b = np.concatenate([text, np.full(limit + 1, 256)]).astype(np.int16), np.concatenate([text, np.full(limit + 1, 257)]).astype(np.int16)
    shared = np.zeros(n, dtype=np.int64)
    at = np.arange(0, n, LANE)
    end, have = np.minimum(at + LANE, n), np.zeros(len(at), dtype=np.int64)
    while len(at):
        more = (have < limit) & (a[at + have] == b[before[at] + have])
        stop = ~more
        shared[at[stop]] = have[stop]
        have = np.where(more, have + 1, np.maximum(have - 1, 0))
        at = at + stop
        on = at < end
        if not on.all():
            at, end, have = at[on], end[on], have[on]
    return shared[order]


def repeated(text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions in suffix order, whether the ``length`` bytes there also start
    elsewhere, and whether the place is the first with its bytes."""
    order = suffix_array(text)
    same = common_prefixes(text, order, length) >= length
    return order, same | np.append(same[1:], False), ~same
