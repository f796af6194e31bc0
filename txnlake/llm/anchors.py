"""Where to look for passages that texts share.

Every window of ``LENGTH`` bytes is dealt to its anchor: the ``GRAM`` bytes in
it whose hash is smallest, the first of them in a tie. Equal windows have equal
anchors at the same place, so only texts around equal anchors can share a window.
Windows in a row with one anchor form a stretch.
"""

from __future__ import annotations

import hashlib

import numpy as np

LENGTH = 400
GRAM = 32
STEP = 1 << 18  # windows looked at together

_BASE = 0x9E3779B97F4A7C15
_HIGH = ~np.uint64(2 * STEP - 1)  # the low bits of a hash make room for its place


def _powers(base: int, n: int) -> np.ndarray:
    """1, base, base**2, ... modulo 2**64."""
    out = np.ones(n, np.uint64)
    done = 1
    while done < n:
        more = min(done, n - done)
        out[done : done + more] = out[:more] * np.uint64(pow(base, done, 1 << 64))
        done += more
    return out


_UP = _powers(_BASE, STEP + LENGTH)
_DOWN = _powers(pow(_BASE, -1, 1 << 64), STEP + LENGTH)


def _anchors(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of the anchor of every window of ``text``, and the hash of the bytes
    at every place."""
    n = len(text)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(text * _UP[:n], out=sums[1:])
    grams = (sums[GRAM:] - sums[:-GRAM]) * _DOWN[: n - GRAM + 1]
    grams ^= grams >> np.uint64(29)
    grams *= np.uint64(0xBF58476D1CE4E5B9)
    least, seen, span = (grams & _HIGH) | np.arange(len(grams), dtype=np.uint64), 1, LENGTH - GRAM + 1
    while seen < span:
        step = min(seen, span - seen)
        least = np.minimum(least[:-step], least[step:])
        seen += step
    return (least & ~_HIGH).astype(np.int64), grams


def stretches(texts: list[bytes]) -> tuple[np.ndarray, list[bytes], np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hash, digest of the bytes, number of the text, start in it and length
    in bytes of every stretch."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    ends = np.cumsum([len(t) for t in texts])
    keys, froms, tos = [], [], []
    for at in range(0, max(len(data) - LENGTH + 1, 0), STEP):
        anchor, grams = _anchors(data[at : at + STEP + LENGTH - 1])
        # A stretch ends with its anchor, its text, or the last window inside its text.
        near = ends[np.searchsorted(ends, at) : np.searchsorted(ends, at + len(anchor) + LENGTH)] - at
        cuts = np.concatenate([[0], np.flatnonzero(anchor[1:] != anchor[:-1]) + 1, near, near - LENGTH + 1, [len(anchor)]])
        cuts = np.unique(cuts[(cuts >= 0) & (cuts <= len(anchor))])
        keys.append(grams[anchor[cuts[:-1]]])
        froms.append(cuts[:-1] + at)
        tos.append(cuts[1:] + at)
    if not keys:
        none = np.zeros(0, np.int64)
        return none, [], none, none, none
    key, start, end = (np.concatenate(x) for x in (keys, froms, tos))
    text = np.searchsorted(ends, start, side="right")
    inside = start + LENGTH <= ends[text]
    key, start, size, text = key[inside].view(np.int64), start[inside], (end - start)[inside] + LENGTH - 1, text[inside]
    view = memoryview(data)
    digests = [hashlib.blake2b(view[a : a + s], digest_size=16).digest() for a, s in zip(start.tolist(), size.tolist(), strict=True)]
    return key, digests, text, start - np.concatenate([[0], ends[:-1]])[text], size
