"""Word shingles of texts and SetSketch registers over them.

A shingle is five consecutive words, each word a run of characters other than
space and control white space, with A-Z in lower case. A text of fewer words has
one shingle, the whole sequence; a text without words has none.
"""

from __future__ import annotations

import numpy as np

WORDS = 5
REGISTERS = 144
BASE = 1.001  # ratio of neighbouring register values
LEVELS = 65_534
RATE = 20.0  # larger than any likely ratio, so that small sets stay in range

_seeds = np.random.default_rng(20_240_517)
_byte_code = _seeds.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_multipliers = _seeds.integers(1, 2**31, REGISTERS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_offsets = _seeds.integers(0, 2**32, REGISTERS, dtype=np.uint32)
_radix = 0x9E3779B97F4A7C15
_radix_inverse = pow(_radix, -1, 2**64)
_normal = bytes(c + 32 if 65 <= c <= 90 else 32 if 9 <= c <= 13 else c for c in range(256))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_up, _down = _powers(_radix, 1 << 16), _powers(_radix_inverse, 1 << 16)


def _mix(x: np.ndarray) -> np.ndarray:
    for shift, factor in ((32, 0xD6E8FEB86659FD93), (29, 0xD6E8FEB86659FD93)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(32))


def shingles(text: str | None) -> np.ndarray:
    """The distinct shingles of a text as sorted 64-bit hashes."""
    global _up, _down
    words = b" ".join((text or "").encode("utf-8", "surrogatepass").translate(_normal).split(b" ")).split()
    if not words:
        return np.zeros(0, dtype=np.uint64)
    line = np.frombuffer(b" ".join(words), dtype=np.uint8)
    if len(line) > len(_up):
        _up, _down = _powers(_radix, 2 * len(line)), _powers(_radix_inverse, 2 * len(line))
    # A polynomial hash of any stretch of the line is a difference of two running sums.
    total = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(_byte_code[line] * _up[: len(line)])])
    gaps = np.flatnonzero(line == 32)
    starts, ends = np.append(0, gaps + 1), np.append(gaps, len(line))
    n = min(WORDS, len(words))
    starts, ends = starts[: len(words) - n + 1], ends[n - 1 :]
    return np.unique(_mix((total[ends] - total[starts]) * _down[starts]))


def registers(hashes: np.ndarray) -> np.ndarray:
    """SetSketch registers of a set. Each keeps the smallest of the set's
    exponential variates of its own, on an exponential scale, cut off at both
    ends; the registers of a union are the larger of each two."""
    if not len(hashes):
        return np.zeros(REGISTERS, dtype=np.uint16)
    low = (hashes >> np.uint64(32)).astype(np.uint32)
    best = np.full(REGISTERS, 2**32 - 1, dtype=np.uint32)
    for i in range(0, len(low), 512):
        best = np.minimum(best, ((low[i : i + 512, None] ^ _offsets) * _multipliers).min(axis=0))
    smallest = -np.log1p(-(best + 0.5) / 2**32) / RATE
    return np.clip(np.floor(1 - np.log(smallest) / np.log(BASE)), 0, LEVELS).astype(np.uint16)


def _log_likelihood(j, a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """Of Jaccard similarity ``j``, given how many registers are larger on
    either side or equal, and the sets' sizes."""
    more, less = (a > b).sum(axis=-1), (a < b).sum(axis=-1)
    u = n_a / (n_a + n_b)
    scale = (BASE - 1) / BASE
    p, q = (-np.log1p(-np.clip(x, 1e-12, 1) * scale) / np.log(BASE) for x in (u - (1 - u) * j, 1 - u - u * j))
    return more * np.log(p) + less * np.log(q) + (a.shape[-1] - more - less) * np.log(np.clip(1 - p - q, 1e-12, 1))


def at_least(threshold: float, a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """Whether the most likely similarity of sketched sets is ``threshold`` or
    more. The likelihood has one peak, so it is enough that it still rises."""
    sizes = (a, b, n_a, n_b)
    return _log_likelihood(threshold + 1e-4, *sizes) >= _log_likelihood(threshold, *sizes)
