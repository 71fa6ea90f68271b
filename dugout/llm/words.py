"""Hashed words, word shingles and character n-grams of single texts, computed with numpy.

A word is a run of digits, ASCII letters and non-ASCII characters; A-Z count as a-z.  All hashes are stable
across processes and machines.
"""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_SLICE = 1 << 18  # bytes hashed at a time, so a very long text needs little more memory than a short one

_LETTER = np.zeros(256, np.uint8)
_LETTER[128:] = np.arange(128, 256)
for _c in b"0123456789abcdefghijklmnopqrstuvwxyz":
    _LETTER[_c] = _c
for _c in b"ABCDEFGHIJKLMNOPQRSTUVWXYZ":
    _LETTER[_c] = _c + 32


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


_UP, _DOWN = _powers(_BASE, _SLICE), _powers(_INVERSE, _SLICE)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(31))) * _MIX
    return h ^ (h >> np.uint64(29))


def _spans(letters: np.ndarray, raw: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """Where words start and end.  With the ``raw`` bytes, each character from U+3000 on is a word of its own."""
    inside = np.zeros(len(letters) + 2, np.int8)
    inside[1:-1] = letters != 0
    edges = np.diff(inside)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    if raw is not None and len(starts):
        wide = np.flatnonzero(raw >= 0xE3)
        after = wide + 3 + (raw[wide] >= 0xF0)
        more = np.union1d(wide, after[after < len(letters)])
        starts = np.union1d(starts, more[letters[more] != 0])
        ends = np.union1d(ends, starts[1:][letters[starts[1:] - 1] != 0])
    return starts, ends


def _hash_slice(letters: np.ndarray, raw: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    global _UP, _DOWN
    n = len(letters)
    if n > len(_UP):  # a single word longer than a slice
        up, down = _powers(_BASE, n), _powers(_INVERSE, n)
    else:
        up, down = _UP, _DOWN
    starts, ends = _spans(letters, raw)
    if not len(starts):
        return starts, np.empty(0, np.uint64)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(letters * up[:n], out=sums[1:])
    return starts, mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def _all_words(raw: np.ndarray, wide: bool) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of each word, found in slices that end between words."""
    letters, found, lo = _LETTER[raw], [], 0
    while lo < len(letters):
        hi = min(lo + _SLICE, len(letters))
        if hi < len(letters):
            gaps = np.flatnonzero(letters[lo:hi] == 0)
            if len(gaps):
                hi = lo + int(gaps[-1]) + 1
            else:
                later = np.flatnonzero(letters[hi:] == 0)
                hi = hi + int(later[0]) if len(later) else len(letters)
        starts, hashes = _hash_slice(letters[lo:hi], raw[lo:hi] if wide else None)
        found.append((starts + lo, hashes))
        lo = hi
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    return tuple(np.concatenate([f[i] for f in found]) for i in range(2))


def word_hashes(text: str | None) -> np.ndarray:
    """64-bit hashes of a text's words in order; none for a null text."""
    return _all_words(np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8), False)[1]


def batch_word_hashes(texts: list[str | None], wide: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts, one text after another, and where each text's words start, with the total at the end.

    With ``wide``, each character from U+3000 on is a word of its own, so scripts without spaces have words too.
    """
    raw = [(t or "").encode("utf-8", "replace") for t in texts]
    starts, hashes = _all_words(np.frombuffer(b"\n".join(raw), np.uint8), wide)
    return hashes, np.searchsorted(starts, np.concatenate([[0], np.cumsum([len(r) + 1 for r in raw], dtype=np.int64)]))


def shingle_hashes(words: np.ndarray, size: int = 5) -> np.ndarray:
    """Hashes of all runs of ``size`` words; a shorter text with words has one shingle of all of them."""
    if not len(words):
        return words
    size = min(size, len(words))
    n = len(words) - size + 1
    total = words[:n].copy()
    for k in range(1, size):
        total *= np.uint64(_BASE)
        total += words[k:k + n]
    return mix(total)


_FACTORS = [np.uint32(x) for x in (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F, 0x165667B1)]


def feature_profile(text: str | None, sizes: tuple[int, ...], bits: int, words: bool = False) -> np.ndarray:
    """Share of each of 2**bits hashed features among a text's byte n-grams of the given sizes, and words if asked.

    Letters count as they stand, so case and punctuation are features too.  A text without any feature has
    an all-zero profile.  n-grams have up to 5 bytes.
    """
    out = np.zeros(1 << bits, np.float32)
    if not text:
        return out
    raw = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    shift, total = np.uint32(32 - bits), 0
    for lo in range(0, len(raw), _SLICE):
        data = raw[lo:lo + _SLICE + max(sizes) - 1].astype(np.uint32)
        rolling = data * _FACTORS[0]
        for n in range(1, max(sizes) + 1):
            if n > 1:
                if len(data) < n:
                    break
                rolling = rolling[:-1] * np.uint32(5) + data[n - 1:] * _FACTORS[n - 1]
            if n in sizes:
                grams = rolling[:_SLICE]
                h = (grams ^ (grams >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
                out += np.bincount(h >> shift, minlength=1 << bits)
                total += len(grams)
    if words:
        h = word_hashes(text)
        out += np.bincount((h >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits)
        total += len(h)
    return out / np.float32(max(total, 1))
