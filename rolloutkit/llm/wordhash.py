"""Vectorised 64-bit hashes of the words of whole texts, and of word shingles.

A word's hash is a polynomial over its bytes, taken from running sums over the
text's buffer, so numpy handles a whole batch of documents at once.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
#: Bytes hashed together; the buffer is cut between words.
_STEP = 1 << 20

_UPPER = np.arange(256)
_UPPER[65:91] += 32

#: Bytes that belong to words: everything but ASCII white space.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False
#: Digits, ASCII letters and every byte of a non-ASCII character.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[65:91] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole word (a bijection on 64 bits)."""
    x = np.array(x, dtype=np.uint64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUES = mix(_UPPER.astype(np.uint64) + np.uint64(0x632BE59BD9B4E019)) | np.uint64(1)
_powers: list[np.ndarray] = []


def _power_tables(length: int) -> list[np.ndarray]:
    if not _powers or len(_powers[0]) < length:
        tables = []
        for base in (_BASE, _BASE_INVERSE):
            table = np.full(length, base, dtype=np.uint64)
            table[0] = 1
            tables.append(np.multiply.accumulate(table))
        _powers[:] = tables
    return _powers


def _hash_part(raw: np.ndarray, word_bytes: np.ndarray, begins: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    inside = np.zeros(len(raw) + 2, dtype=np.int8)
    inside[1:-1] = word_bytes[raw]
    edges = np.diff(inside)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    power, inverse = _power_tables(max(_STEP + 1, len(raw) + 1))
    sums = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[raw] * power[: len(raw)], out=sums[1:])
    stops = np.stack([ends, *(np.minimum(ends, starts + n) for n in begins)], axis=1)
    return mix((sums[stops] - sums[starts, None]) * inverse[starts, None]), starts


def hash_words(texts: Iterable[str | None], word_bytes: np.ndarray,
               begins: tuple[int, ...] = ()) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, text after text, and where each text's words begin (one entry more than texts).

    A to Z count as a to z. A null text has no words. With `begins`, each word
    has a row: its hash, then those of its first so many bytes.
    """
    parts = [(t or "").encode("utf-8", "replace") for t in texts]
    bounds = np.zeros(len(parts) + 1, dtype=np.int64)
    np.cumsum([len(p) + 1 for p in parts], out=bounds[1:])
    raw = np.frombuffer(b"\n".join(parts), dtype=np.uint8)
    hashes, places, at = [], [], 0
    while at < len(raw):
        step = _STEP
        end = min(at + step, len(raw))
        while end < len(raw):
            gaps = np.flatnonzero(~word_bytes[raw[at:end]])
            if len(gaps):
                end = at + int(gaps[-1]) + 1
                break
            step *= 2
            end = min(at + step, len(raw))
        found, starts = _hash_part(raw[at:end], word_bytes, begins)
        hashes.append(found)
        places.append(starts + at)
        at = end
    if not hashes:
        hashes, places = [np.zeros((0, 1 + len(begins)), dtype=np.uint64)], [np.zeros(0, dtype=np.int64)]
    found = np.concatenate(hashes)
    return found if begins else found[:, 0], np.searchsorted(np.concatenate(places), bounds)


def shingles(words: np.ndarray, bounds: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's k-word shingles in order, and their bounds per text.

    A text of fewer than k words, but not none, has one shingle: all its words.
    """
    counts = np.diff(bounds)
    many = np.where(counts >= k, counts - k + 1, np.minimum(counts, 1))
    out_bounds = np.zeros(len(bounds), dtype=np.int64)
    np.cumsum(many, out=out_bounds[1:])
    factors = mix(np.arange(k) + 0x5851F42D4C957F2D) | np.uint64(1)
    padded = np.concatenate([words, np.zeros(k, dtype=np.uint64)])
    rolling = np.zeros(len(words), dtype=np.uint64)
    for j, factor in enumerate(factors):
        rolling += padded[j: j + len(words)] * factor
    out = np.empty(int(out_bounds[-1]), dtype=np.uint64)
    # Positions of the first `many` words of each text.
    index = np.arange(len(out)) - np.repeat(out_bounds[:-1], many) + np.repeat(bounds[:-1], many)
    if len(out):
        out[:] = rolling[index]
    for i in np.flatnonzero((counts > 0) & (counts < k)):
        own = words[bounds[i]: bounds[i + 1]]
        total = np.uint64(len(own))
        for word, factor in zip(own, factors):
            total = np.uint64((int(total) + int(word) * int(factor)) % 2**64)
        out[out_bounds[i]] = total
    return mix(out), out_bounds
