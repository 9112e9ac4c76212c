"""Hashes of word runs, for whole batches of texts at once."""

from __future__ import annotations

import numpy as np

STRETCH = 1 << 19  # bytes hashed at a time
MULTIPLIER = 0x9E3779B97F4A7C15
MASK = (1 << 64) - 1


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all their bits."""
    for factor in (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53):
        x = (x ^ x >> np.uint64(33)) * np.uint64(factor)
    return x ^ x >> np.uint64(33)


def _powers(base: int, n: int) -> np.ndarray:
    return np.multiply.accumulate(np.r_[np.uint64(1), np.full(n, base, dtype=np.uint64)])


POWERS, INVERSES = _powers(MULTIPLIER, STRETCH), _powers(pow(MULTIPLIER, -1, 1 << 64), STRETCH)


def _word_bytes() -> np.ndarray:
    """Bytes of words, A-Z in lower case; 0 for everything in ASCII but digits and letters."""
    kept = np.arange(256, dtype=np.uint64)
    kept[65:91] += np.uint64(32)
    for low, high in ((0, 48), (58, 65), (91, 97), (123, 128)):
        kept[low:high] = 0
    return kept


WORD_BYTES = _word_bytes()


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word of all texts, and the number of its text.  Words of over half a megabyte are cut."""
    parts = [text.encode() for text in texts]
    starts = np.cumsum([0, *[len(part) + 1 for part in parts]])
    data = np.frombuffer(b"\n".join([*parts, b""]), dtype=np.uint8)
    hashes, places, begin = [], [], 0
    while begin < len(data):
        end = min(begin + STRETCH, len(data))
        values = WORD_BYTES[data[begin:end]]
        if end < len(data) and (gaps := np.flatnonzero(values[-4096:] == 0)).size:
            end -= len(values[-4096:]) - int(gaps[-1]) - 1  # stop after a word's end
            values = values[: end - begin]
        inside = np.r_[False, values > 0, False]
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        first, last = edges[::2], edges[1::2]
        sums = np.r_[np.uint64(0), np.cumsum(values * POWERS[: len(values)])]
        hashes.append(mix((sums[last] - sums[first]) * INVERSES[first]))
        places.append(first + begin)
        begin = end
    if not hashes:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    return np.concatenate(hashes), np.searchsorted(starts, np.concatenate(places), side="right") - 1


def shingles(texts: list[str], size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each run of ``size`` words, and the number of its text.

    A text of fewer words has one run of all its words; one without words has none.
    """
    words, text = word_hashes(texts)
    n = len(words)
    ahead = np.r_[words, np.zeros(size, dtype=np.uint64)]
    owner = np.r_[text, np.full(size, -1)]
    total = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        total += np.where(owner[k : k + n] == text, ahead[k : k + n], np.uint64(0)) * np.uint64(MULTIPLIER * (2 * k + 1) & MASK)
    full = owner[size - 1 : size - 1 + n] == text
    first = np.r_[True, text[1:] != text[:-1]][:n]
    keep = full | first
    return mix(total[keep]), text[keep]
