"""Hashes of the words of many texts at once.

A word's hash is a polynomial in its bytes modulo 2**64, taken from prefix sums over a whole stretch
of text, so no word becomes a Python object. What belongs to a word is a table over byte values: in
UTF-8, every byte of a character beyond ASCII is 0x80 or more.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_MIX = np.uint64(0xD6E8FEB86659FD93)
STRETCH_BYTES = 1 << 19

#: ASCII capitals as small letters, every other byte as it is.
LOWER = np.array([c + 32 if 65 <= c <= 90 else c for c in range(256)], np.uint8)
#: Words of digits, letters and all characters beyond ASCII.
ALPHANUMERIC = np.array([48 <= c <= 57 or 97 <= c <= 122 or c >= 128 for c in range(256)])
#: Words of everything but ASCII white space.
NOT_SPACE = np.array([c != 32 and not 9 <= c <= 13 for c in range(256)])


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS = _powers(_BASE, STRETCH_BYTES + 1)
_INVERSE_POWERS = _powers(_BASE_INVERSE, STRETCH_BYTES + 1)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    values = (values ^ (values >> np.uint64(32))) * _MIX
    values = (values ^ (values >> np.uint64(29))) * _MIX
    return values ^ (values >> np.uint64(32))


def _stretches(data: np.ndarray, in_word: np.ndarray) -> Iterator[tuple[int, int]]:
    """Stretches of at most ``STRETCH_BYTES``; they end outside a word unless it is longer than that."""
    start = 0
    while start < len(data):
        end = min(start + STRETCH_BYTES, len(data))
        if end < len(data):
            gaps = np.flatnonzero(~in_word[start:end])
            end = start + int(gaps[-1]) + 1 if len(gaps) else end
        yield start, end
        start = end


def hash_words(texts: list[str | None], in_word_table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words of all texts, in order, and each text's number of words.

    ASCII capitals count as small letters; a null text has no words.
    """
    encoded = [(t or "").encode("utf-8", "replace") for t in texts]
    hashes, counts = [np.empty(0, np.uint64)], np.zeros(len(texts), np.int64)
    at = 0
    while at < len(encoded):
        upto, size = at, 0
        while upto < len(encoded) and (upto == at or size + len(encoded[upto]) < STRETCH_BYTES):
            size += len(encoded[upto]) + 1
            upto += 1
        data = LOWER[np.frombuffer(b"\n".join(encoded[at:upto]), np.uint8)]
        in_word = in_word_table[data]
        starts_at = np.cumsum([0, *[len(e) + 1 for e in encoded[at:upto]]])
        for start, end in _stretches(data, in_word):
            edge = np.diff(in_word[start:end].view(np.int8), prepend=0, append=0)
            first, last = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
            sums = np.zeros(end - start + 1, np.uint64)
            np.cumsum((data[start:end].astype(np.uint64) + np.uint64(1)) * _POWERS[:end - start], out=sums[1:])
            found = mix((sums[last] - sums[first]) * _INVERSE_POWERS[first])
            if start and in_word[start - 1] and in_word[start]:
                hashes[-1][-1:] = mix(hashes[-1][-1:] * _BASE + found[:1])
                found, first = found[1:], first[1:]
            if len(found):
                hashes.append(found)
                counts[at:upto] += np.histogram(first + start, starts_at)[0]
        at = upto
    return np.concatenate(hashes), counts
