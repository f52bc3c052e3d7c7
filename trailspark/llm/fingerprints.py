"""Document fingerprints from prefix polynomial hashes.

The prefix array of a text holds, for every place in it, a polynomial hash of all that stands before,
modulo a prime. The hash of any span then takes one subtraction and one multiplication, so two spans
are compared in constant time and the longest common extension of two places is found by binary search.
Two bases together make an accidental match about as likely as one in 2**62.

A fingerprint is the text's length, the hash of its whole span, and a sketch: the smallest hashes among
its spans of :data:`SPAN` characters (shorter ones at its start). The share of common values in two
sketches estimates how much text the documents share.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

from trailspark.llm.word_hashes import mix

PRIME = (1 << 31) - 1
BASES = (1_103_515_245, 1_566_083_941)
SPAN = 12
SKETCH_VALUES = 64


class _Powers:
    """Powers of a number modulo the prime, as many as have been asked for."""

    def __init__(self, base: int):
        self.base = base
        self.values = np.ones(1, np.uint64)

    def __call__(self, n: int) -> np.ndarray:
        while len(self.values) < n:
            step = pow(self.base, len(self.values), PRIME)
            self.values = np.concatenate([self.values, self.values * np.uint64(step) % np.uint64(PRIME)])
        return self.values[:n]


_POWERS = [_Powers(b) for b in BASES]
_INVERSES = [_Powers(pow(b, -1, PRIME)) for b in BASES]


class PrefixHashes:
    """The prefix arrays of one text, over its code points."""

    def __init__(self, text: str):
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64) + np.uint64(1)
        self.length = len(points)
        self.sums = []
        for powers in _POWERS:
            sums = np.zeros(self.length + 1, np.uint64)
            np.cumsum(points * powers(self.length) % np.uint64(PRIME), out=sums[1:])
            self.sums.append(sums % np.uint64(PRIME))

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The 62-bit hashes of many spans; equal spans have equal hashes wherever they lie."""
        parts = [(sums[ends] + np.uint64(PRIME) - sums[starts]) % np.uint64(PRIME) * inverses(self.length + 1)[starts]
                 % np.uint64(PRIME) for sums, inverses in zip(self.sums, _INVERSES)]
        return parts[0] << np.uint64(31) | parts[1]

    def span(self, start: int, end: int) -> int:
        return int(self.spans(np.array([start]), np.array([end]))[0])

    def common_extension(self, start: int, other: PrefixHashes, other_start: int) -> int:
        """How many characters from ``start`` equal those of the other text from ``other_start``."""
        low, high = 0, min(self.length - start, other.length - other_start)
        while low < high:
            middle = (low + high + 1) // 2
            if self.span(start, start + middle) == other.span(other_start, other_start + middle):
                low = middle
            else:
                high = middle - 1
        return low

    def fingerprint(self) -> str:
        ends = np.arange(1, self.length + 1)
        spans = np.sort(self.spans(np.maximum(ends - SPAN, 0), ends))
        # A span's second occurrence is another value than its first, so repeated text counts in full.
        first = np.maximum.accumulate(np.where(np.diff(spans, prepend=~spans[:1]) != 0, ends, 0))
        values = mix(spans + ((ends - first).astype(np.uint64) << np.uint64(40))) >> np.uint64(32)
        # Few of the values can be among the smallest: only these are sorted.
        limit = np.uint64(min(1 << 32, (8 * SKETCH_VALUES << 32) // max(self.length, 1)))
        smallest = np.unique(values[values < limit])
        if len(smallest) < SKETCH_VALUES:
            smallest = np.unique(values)
        sketch = smallest[:SKETCH_VALUES].astype(">u4").tobytes().hex()
        return f"{self.length:x}-{self.span(0, self.length):016x}-{sketch}"


def likeness(a: str, b: str) -> float:
    """How much text two fingerprints' documents share, from 0 to 1; 1 for equal texts.

    An empty text is like another empty text only.
    """
    if a == b:
        return 1.0
    one, two = ({s[i:i + 8] for i in range(0, len(s), 8)} for s in (x.rpartition("-")[2] for x in (a, b)))
    smallest = sorted(one | two)[:SKETCH_VALUES]
    return sum(v in one and v in two for v in smallest) / len(smallest) if one and two else 0.0


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text column; a null text counts as empty."""

    @pandas_udf("string")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([PrefixHashes(t or "").fingerprint() for t in texts], dtype=object)

    return fingerprints(text)


def fingerprint_likeness(a: Column, b: Column) -> Column:
    """:func:`likeness` of two fingerprint columns; null where one is null."""

    @pandas_udf("double")
    def compare(one: pd.Series, two: pd.Series) -> pd.Series:
        return pd.Series([None if x is None or y is None else likeness(x, y) for x, y in zip(one, two)], dtype=float)

    return compare(a, b)
