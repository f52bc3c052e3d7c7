"""Reproducible random numbers derived from row keys.

``rand(seed)`` depends on how rows are partitioned, so a retried or re-partitioned job would draw
different numbers. Here every draw is a hash of (seed, stream name, row key): the same row gets
the same number on any cluster layout, after executor loss, and on reruns.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_52 = float(1 << 52)


def uniform(seed: int, stream: str, *keys: str | Column) -> Column:
    """A uniform draw in (0, 1) fixed by the seed, the stream name and the key columns."""
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    h = F.xxhash64(F.lit(int(seed)), F.lit(stream), *cols)
    return (F.pmod(h, F.lit(1 << 52)).cast("double") + F.lit(0.5)) / F.lit(_TWO_52)


def normal(seed: int, stream: str, *keys: str | Column) -> Column:
    """A standard normal draw (Box-Muller over two keyed uniforms)."""
    u1 = uniform(seed, stream + "#1", *keys)
    u2 = uniform(seed, stream + "#2", *keys)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)
