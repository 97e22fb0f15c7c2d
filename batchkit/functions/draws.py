"""Seeded pseudo-random draws that depend only on a seed and a row key.

``rand(seed)`` changes with the partitioning; hashing (seed, tag, key)
instead gives the same value for a key on any number of partitions or
slices, on any retry of a task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_53 = float(2 ** 53)


def hash_bits(seed: int, tag: str, *keys: Column) -> Column:
    """A non-negative 63-bit hash of the seed, a tag and key columns."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.lit(tag), *keys), 1)


def uniform_int(seed: int, tag: str, low: int, high: int, *keys: Column) -> Column:
    """An integer drawn uniformly from ``low..high`` (both included)."""
    return (F.lit(low) + F.pmod(hash_bits(seed, tag, *keys), F.lit(high - low + 1))).cast("bigint")


def uniform_unit(seed: int, tag: str, *keys: Column) -> Column:
    """A double in the open interval (0, 1)."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.lit(tag), *keys), 11)
    return (bits.cast("double") + F.lit(0.5)) / F.lit(_TWO_POW_53)


def exponential(seed: int, tag: str, mean: float, *keys: Column) -> Column:
    """An exponentially distributed draw with the given mean (inverse CDF)."""
    if not (mean > 0 and math.isfinite(mean)):
        raise ValueError("mean must be a positive finite number")
    return -F.lit(float(mean)) * F.log(uniform_unit(seed, tag, *keys))


def pick(seed: int, tag: str, options: list[str], *keys: Column) -> Column:
    """One of ``options`` chosen uniformly."""
    idx = uniform_int(seed, tag, 1, len(options), *keys).cast("int")
    return F.element_at(F.array(*[F.lit(o) for o in options]), idx)
