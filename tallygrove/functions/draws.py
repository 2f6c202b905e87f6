"""Deterministic sampling: pseudo-random numbers derived from a row's key and a seed.

``rand`` and ``randomSplit`` depend on partitioning and row order, so a task retried after an executor
failure may put the same row in both splits. Hashing the row's key avoids this.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA_BITS = 53


def hash_uniform(*keys: str, seed: int) -> Column:
    """Return a uniform value in [0, 1) that is effectively independent for each combination of ``keys``."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 64 - _MANTISSA_BITS)
    return bits / float(1 << _MANTISSA_BITS)


def weighted_choice(uniform_value: Column, weights: Mapping[str, float]) -> Column:
    """Map ``uniform_value`` to one of the names in ``weights``. Weights must be non-negative and sum to 1."""
    if abs(sum(weights.values()) - 1) > 1e-9 or min(weights.values()) < 0:
        raise ValueError(
            f"chances must not be negative and must add up to 1: {dict(weights)}"
        )
    *leading_choices, last_choice = weights
    upper_bounds = accumulate(weights[name] for name in leading_choices)
    cases = [
        F.when(uniform_value < bound, name)
        for name, bound in zip(leading_choices, upper_bounds, strict=True)
    ]
    return F.coalesce(*cases, F.lit(last_choice))
