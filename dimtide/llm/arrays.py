"""Small NumPy steps that several operators use within their tasks."""

import numpy as np
from numpy.typing import ArrayLike

GOLDEN_GAMMA = 0x9E3779B97F4A7C15
"""The odd number nearest to 2**64 divided by the golden ratio."""


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers one to one, with the finaliser of SplitMix64."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def sizes_to_offsets(sizes: ArrayLike) -> np.ndarray:
    """Where consecutive runs of the given sizes start, followed by where the last one ends."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of all ranges, one range after another."""
    borders = sizes_to_offsets(sizes)
    return np.repeat(starts - borders[:-1], sizes) + np.arange(borders[-1])


def hash_ranges(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int = GOLDEN_GAMMA
) -> np.ndarray:
    """A 64-bit hash of each ``values[start:end]``, at a cost that is independent of its length.

    It is a polynomial in the odd number ``base``, read off running sums.
    """
    powers = np.full(len(values) + 1, base, np.uint64)
    np.cumprod(powers, out=powers)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.multiply(values, powers[:-1], out=sums[1:])
    np.cumsum(sums, out=sums)
    aligned = (sums[ends] - sums[starts]) * powers[len(values) - starts]
    return mix64(aligned * pow(base, -len(values), 1 << 64))
