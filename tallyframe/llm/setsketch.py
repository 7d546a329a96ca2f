"""SetSketch, as described in Ertl, SetSketch: Filling the Gap between MinHash and HyperLogLog (2021).

Each element samples an exponential value per register. A register stores the minimum as a quantized negative logarithm
in base `BASE`, so the sketch of a union is the element-wise maximum of the registers. The probability that two sets
have the same value in a register approximates their Jaccard similarity.
"""

import math

import numpy as np

from tallyframe.llm.tasks import splitmix64

BASE = 1.001
REGISTER_DTYPE = np.dtype("<u2")

# Rate of the exponential distribution, high enough that even a single element leaves no register at 0.
_RATE = 20.0
# Increment between an element's successive seeds: 2^64 divided by the golden ratio.
_SEED_STEP = np.uint64(0x9E3779B97F4A7C15)
_SIMILARITY_GRID = np.linspace(0.005, 0.995, 100)


def sketch(elements: np.ndarray, n_registers: int) -> np.ndarray:
    """Compute the registers for a set of 64-bit hashes. An empty set gives all zeros.

    Each element generates ascending values with exponential spacings, assigns each to a random register, and stops once
    it can no longer lower any minimum. A large set therefore costs about one sample per element, not one per register.
    """
    if not len(elements):
        return np.zeros(n_registers, REGISTER_DTYPE)
    minima = np.full(n_registers, np.inf)
    seeds = elements
    last_values = np.zeros(len(elements))
    while len(seeds):
        rng_states = (
            seeds
            + _SEED_STEP
            * np.arange(1, 2 + 6 * n_registers // len(seeds), dtype=np.uint64)[:, None]
        )
        bits = splitmix64(rng_states)
        values = last_values - np.log(((bits >> 24) + 0.5) / 2**40).cumsum(axis=0)
        np.minimum.at(
            minima,
            ((bits & 0xFFFFFF) * n_registers >> 24).view(np.int64).ravel(),
            values.ravel(),
        )
        active = values[-1] < minima.max()
        seeds = rng_states[-1][active]
        last_values = values[-1][active]
    exponents = np.floor(1 - np.log(minima / (_RATE * n_registers)) / math.log(BASE))
    return exponents.clip(0, 0xFFFF).astype(REGISTER_DTYPE)


def merge(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return the sketch of the union of two sets."""
    return np.maximum(first, second)


def estimate_similarity(
    registers: np.ndarray,
    size: int,
    other_registers: np.ndarray,
    other_sizes: np.ndarray,
) -> np.ndarray:
    """Estimate the Jaccard similarity between one non-empty set and each of several others, at a resolution of 0.01.

    The maximum-likelihood estimate uses the counts of greater, smaller and equal registers and both sets' cardinalities.
    """
    n_greater = (registers > other_registers).sum(axis=1)[:, None]
    n_smaller = (registers < other_registers).sum(axis=1)[:, None]
    relative_size = (size / (size + other_sizes))[:, None]
    similarities = _SIMILARITY_GRID * np.minimum(
        relative_size / (1 - relative_size), (1 - relative_size) / relative_size
    )
    p_greater = _prob_register_greater(
        relative_size - (1 - relative_size) * similarities
    )
    p_smaller = _prob_register_greater(1 - relative_size - relative_size * similarities)
    n_equal = len(registers) - n_greater - n_smaller
    p_equal = 1 - p_greater - p_smaller
    log_likelihood = (
        n_greater * np.log(p_greater)
        + n_smaller * np.log(p_smaller)
        + n_equal * np.log(p_equal)
    )
    return similarities[np.arange(len(other_registers)), log_likelihood.argmax(axis=1)]


def _prob_register_greater(exclusive_fraction: np.ndarray) -> np.ndarray:
    """Return the probability that a set's register is greater, given the fraction of the union exclusive to that set."""
    return -np.log1p(-exclusive_fraction * (BASE - 1) / BASE) / math.log(BASE)
