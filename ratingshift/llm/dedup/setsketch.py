"""SetSketch (Ertl, 2021): a sketch that is mergeable like HyperLogLog and locality-sensitive like MinHash.

Every element has an exponentially distributed hash value for each register. A register stores the minimum of these,
quantised as floor(1 - log_b(minimum)) and clipped to 16 bits.
"""

import math

import numpy as np

from ratingshift.llm.batches import splitmix64

BASE = 1.001
RATE = 20.0
REGISTER = np.dtype("<u2")

# The increment of the SplitMix64 generator.
_SPLITMIX_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_REGISTER_BITS = 24


def compute_sketch(elements: np.ndarray, num_registers: int) -> np.ndarray:
    """Return the sketch of a set of unsigned 64-bit hashes. The sketch of an empty set is all zeros.

    Each element seeds a Poisson process whose arrivals are assigned to random registers, which gives the registers
    independent exponential values in ascending order. Sampling stops for an element once its arrival time passes the
    largest register minimum, so a large set costs about one sample per element.
    """
    minima = np.full(num_registers, np.inf)
    last_arrivals = np.zeros(len(elements))
    steps = np.arange(
        math.ceil(
            num_registers * (math.log(num_registers) + 2) / max(len(elements), 1)
        ),
        dtype=np.uint64,
    )
    while len(elements):
        random_bits = splitmix64(elements + steps[:, None] * _SPLITMIX_INCREMENT)
        intervals = np.log(
            ((random_bits >> _REGISTER_BITS) + 0.5) / 2.0 ** (64 - _REGISTER_BITS)
        ) / (-RATE * num_registers)
        intervals[0] += last_arrivals
        arrivals = intervals.cumsum(axis=0)
        register_indices = (
            random_bits & (2**_REGISTER_BITS - 1)
        ) * num_registers >> _REGISTER_BITS
        np.minimum.at(minima, register_indices.view(np.int64).ravel(), arrivals.ravel())
        is_active = arrivals[-1] < minima.max()
        elements = elements[is_active]
        last_arrivals = arrivals[-1][is_active]
        steps = steps + len(steps)
    return np.clip(
        np.floor(1 - np.log(minima) / math.log(BASE)), 0, np.iinfo(REGISTER).max
    ).astype(REGISTER)


def merge(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return the sketch of the union of two sets."""
    return np.maximum(first, second)


class JointLikelihood:
    """The likelihood of the Jaccard similarity between one set and each of several others, given their cardinalities.

    It uses the counts of larger, smaller and equal registers, which is more accurate than the equal fraction alone.
    """

    def __init__(
        self,
        own: np.ndarray,
        own_size: int,
        others: np.ndarray,
        other_sizes: np.ndarray,
    ):
        self._larger = (own > others).sum(axis=1)
        self._smaller = (own < others).sum(axis=1)
        self._equal = len(own) - self._larger - self._smaller
        self._own = own_size / (own_size + other_sizes)
        self._other = other_sizes / (own_size + other_sizes)

    def estimate(self) -> np.ndarray:
        """Return the maximum likelihood similarities. With ``BASE`` close to 1, each is the root of a quadratic."""
        own_term = self._own**2 * (self._equal + self._smaller)
        other_term = self._other**2 * (self._equal + self._larger)
        product = self._own * self._other
        sqrt_discriminant = np.sqrt(
            (own_term - other_term) ** 2 + 4 * self._smaller * self._larger * product**2
        )
        return (own_term + other_term - sqrt_discriminant) / (
            2 * product * (self._equal + self._smaller + self._larger)
        )

    def log_likelihood(self, similarity: np.ndarray | float) -> np.ndarray:
        """Return the log likelihood of the given similarities, up to a constant."""
        prob_larger = _prob_register_larger(self._own - self._other * similarity)
        prob_smaller = _prob_register_larger(self._other - self._own * similarity)
        outcomes = (
            (self._larger, prob_larger),
            (self._smaller, prob_smaller),
            (self._equal, 1 - prob_larger - prob_smaller),
        )
        return sum(
            count * np.log(np.maximum(prob, np.finfo(float).tiny))
            for count, prob in outcomes
        )

    def allows(self, threshold: float, false_negative_rate: float) -> np.ndarray:
        """Return a mask of the pairs whose similarity may reach ``threshold``, using a likelihood ratio test."""
        estimate = self.estimate()
        log_ratio = self.log_likelihood(threshold) - self.log_likelihood(estimate)
        return (estimate >= threshold) | (log_ratio >= math.log(false_negative_rate))


def _prob_register_larger(exclusive_fraction: np.ndarray) -> np.ndarray:
    """Return the probability that a set's register is larger, given the fraction of the union exclusive to that set."""
    return -np.log1p(-exclusive_fraction * (BASE - 1) / BASE) / math.log(BASE)
