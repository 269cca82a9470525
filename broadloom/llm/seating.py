"""Blocked Gibbs sampling routines for the Pitman-Yor Chinese restaurant process.

A restaurant with discount ``d``, strength ``s`` and ``T`` tables has an auxiliary rate ``d * Gamma(s / d + T)``.
Given that rate and the parent's probabilities, its dishes are independent: a dish with ``n`` customers has ``t``
tables with probability proportional to ``S(n, t) * (rate * probability) ** t``, where ``S`` denotes the generalised
Stirling numbers (Teh, 2006).

Every sample is determined by a 64-bit key, so results are reproducible across task retries and executors.
"""

from itertools import pairwise

import numpy as np

from broadloom.llm.text import mix64

# Above this customer count, table counts are sampled from a normal saddle-point approximation.
MAX_TABULATED_CUSTOMERS = 256


def derive_keys(keys: np.ndarray, *salts: int) -> np.ndarray:
    """Derive new random keys. Different salts yield independent samples."""
    for salt in salts:
        keys = mix64(keys + np.uint64((salt + 1) * 0x9E3779B97F4A7C15 % 2**64))
    return keys


def _sample_uniform(keys: np.ndarray, salt: int) -> np.ndarray:
    return ((derive_keys(keys, salt) >> 12) + 0.5) / 2**52


def _sample_normal(keys: np.ndarray) -> np.ndarray:
    return np.sqrt(-2 * np.log(_sample_uniform(keys, 0))) * np.cos(
        2 * np.pi * _sample_uniform(keys, 1)
    )


def sample_log_gamma(shapes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Sample gamma variates in log space using the rejection method of Marsaglia and Tsang (2000)."""
    log_samples = np.log(_sample_uniform(keys, 3)) / shapes
    pending = np.arange(len(keys))
    while len(pending):
        mode = shapes[pending] + 2 / 3
        normal = _sample_normal(keys)
        cube = np.maximum(1 + normal / np.sqrt(9 * mode), 1e-100) ** 3
        accepted = np.log(_sample_uniform(keys, 2)) < normal**2 / 2 + mode * (
            1 - cube + np.log(cube)
        )
        log_samples[pending[accepted]] += np.log(mode * cube)[accepted]
        pending = pending[~accepted]
        keys = derive_keys(keys[~accepted], 4)
    return log_samples


def _build_log_stirling_table(discount: float) -> np.ndarray:
    table = np.full((MAX_TABULATED_CUSTOMERS + 1,) * 2, -np.inf)
    table[1, 1] = 0
    for n in range(1, MAX_TABULATED_CUSTOMERS):
        table[n + 1, 1 : n + 1] = table[n, 1 : n + 1] + np.log(
            n - discount * np.arange(1, n + 1)
        )
        table[n + 1, 1:] = np.logaddexp(table[n + 1, 1:], table[n, :-1])
    return table


def _sample_approx_table_counts(
    customer_counts: np.ndarray,
    log_rates: np.ndarray,
    discount: float,
    keys: np.ndarray,
) -> np.ndarray:
    low = np.full(len(keys), -600.0)
    high = np.zeros(len(keys))
    for _ in range(60):
        mid = (low + high) / 2
        exceeds_count = log_rates + np.log(-np.expm1(mid)) + (
            discount - 1
        ) * mid > np.log(customer_counts)
        low = np.where(exceeds_count, mid, low)
        high = np.where(exceeds_count, high, mid)
    mean = -np.exp(log_rates) * np.expm1(discount * low) / discount
    variance = mean - customer_counts / (1 + (1 - discount) * np.expm1(-low))
    return np.clip(
        np.ceil(mean + np.sqrt(np.maximum(variance, 0)) * _sample_normal(keys)),
        1,
        customer_counts,
    )


def sample_table_counts(
    customer_counts: np.ndarray,
    log_rates: np.ndarray,
    discount: float,
    keys: np.ndarray,
) -> np.ndarray:
    """Sample a table count ``t`` for each dish, weighted by ``S(customer_count, t) * exp(log_rate * t)``."""
    table_counts = np.ones(len(customer_counts), np.int64)
    log_stirling = _build_log_stirling_table(discount).T.copy()
    for bucket_max in 2 ** np.arange(1, MAX_TABULATED_CUSTOMERS.bit_length()):
        bucket = np.flatnonzero(
            (customer_counts > bucket_max // 2) & (customer_counts <= bucket_max)
        )
        for batch in np.array_split(bucket, 1 + len(bucket) * bucket_max // 2**16):
            # Most dishes have few customers, so use one row per table count to vectorise along the longer axis.
            weights = log_stirling[1 : bucket_max + 1].take(
                customer_counts[batch], axis=1
            )
            weights += np.outer(np.arange(bucket_max), log_rates[batch])
            weights = np.exp(weights - weights.max(axis=0))
            for previous_row, row in pairwise(weights):
                row += previous_row
            table_counts[batch] += (
                weights < weights[-1] * _sample_uniform(keys[batch], 0)
            ).sum(axis=0)
    is_large = customer_counts > MAX_TABULATED_CUSTOMERS
    table_counts[is_large] = _sample_approx_table_counts(
        customer_counts[is_large], log_rates[is_large], discount, keys[is_large]
    )
    return table_counts
