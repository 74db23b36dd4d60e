"""Gibbs sampling of seating arrangements in the Pitman-Yor Chinese restaurant process.

Predictions depend only on the number of tables per dish, so those counts are the sampler state.
With discount d and strength s, a restaurant whose c customers of a dish sit at t tables has weight

    s (s + d) ... (s + (T - 1) d)  times, for each dish,  S(c, t) p ** t,

where T is its total table count, p is the parent's probability of the dish and S is the generalised
Stirling number (Teh, "A Bayesian Interpretation of Interpolated Kneser-Ney", 2006). The first
factor is a moment of a gamma variable. Conditioned on this auxiliary variable, the restaurant's
opening rate, all dishes are independent and can be resampled in parallel across executors.
"""

import numpy as np

_MAX_TABULATED_CUSTOMERS = 64
_BISECTION_STEPS = 40


def draw_opening_rates(
    tables: np.ndarray, discount: float, strength: float, rng: np.random.Generator
) -> np.ndarray:
    """Sample each restaurant's rate of opening new tables, given its table count."""
    return discount * rng.standard_gamma(strength / discount + tables)


def log_stirling(max_customers: int, discount: float) -> np.ndarray:
    """Return the log generalised Stirling numbers, indexed by [customers, tables]."""
    log_weights = np.full((max_customers + 1, max_customers + 1), -np.inf)
    log_weights[1, 1] = 0.0
    for customers in range(1, max_customers):
        prev_row = log_weights[customers, 1 : customers + 1]
        next_row = log_weights[customers + 1, 1 : customers + 2]
        next_row[:-1] = prev_row + np.log(
            customers - discount * np.arange(1, customers + 1)
        )
        next_row[1:] = np.logaddexp(next_row[1:], prev_row)
    return log_weights


def _draw_tabulated(log_weights: np.ndarray, rates: np.ndarray, rng) -> np.ndarray:
    weights = np.multiply.outer(np.arange(len(log_weights)), np.log(rates.ravel()))
    weights += log_weights[:, None]
    weights -= weights.max(axis=0)
    np.cumsum(np.exp(weights, out=weights), axis=0, out=weights)
    below_draw = weights < rng.random(rates.size) * weights[-1]
    return 1 + below_draw.sum(axis=0).reshape(rates.shape)


def _draw_binomial_approximation(
    customers: np.ndarray, rates: np.ndarray, discount: float, rng
) -> np.ndarray:
    """Sample from a binomial matching the exact distribution's saddle-point mean and variance."""
    low = np.full(rates.shape, -50.0)
    high = np.full(rates.shape, 50.0)
    for _ in range(_BISECTION_STEPS):
        mid = (low + high) / 2
        odds = np.exp(mid)
        at_first = (1 - discount) * odds
        at_others = rates * odds * (1 + odds) ** -discount
        too_high = at_first + at_others > customers - 1
        low = np.where(too_high, low, mid)
        high = np.where(too_high, mid, high)
    mean = -rates / discount * np.expm1(-discount * np.log1p(odds))
    customer_variance = at_others * (1 + at_first) + at_first * (1 + odds)
    variance = mean - at_others / customer_variance * at_others

    # For customers after the first, sample the rarer outcome: opening a table or joining one.
    new_is_rarer = mean < (customers - 1) / 2
    mean = np.maximum(np.where(new_is_rarer, mean, customers - 1 - mean), 1e-12)
    trials = np.ceil(mean / np.clip(1 - variance / mean, 1e-6, 1.0))
    samples = rng.binomial(trials.astype(np.int64), mean / trials)
    return np.clip(
        np.where(new_is_rarer, 1 + samples, customers - samples), 1, customers
    )


def draw_tables(
    customers: np.ndarray, rates: np.ndarray, discount: float, rng: np.random.Generator
) -> np.ndarray:
    """Resample the table count of each dish in each chain.

    `rates` has a row per chain: the restaurant's opening rate times the parent's probability of
    the dish. Sampling is exact up to 64 customers, and approximated in O(1) time and memory beyond.
    """
    rates = np.maximum(rates, 1e-100)
    tables = np.ones(rates.shape, np.int64)
    stirling = log_stirling(_MAX_TABULATED_CUSTOMERS, discount)
    for count in np.unique(
        customers[(customers > 1) & (customers <= _MAX_TABULATED_CUSTOMERS)]
    ):
        dish_idx = np.flatnonzero(customers == count)
        tables[:, dish_idx] = _draw_tabulated(
            stirling[count, 1 : count + 1], rates[:, dish_idx], rng
        )
    large_idx = np.flatnonzero(customers > _MAX_TABULATED_CUSTOMERS)
    tables[:, large_idx] = _draw_binomial_approximation(
        customers[large_idx], rates[:, large_idx], discount, rng
    )
    return tables
