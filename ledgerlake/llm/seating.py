"""Vectorised Gibbs sampling of table counts in a Pitman-Yor Chinese restaurant process.

The state is the number of tables serving each dish, which is a sufficient statistic for prediction (Teh,
2006). A restaurant with discount d, strength s and T tables samples one auxiliary g ~ Gamma(s / d + T). Given
g, its dishes are independent: the c customers of a dish occupy t tables with probability proportional to
S(c, t) * (d * g * p) ** t, where p is the dish's probability in the parent restaurant and the generalised
Stirling number S is the total weight of all such seating arrangements.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np

from ledgerlake.llm.arrays import positions_by_value

# Largest customer count with precomputed Stirling numbers. Above it, the saddle-point approximation suffices.
MAX_TABULATED_CUSTOMERS = 128


@dataclass(frozen=True)
class RestaurantParams:
    """Pitman-Yor parameters shared by all restaurants at one level of the hierarchy."""

    discount: float
    strength: float

    def __post_init__(self) -> None:
        if not (0 < self.discount < 1 and self.strength > 0):
            raise ValueError(
                "The discount must lie between 0 and 1, and the strength above 0"
            )

    def draw_openness(
        self, table_counts: np.ndarray | float, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample the scaled auxiliary variable d * g for restaurants with the given table counts."""
        return self.discount * rng.standard_gamma(
            self.strength / self.discount + table_counts
        )

    def draw_tables(
        self,
        customer_counts: np.ndarray,
        table_weights: np.ndarray,
        rng: np.random.Generator,
    ) -> np.ndarray:
        """Resample each dish's table count. `table_weights` is d * g times the dish's parent probability."""
        table_counts = np.minimum(customer_counts, 1)
        resample_indices = np.flatnonzero(customer_counts > 1)
        for count, positions in positions_by_value(
            np.minimum(customer_counts[resample_indices], MAX_TABULATED_CUSTOMERS + 1)
        ):
            dishes = resample_indices[positions]
            clipped_weights = np.maximum(table_weights[dishes], 1e-30)
            if count <= MAX_TABULATED_CUSTOMERS:
                table_counts[dishes] = _sample_tables_exact(
                    count, clipped_weights, self.discount, rng
                )
            else:
                table_counts[dishes] = _sample_tables_approx(
                    customer_counts[dishes], clipped_weights, self.discount, rng
                )
        return table_counts

    def predict(
        self,
        dish_customers: np.ndarray,
        dish_tables: np.ndarray,
        total_customers: np.ndarray | float,
        total_tables: np.ndarray | float,
        parent_prob: np.ndarray | float,
    ) -> np.ndarray:
        """Return the predictive probability of a dish for the next customer."""
        discounted_count = dish_customers - self.discount * dish_tables
        return (
            discounted_count
            + (self.strength + self.discount * total_tables) * parent_prob
        ) / (self.strength + total_customers)


@lru_cache
def log_stirling(discount: float, most: int = MAX_TABULATED_CUSTOMERS) -> np.ndarray:
    """Return a lookup table of log S(c, t) for up to `most` customers."""
    table = np.full((most + 1, most + 1), -np.inf)
    table[1, 1] = 0
    for count in range(1, most):
        log_join_weights = table[count, 1 : count + 1] + np.log(
            count - discount * np.arange(1, count + 1)
        )
        table[count + 1, 1 : count + 2] = np.logaddexp(
            np.append(log_join_weights, -np.inf), table[count, : count + 1]
        )
    return table


def _sample_tables_exact(
    num_customers: int,
    table_weights: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    candidate_counts = np.arange(1, num_customers + 1)[:, None]
    log_weights = log_stirling(discount)[
        num_customers, candidate_counts
    ] + candidate_counts * np.log(table_weights)
    cumulative = np.exp(log_weights - log_weights.max(axis=0)).cumsum(axis=0)
    return 1 + (cumulative < rng.random(len(table_weights)) * cumulative[-1]).sum(
        axis=0
    )


def _sample_tables_approx(
    customer_counts: np.ndarray,
    table_weights: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample table counts as 1 plus a binomial matched to the saddle-point mean and variance.

    For table weight w, the generating function over the customer count c is exp(w / d * (1 - (1 - z) ** d)).
    Its saddle point solves w * z * (1 - z) ** (d - 1) = c. Newton's method finds the log-odds of z.
    """
    target = np.log((customer_counts - 1) / table_weights)
    log_odds = target.copy()
    for _ in range(30):
        log_one_minus_z = -np.logaddexp(0, log_odds)
        log_odds -= (log_odds + discount * log_one_minus_z - target) / (
            1 + discount * np.expm1(log_one_minus_z)
        )
    one_minus_z = np.exp(-np.logaddexp(0, log_odds))
    mean = np.maximum(table_weights / discount * (1 - one_minus_z**discount), 1e-30)
    success_prob = np.clip(
        (customer_counts - 1)
        * one_minus_z
        / (1 - discount + discount * one_minus_z)
        / mean,
        1e-6,
        1,
    )
    trials = np.ceil(mean / success_prob).astype(np.int64)
    return np.minimum(1 + rng.binomial(trials, mean / trials), customer_counts)
