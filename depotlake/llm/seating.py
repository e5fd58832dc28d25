"""Gibbs sampling of table counts in the Pitman-Yor Chinese restaurant process.

Predictions depend on a seating arrangement only through each dish's table count, so table sizes are
marginalized out. The dishes of a restaurant are coupled only by its total table count, which is replaced by one
auxiliary gamma variable per restaurant, the *new-table weight*. Given that weight and the parent's
probabilities, all dishes are conditionally independent and can be resampled in parallel on any number of machines.
"""

from dataclasses import dataclass

import numpy as np

# Dishes with up to this many customers use exact Stirling numbers; larger ones use the asymptotic approximation.
EXACT_CUSTOMERS = 512
CELLS_PER_BATCH = 2**20


@dataclass(frozen=True)
class PitmanYor:
    """Pitman-Yor hyperparameters shared by all restaurants at one level of the hierarchy."""

    discount: float
    strength: float

    def __post_init__(self) -> None:
        if not 0 < self.discount < 1 or self.strength <= 0:
            raise ValueError(
                "discount must lie between 0 and 1, and strength must be positive"
            )

    def predict(self, customers, tables, total_customers, total_tables, parent_prob):
        """Return the predictive probability of a dish for the next customer, at an existing table or a new one."""
        new_table_weight = self.strength + self.discount * total_tables
        return (customers - self.discount * tables + new_table_weight * parent_prob) / (
            self.strength + total_customers
        )

    def draw_openness(self, total_tables, rng: np.random.Generator):
        """Sample the auxiliary new-table weight, a gamma variable with mean ``strength + discount * total_tables``."""
        return self.discount * rng.gamma(self.strength / self.discount + total_tables)

    def draw_tables(
        self, customers: np.ndarray, dish_weights: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample each dish's table count. ``dish_weights`` is the new-table weight times each dish's parent probability.

        The probability of t tables is proportional to ``dish_weights ** t`` times the total weight of all seating
        arrangements of the customers at t tables, which is a generalised Stirling number.
        """
        tables = np.minimum(customers, 1)
        dish_weights = np.maximum(dish_weights, 1e-30)
        use_approximation = customers > EXACT_CUSTOMERS
        tables[use_approximation] = self._draw_popular(
            customers[use_approximation], dish_weights[use_approximation], rng
        )

        exact_indices = np.flatnonzero((customers > 1) & ~use_approximation)
        exact_indices = exact_indices[
            np.argsort(customers[exact_indices], kind="stable")
        ]
        offsets = np.searchsorted(
            customers[exact_indices], np.arange(EXACT_CUSTOMERS + 2)
        )
        log_stirling = np.zeros(1)
        for count in range(2, customers[exact_indices].max(initial=0) + 1):
            log_existing_table = log_stirling + np.log(
                count - 1 - self.discount * np.arange(1, count)
            )
            log_stirling = np.logaddexp(
                np.r_[log_existing_table, -np.inf], np.r_[-np.inf, log_stirling]
            )
            for start in range(
                offsets[count], offsets[count + 1], CELLS_PER_BATCH // count
            ):
                batch_indices = exact_indices[
                    start : min(start + CELLS_PER_BATCH // count, offsets[count + 1])
                ]
                log_weights = log_stirling + np.outer(
                    np.log(dish_weights[batch_indices]), np.arange(count)
                )
                cum_weights = np.exp(
                    log_weights - log_weights.max(axis=1, keepdims=True)
                ).cumsum(axis=1)
                tables[batch_indices] = 1 + (
                    cum_weights
                    < rng.random((len(batch_indices), 1)) * cum_weights[:, -1:]
                ).sum(axis=1)
        return tables

    def _draw_popular(
        self, customers: np.ndarray, dish_weights: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample table counts from a binomial matched to their saddle-point mean and variance."""
        # The saddle point z solves dish_weights * z * (1 - z) ** (discount - 1) = customers. Bisect on log(1 - z).
        low = np.full(len(dish_weights), -300.0)
        high = np.zeros(len(dish_weights))
        for _ in range(60):
            mid = (low + high) / 2
            exceeds_target = (
                -dish_weights * np.expm1(mid) * np.exp((self.discount - 1) * mid)
                > customers
            )
            low = np.where(exceeds_target, mid, low)
            high = np.where(exceeds_target, high, mid)
        mean = -dish_weights * np.expm1(self.discount * mid) / self.discount
        variance = mean - customers / (1 + (1 - self.discount) * np.expm1(-mid))
        trials = np.minimum(
            np.ceil(mean / np.clip(1 - variance / mean, 1e-3, 1)), customers - 1
        ).clip(1)
        return 1 + rng.binomial(trials.astype(np.int64), np.minimum(mean / trials, 1))
