"""Gibbs sampling of table counts in the Pitman-Yor Chinese restaurant process.

Predictions depend on a seating arrangement only through each dish's table count. A Gibbs step
therefore samples that count directly for all customers of a dish, marginalising over arrangements
with a generalised Stirling number (Teh, "A Bayesian Interpretation of Interpolated Kneser-Ney",
2006). One auxiliary gamma variable per restaurant makes its dishes conditionally independent, so
they can all be sampled at once.
"""

from dataclasses import dataclass

import numpy as np

TABULATED_CUSTOMERS = 128


@dataclass(frozen=True)
class PitmanYorParams:
    """Parameters for one level of the hierarchy: ``0 < discount < 1`` and ``strength > 0``."""

    discount: float
    strength: float

    def predict(
        self,
        customer_counts: np.ndarray,
        table_counts: np.ndarray,
        total_customers: np.ndarray,
        total_tables: np.ndarray,
        parent_prob: np.ndarray | float,
    ) -> np.ndarray:
        """Return a dish's probability from its counts, restaurant totals and parent probability."""
        backoff_weight = self.strength + self.discount * total_tables
        discounted_counts = customer_counts - self.discount * table_counts
        return (discounted_counts + backoff_weight * parent_prob) / (
            self.strength + total_customers
        )

    def draw_appetite(
        self, total_tables: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample each restaurant's new-table weight, before scaling by the parent probability."""
        return self.discount * rng.gamma(self.strength / self.discount + total_tables)

    def draw_tables(
        self,
        customer_counts: np.ndarray,
        new_table_weight: np.ndarray,
        rng: np.random.Generator,
    ) -> np.ndarray:
        """Sample the table count of each dish.

        A count t has weight ``Stirling(customer_counts, t) * new_table_weight**t``. Above
        `TABULATED_CUSTOMERS`, use a binomial centred on the saddle-point estimate of the mean.
        """
        table_counts = np.minimum(customer_counts, 1)
        log_stirling = self.log_stirling(TABULATED_CUSTOMERS)
        max_count = 2
        while max_count <= TABULATED_CUSTOMERS:
            dish_idx = np.flatnonzero(
                (customer_counts > max_count // 2) & (customer_counts <= max_count)
            )
            log_powers = np.outer(
                np.arange(1, max_count + 1), np.log(new_table_weight[dish_idx])
            )
            log_weights = (
                log_stirling.T[1 : max_count + 1].take(
                    customer_counts[dish_idx], axis=1
                )
                + log_powers
            )
            cum_weights = np.exp(log_weights - log_weights.max(axis=0)).cumsum(axis=0)
            table_counts[dish_idx] = 1 + (
                cum_weights < rng.random(len(dish_idx)) * cum_weights[-1]
            ).sum(axis=0)
            max_count *= 2
        frequent_idx = np.flatnonzero(customer_counts > TABULATED_CUSTOMERS)
        extra_customers = customer_counts[frequent_idx] - 1
        new_table_prob = (
            self._further_tables(extra_customers, new_table_weight[frequent_idx])
            / extra_customers
        )
        table_counts[frequent_idx] = 1 + rng.binomial(
            extra_customers, np.clip(new_table_prob, 0, 1)
        )
        return table_counts

    def log_stirling(self, max_customers: int) -> np.ndarray:
        """Return the log generalised Stirling numbers, indexed by [customers, tables]."""
        log_weights = np.full((max_customers + 1, max_customers + 1), -np.inf)
        log_weights[1, 1] = 0
        for n in range(1, max_customers):
            log_existing_table = log_weights[n, 1 : n + 1] + np.log(
                n - self.discount * np.arange(1, n + 1)
            )
            log_weights[n + 1, 1 : n + 1] = np.logaddexp(
                log_existing_table, log_weights[n, :n]
            )
            log_weights[n + 1, n + 1] = 0
        return log_weights

    def _further_tables(
        self, extra_customers: np.ndarray, new_table_weight: np.ndarray
    ) -> np.ndarray:
        """Estimate the mean number of tables beyond the first, bisecting for the saddle point."""
        low = np.full(len(extra_customers), -60.0)
        high = np.full(len(extra_customers), 60.0)
        for _ in range(30):
            mid = (low + high) / 2
            odds = np.exp(mid)
            too_high = (
                odds
                * (1 - self.discount + new_table_weight / (1 + odds) ** self.discount)
                > extra_customers
            )
            low = np.where(too_high, low, mid)
            high = np.where(too_high, mid, high)
        return (
            new_table_weight
            * -np.expm1(-self.discount * np.log1p(np.exp(low)))
            / self.discount
        )
