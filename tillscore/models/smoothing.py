"""Empirical Bayes shrinkage of sign-up rates toward the chain-wide rate."""

from __future__ import annotations

import numpy as np
from numpy.polynomial import Chebyshev
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, log1p, posexplode, try_divide

from tillscore.functions.metrics import percent

MIN_PRIOR_TXNS = 1.0
MAX_PRIOR_TXNS = 100_000.0

_POLYNOMIAL_DEGREE = 63


def smooth_rates(counts_df: DataFrame) -> DataFrame:
    """Add `prior_txns` and `smoothed_per_100` to a DataFrame with `txns` and `acquisitions`.

    Sign-ups are modelled as Poisson, with per-staff rates gamma distributed around the chain-wide
    rate. The prior acts as `prior_txns` extra checkouts at that rate for each staff member.
    `counts_df` is scanned three times.
    """
    chain_rate = (
        counts_df.agg(try_divide(F.sum("acquisitions"), F.sum("txns"))).first()[0]
        or 0.0
    )
    prior = _estimate_prior(counts_df, chain_rate) if chain_rate else MAX_PRIOR_TXNS
    smoothed = percent(col("acquisitions") + prior * chain_rate, col("txns") + prior)
    return counts_df.withColumns(
        {"prior_txns": lit(prior), "smoothed_per_100": smoothed}
    )


def _estimate_prior(counts_df: DataFrame, chain_rate: float) -> float:
    """Return the maximum likelihood estimate of the prior strength.

    The log-likelihood gradient is smooth in the log of the prior, so one pass evaluates it at
    enough points for Chebyshev interpolation. The estimate is whichever polynomial root or search
    bound has the highest likelihood.
    """
    log_bounds = np.log([MIN_PRIOR_TXNS, MAX_PRIOR_TXNS])
    gradient = Chebyshev.interpolate(
        lambda log_priors: _likelihood_gradients(
            counts_df, chain_rate, np.exp(log_priors)
        ),
        _POLYNOMIAL_DEGREE,
        log_bounds,
    )
    roots = gradient.roots()
    stationary_points = np.exp(
        [
            root
            for root in roots[roots.imag == 0].real
            if log_bounds[0] < root < log_bounds[1]
        ]
    )
    candidates = np.array([MAX_PRIOR_TXNS, MIN_PRIOR_TXNS, *stationary_points])
    return float(candidates[np.argmax(gradient.integ()(np.log(candidates)))])


def _likelihood_gradients(
    counts_df: DataFrame, chain_rate: float, priors: np.ndarray
) -> np.ndarray:
    prior = col("prior")
    txns = col("txns")
    signups = col("acquisitions")
    gradient = prior * (
        chain_rate
        * (_digamma_difference(prior * chain_rate, signups) - log1p(txns / prior))
        + (chain_rate * txns - signups) / (prior + txns)
    )
    gradient_sums = (
        counts_df.groupBy(txns, signups)
        .count()
        .select("*", posexplode(lit(priors)).alias("place", "prior"))
        .groupBy("place")
        .agg(F.sum(gradient * col("count")))
        .collect()
    )
    return np.array([total for _, total in sorted(gradient_sums)])


def _digamma_difference(x: Column, n: Column) -> Column:
    """Compute digamma(x + n) - digamma(x) using the recurrence relation and asymptotic series."""
    shift = 12

    def series_tail(z: Column) -> Column:
        return -1 / (2 * z) - 1 / (12 * z**2) + 1 / (120 * z**4) - 1 / (252 * z**6)

    recurrence_sum = sum(n / ((x + j) * (x + j + n)) for j in range(shift))
    shifted_x = x + shift
    return (
        recurrence_sum
        + log1p(n / shifted_x)
        + series_tail(shifted_x + n)
        - series_tail(shifted_x)
    )
