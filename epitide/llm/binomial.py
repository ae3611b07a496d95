"""Exact binomial tail probabilities and confidence bounds as column expressions."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    exp,
    factorial,
    greatest,
    lit,
    log,
    log1p,
    sequence,
    sqrt,
    when,
)

_BISECTION_STEPS = 40


def _log_factorial(n: Column) -> Column:
    """Compute log(n!), using Stirling's series for n > 20, where n! overflows a long.

    In that range the series is accurate to within rounding error.
    """
    x = n.cast("double")
    correction = 1 / (12 * x) - 1 / (360 * x**3) + 1 / (1260 * x**5)
    stirling = x * log(x) - x + log(2 * math.pi * x) / 2 + correction
    return when(n <= 20, log(factorial(n.cast("int")))).otherwise(stirling)


def lower_tail_probability(k: Column, n: Column, rate: Column) -> Column:
    """Return the probability of at most ``k`` events in ``n`` trials, for ``k <= n * rate``.

    Terms decay like a Gaussian below ``k``. Those more than about ``10 * sqrt(k)`` away are
    smaller than the rounding error, so the sum is truncated there to keep large counts cheap.
    """
    log_binom_coeff = _log_factorial(n) - _log_factorial(k) - _log_factorial(n - k)
    largest_term = exp(log_binom_coeff + k * log(rate) + (n - k) * log1p(-rate))
    lower_limit = greatest(k - ceil(10 * sqrt(k)) - 10, lit(0))
    normalized_sum = aggregate(
        sequence(lower_limit, k),
        lit(0.0),
        lambda acc, j: 1 + acc * j * (1 - rate) / ((n - j + 1) * rate),
    )
    return largest_term * normalized_sum


def clopper_pearson_upper_bound(k: Column, n: Column, alpha: float) -> Column:
    """Find the Clopper-Pearson upper bound, the rate where ``P(X <= k) = alpha``, by bisection."""

    def bisect(high: Column, step: Column) -> Column:
        midpoint = high - (1 - k / n) / F.pow(2, step)
        return when(
            lower_tail_probability(k, n, midpoint) <= alpha, midpoint
        ).otherwise(high)

    steps = sequence(lit(1), lit(_BISECTION_STEPS))
    return when(k < n, aggregate(steps, lit(1.0), bisect)).otherwise(1.0)
