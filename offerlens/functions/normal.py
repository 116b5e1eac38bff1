"""The standard normal distribution as column expressions.

Spark SQL has no ``erf``.  A profit test ``Phi(y / sigma) > c`` is decided
exactly as ``y > sigma * z`` with ``z`` the normal quantile of ``c``, computed
once on the driver.  The reported probability uses the Zelen and Severo
polynomial (Abramowitz and Stegun 26.2.17), whose absolute error is below
7.5e-8; it is only reported, never filtered on.
"""

from __future__ import annotations

import math
from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql import functions as F

# Abramowitz and Stegun 26.2.17 constants.
_P = 0.2316419
_B = (0.319381530, -0.356563782, 1.781477937, -1.821255978, 1.330274429)
_INV_SQRT_2PI = 1.0 / math.sqrt(2.0 * math.pi)


def normal_quantile(confidence: float) -> float:
    """The standard normal quantile of a confidence strictly between 0 and 1."""
    if not 0.0 < confidence < 1.0:
        raise ValueError("confidence must lie strictly between 0 and 1")
    return NormalDist().inv_cdf(confidence)


def normal_cdf(x: Column) -> Column:
    """Phi(x) for a double column; null stays null."""
    ax = F.abs(x)
    t = F.lit(1.0) / (F.lit(1.0) + F.lit(_P) * ax)
    poly = t * (F.lit(_B[0]) + t * (F.lit(_B[1]) + t * (F.lit(_B[2]) + t * (F.lit(_B[3]) + t * F.lit(_B[4])))))
    upper = F.lit(1.0) - F.lit(_INV_SQRT_2PI) * F.exp(-ax * ax / F.lit(2.0)) * poly
    return F.when(x >= 0, upper).otherwise(F.lit(1.0) - upper)


def profit_probability(score: Column, sigma: Column) -> Column:
    """Phi(score / sigma); null when sigma is not positive."""
    return F.when(sigma > 0, normal_cdf(score / sigma))


def is_profitable(score: Column, sigma: Column, confidence: float) -> Column:
    """True when Phi(score / sigma) > confidence and sigma > 0, decided exactly."""
    z = normal_quantile(confidence)
    return (sigma > 0) & (score > sigma * F.lit(z))


def is_profitable_col(score: Column, sigma: Column, z: Column) -> Column:
    """As :func:`is_profitable` with a per-row quantile column ``z``."""
    return (sigma > 0) & (score > sigma * z)
