"""Array statistics and distribution functions as Spark Column expressions.

Spark has no ``erf``, normal quantile or binomial distribution, so they are written here from
published approximations:

* standard normal quantile: P. J. Acklam's rational approximation (relative error below 1.2e-9);
* complementary error function: the Chebyshev fit of Numerical Recipes (relative error below 1.2e-7);
* binomial cutoff: the exact cumulative sum of the probability mass, in log space.
"""

from __future__ import annotations

from collections.abc import Callable

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


# ---------------------------------------------------------------- array statistics

def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once per row however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), 0)


def arr_sum(a: Column) -> Column:
    """Sum of a numeric array (0 for an empty array)."""
    return F.aggregate(a, F.lit(0.0), lambda s, x: s + x)


def arr_mean(a: Column) -> Column:
    """Mean of a numeric array; null when empty."""
    return F.when(F.size(a) > 0, arr_sum(a) / F.size(a))


def arr_sd(a: Column) -> Column:
    """Sample standard deviation (divisor n-1) of a numeric array; null with fewer than two values."""
    start = F.struct(F.lit(0.0).alias("n"), F.lit(0.0).alias("mean"), F.lit(0.0).alias("ss"))

    def add(s: Column, x: Column) -> Column:
        # Running mean and squared deviations (Welford 1962), so one pass is enough.
        mean = s["mean"] + (x - s["mean"]) / (s["n"] + 1)
        return F.struct((s["n"] + 1).alias("n"), mean.alias("mean"), (s["ss"] + (x - s["mean"]) * (x - mean)).alias("ss"))

    return F.aggregate(a, start, add, lambda s: F.when(s["n"] > 1, F.sqrt(s["ss"] / (s["n"] - 1))))


def safe_corr(x: str, y: str) -> Column:
    """Aggregate: Pearson correlation of two columns without nulls; null when either is constant."""
    spread = F.sqrt(F.var_samp(x) * F.var_samp(y))
    return F.when(spread > 0, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.try_divide(F.covar_samp(x, y), spread))))


def ratio(num: Column, den: Column) -> Column:
    """num / den as a double; null when the divisor is 0 or null."""
    return F.try_divide(num.cast("double"), den.cast("double"))


# ---------------------------------------------------------------- normal distribution

# Coefficients of Acklam's inverse normal approximation, in the published order.
_A = [-3.969683028665376e+01, 2.209460984245205e+02, -2.759285104469687e+02,
      1.383577518672690e+02, -3.066479806614716e+01, 2.506628277459239e+00]
_B = [-5.447609879822406e+01, 1.615858368580409e+02, -1.556989798598866e+02,
      6.680131188771972e+01, -1.328068155288572e+01]
_C = [-7.784894002430293e-03, -3.223964580411365e-01, -2.400758277161838e+00,
      -2.549732539343734e+00, 4.374664141464968e+00, 2.938163982698783e+00]
_D = [7.784695709041462e-03, 3.224671290700398e-01, 2.445134137142996e+00, 3.754408661907416e+00]
_P_LOW = 0.02425


def _poly(coefs: list[float], x: Column) -> Column:
    out = F.lit(coefs[0])
    for c in coefs[1:]:
        out = out * x + F.lit(c)
    return out


def normal_quantile(p: Column) -> Column:
    """Standard normal quantile of ``p``; null outside (0, 1)."""
    q_low = F.sqrt(-2 * F.ln(p))
    low = _poly(_C, q_low) / (_poly(_D, q_low) * q_low + 1)
    q_high = F.sqrt(-2 * F.ln(1 - p))
    high = -_poly(_C, q_high) / (_poly(_D, q_high) * q_high + 1)
    q = p - 0.5
    r = q * q
    central = _poly(_A, r) * q / (_poly(_B, r) * r + 1)
    return (F.when((p <= 0) | (p >= 1) | p.isNull(), F.lit(None).cast("double"))
            .when(p < _P_LOW, low)
            .when(p > 1 - _P_LOW, high)
            .otherwise(central))


# Numerical Recipes erfc fit: erfc(z) = t * exp(-z^2 + poly(t)), t = 1 / (1 + z/2), z >= 0.
_ERFC = [-1.26551223, 1.00002368, 0.37409196, 0.09678418, -0.18628806,
         0.27886807, -1.13520398, 1.48851587, -0.82215223, 0.17087277]


def erfc(x: Column) -> Column:
    """Complementary error function."""
    z = F.abs(x)
    t = 1.0 / (1.0 + 0.5 * z)
    poly = F.lit(_ERFC[-1])
    for c in reversed(_ERFC[:-1]):
        poly = poly * t + F.lit(c)
    pos = t * F.exp(-z * z + poly)
    return F.when(x >= 0, pos).otherwise(2.0 - pos)


def normal_upper(x: Column) -> Column:
    """Upper tail 1 - Phi(x) of the standard normal, accurate in relative terms far into the tail."""
    return 0.5 * erfc(x / math.sqrt(2.0))


def normal_cdf(x: Column) -> Column:
    """Standard normal distribution function Phi(x)."""
    return 0.5 * erfc(-x / math.sqrt(2.0))


# ---------------------------------------------------------------- binomial cutoff

def binomial_cutoff(n: Column, p: Column, level: float = 0.95) -> Column:
    """Smallest k in 0..n with P(X <= k) >= level for X ~ Binomial(n, p).

    The mass is accumulated in log space, log f(k) = log f(k-1) + log((n-k+1)/k) + log(p/(1-p)),
    so large n neither overflows nor loses the small early terms.  Null when n or p is null.
    """
    nd = n.cast("double")
    ks = F.sequence(F.lit(1), n.cast("int"))
    init = F.struct(
        (nd * F.log1p(-p)).alias("logf"),
        F.exp(nd * F.log1p(-p)).alias("cdf"),
        F.when(F.exp(nd * F.log1p(-p)) >= level, F.lit(0)).alias("k"),
    )

    def step(acc: Column, k: Column) -> Column:
        logf = acc["logf"] + F.ln((nd - k + 1) / k) + F.ln(p / (1 - p))
        cdf = acc["cdf"] + F.exp(logf)
        hit = F.when(acc["k"].isNotNull(), acc["k"]).when(cdf >= level, k)
        return F.struct(logf.alias("logf"), cdf.alias("cdf"), hit.alias("k"))

    general = F.aggregate(F.when(n >= 1, ks).otherwise(F.array().cast("array<int>")), init, step,
                          lambda acc: F.coalesce(acc["k"], n.cast("int")))
    return (F.when(n.isNull() | p.isNull() | (n < 0), F.lit(None).cast("int"))
            .when(p <= 0, F.lit(0))
            .when(p >= 1, n.cast("int"))
            .otherwise(general))
