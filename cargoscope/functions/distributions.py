"""Upper-tail probabilities of the chi-square, F, Student t and normal distributions.

Hypothesis tests reduce the data on Spark to a handful of statistics; these
functions turn those statistics into p-values on the driver.  They are plain
scalar functions built on the regularised incomplete gamma and beta functions
(series and continued-fraction evaluations), accurate to about 1e-12 relative.
Upper tails are computed directly so that tiny p-values keep their precision.
"""

from __future__ import annotations

import math
from statistics import NormalDist

_EPS = 1e-16
_TINY = 1e-300
_MAX_ITER = 10000


def _gamma_series(a: float, x: float) -> float:
    """Lower regularised gamma P(a, x) by its power series (x < a + 1)."""
    term = 1.0 / a
    total = term
    ap = a
    for _ in range(_MAX_ITER):
        ap += 1.0
        term *= x / ap
        total += term
        if abs(term) < abs(total) * _EPS:
            break
    return total * math.exp(-x + a * math.log(x) - math.lgamma(a))


def _gamma_cont_frac(a: float, x: float) -> float:
    """Upper regularised gamma Q(a, x) by Lentz's continued fraction (x >= a + 1)."""
    b = x + 1.0 - a
    c = 1.0 / _TINY
    d = 1.0 / b
    h = d
    for i in range(1, _MAX_ITER):
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        if abs(d) < _TINY:
            d = _TINY
        c = b + an / c
        if abs(c) < _TINY:
            c = _TINY
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < _EPS:
            break
    return math.exp(-x + a * math.log(x) - math.lgamma(a)) * h


def gamma_q(a: float, x: float) -> float:
    """Upper regularised incomplete gamma Q(a, x)."""
    if x <= 0:
        return 1.0
    if x < a + 1.0:
        return 1.0 - _gamma_series(a, x)
    return _gamma_cont_frac(a, x)


def _beta_cont_frac(a: float, b: float, x: float) -> float:
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c = 1.0
    d = 1.0 - qab * x / qap
    if abs(d) < _TINY:
        d = _TINY
    d = 1.0 / d
    h = d
    for m in range(1, _MAX_ITER):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        if abs(d) < _TINY:
            d = _TINY
        c = 1.0 + aa / c
        if abs(c) < _TINY:
            c = _TINY
        d = 1.0 / d
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        if abs(d) < _TINY:
            d = _TINY
        c = 1.0 + aa / c
        if abs(c) < _TINY:
            c = _TINY
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < _EPS:
            break
    return h


def beta_i(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta I_x(a, b)."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    log_front = (math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
                 + a * math.log(x) + b * math.log1p(-x))
    if x < (a + 1.0) / (a + b + 2.0):
        return math.exp(log_front) * _beta_cont_frac(a, b, x) / a
    return 1.0 - math.exp(log_front) * _beta_cont_frac(b, a, 1.0 - x) / b


def chi2_sf(x: float | None, df: float | None) -> float | None:
    """P(X > x) for a chi-square variable with df degrees of freedom."""
    if x is None or df is None or df <= 0 or math.isnan(x):
        return None
    if x <= 0:
        return 1.0
    return max(0.0, min(1.0, gamma_q(df / 2.0, x / 2.0)))


def f_sf(f: float | None, df1: float | None, df2: float | None) -> float | None:
    """P(F > f) for an F(df1, df2) variable."""
    if f is None or df1 is None or df2 is None or df1 <= 0 or df2 <= 0 or math.isnan(f):
        return None
    if f <= 0:
        return 1.0
    x = df2 / (df2 + df1 * f)
    return max(0.0, min(1.0, beta_i(df2 / 2.0, df1 / 2.0, x)))


def t_two_sided(t: float | None, df: float | None) -> float | None:
    """P(|T| > |t|) for a Student t variable with df degrees of freedom."""
    if t is None or df is None or df <= 0 or math.isnan(t):
        return None
    if math.isinf(t):
        return 0.0
    x = df / (df + t * t)
    return max(0.0, min(1.0, beta_i(df / 2.0, 0.5, x)))


def t_quantile(p: float, df: float) -> float:
    """The p-quantile of Student t on df degrees of freedom (bisection on the tail)."""
    if p == 0.5:
        return 0.0
    upper = p > 0.5
    target = 2.0 * (1.0 - p) if upper else 2.0 * p  # two-sided tail probability
    lo, hi = 0.0, 1.0
    while t_two_sided(hi, df) > target:
        hi *= 2.0
    for _ in range(200):
        mid = 0.5 * (lo + hi)
        if t_two_sided(mid, df) > target:
            lo = mid
        else:
            hi = mid
    q = 0.5 * (lo + hi)
    return q if upper else -q


def normal_two_sided(z: float | None) -> float | None:
    """P(|Z| > |z|) for a standard normal variable."""
    if z is None or math.isnan(z):
        return None
    return math.erfc(abs(z) / math.sqrt(2.0))


def normal_quantile(p: float) -> float:
    """Inverse standard normal distribution function."""
    return NormalDist().inv_cdf(p)


# Two-sided 95% normal critical value.
Z_975 = normal_quantile(0.975)


def omnibus_z(n: int, skewness: float, excess_kurtosis: float) -> tuple[float, float]:
    """How far population skewness and kurtosis are from a normal sample's, in standard normal units.

    D'Agostino's transform for skewness, Anscombe and Glynn's for kurtosis; needs n >= 8.
    """
    y = skewness * math.sqrt((n + 1) * (n + 3) / (6 * (n - 2)))
    spread = 3 * (n * n + 27 * n - 70) * (n + 1) * (n + 3) / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    w2 = math.sqrt(2 * (spread - 1)) - 1
    skew_z = math.asinh(y / math.sqrt(2 / (w2 - 1))) / math.sqrt(math.log(w2) / 2)

    mean = -6 / (n + 1)
    variance = 24 * n * (n - 2) * (n - 3) / ((n + 1) ** 2 * (n + 3) * (n + 5))
    x = (excess_kurtosis - mean) / math.sqrt(variance)
    third = 6 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9)) * math.sqrt(6 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    a = 6 + 8 / third * (2 / third + math.sqrt(1 + 4 / third ** 2))
    kurtosis_z = (1 - 2 / (9 * a) - math.cbrt((1 - 2 / a) / (1 + x * math.sqrt(2 / (a - 4))))) / math.sqrt(2 / (9 * a))
    return skew_z, kurtosis_z
