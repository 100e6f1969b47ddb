"""Tail probabilities that turn aggregated test statistics into p-values."""

from __future__ import annotations

import math

import numpy as np

_NODES, _WEIGHTS = np.polynomial.legendre.leggauss(128)
# Once the log-density has dropped by this much, the remaining tail is negligible in double precision.
_LOG_DENSITY_CUTOFF = 45


def normal_two_sided_p_value(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))


def chi_square_tail(statistic: float, dof: int) -> float:
    """Return P(X >= statistic), using the finite series for integer degrees of freedom."""
    if dof == 0 or statistic <= 0:
        return 1.0
    half = statistic / 2
    is_odd = dof % 2
    # The terms peak around ``half``; those outside this radius underflow in double precision.
    radius = 40 * math.sqrt(half) + 800
    powers = (
        k + is_odd / 2
        for k in range(max(0, int(half - radius)), min(dof // 2, int(half + radius)))
    )
    series = math.fsum(
        math.exp(p * math.log(half) - half - math.lgamma(p + 1)) for p in powers
    )
    return min(1.0, series + is_odd * math.erfc(math.sqrt(half)))


def f_tail(statistic: float, dof: int) -> float:
    """Return P(F >= statistic) with 1 and ``dof`` degrees of freedom, as in a two-group ANOVA.

    With F = dof * sinh(u)^2, the density of u is proportional to cosh(u)^-dof. This is smooth for any
    ``dof``, so a fixed quadrature rule is accurate to rounding error at any sample size.
    """
    if statistic <= 0:
        return 1.0
    return (
        0.0
        if math.isinf(statistic)
        else min(1.0, _integrate_tail(statistic / dof, dof) / _integrate_tail(0.0, dof))
    )


def _integrate_tail(sinh_squared: float, dof: int) -> float:
    growth = math.expm1(2 * _LOG_DENSITY_CUTOFF / dof)
    start, end = (
        math.asinh(math.sqrt(sinh_squared + offset))
        for offset in (0, growth * (1 + sinh_squared))
    )
    points = start + (end - start) * (_NODES + 1) / 2
    return (end - start) * float(
        _WEIGHTS @ np.exp(-dof / 2 * np.log1p(np.sinh(points) ** 2))
    )
