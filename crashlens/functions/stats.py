"""Welch's two-sample t-test on aggregated moments.

The moments (count, mean, sample variance) come from a Spark aggregate; only the p-value needs
the Student-t distribution, which Spark lacks. It is computed by a vectorized pandas UDF on the
aggregated rows (one per measure), through the regularized incomplete beta function evaluated
with Lentz's continued fraction (Numerical Recipes, section 6.4).
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from crashlens.functions.shipping import ship_by_value

ship_by_value(__name__)


def _betacf(a: float, b: float, x: float, max_iter: int = 500, eps: float = 1e-15) -> float:
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, max_iter + 1):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < eps:
            break
    return h


def betainc(a: float, b: float, x: float) -> float:
    """Regularized incomplete beta I_x(a, b)."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    ln_front = (math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
                + a * math.log(x) + b * math.log1p(-x))
    front = math.exp(ln_front)
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _betacf(a, b, x) / a
    return 1.0 - front * _betacf(b, a, 1.0 - x) / b


def t_two_sided_p(t: float, df: float) -> float:
    """Two-sided Student-t probability of |T| >= |t| at ``df`` degrees of freedom."""
    if t is None or df is None or math.isnan(t) or math.isnan(df) or df <= 0:
        return float("nan")
    if math.isinf(t):
        return 0.0
    return betainc(df / 2.0, 0.5, df / (df + t * t))


@F.pandas_udf(DoubleType())
def _p_value(t: pd.Series, df: pd.Series) -> pd.Series:
    return pd.Series([None if (pd.isna(a) or pd.isna(b)) else t_two_sided_p(float(a), float(b))
                      for a, b in zip(t, df)], dtype="float64")


def welch_columns(n1: Column, m1: Column, v1: Column, n2: Column, m2: Column,
                  v2: Column) -> tuple[Column, Column, Column]:
    """t, Welch-Satterthwaite df and two-sided p; null with fewer than two values in a group
    or when both variances are zero."""
    a, b = v1 / n1, v2 / n2
    ok = (n1 >= 2) & (n2 >= 2) & ((v1 > 0) | (v2 > 0))
    t = F.when(ok, (m1 - m2) / F.sqrt(a + b))
    df = F.when(ok, F.pow(a + b, 2) / (F.pow(a, 2) / (n1 - 1) + F.pow(b, 2) / (n2 - 1)))
    return t, df, _p_value(t, df)
