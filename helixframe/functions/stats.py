"""Statistical helpers: multiple-testing control as windows, distribution tails as pandas UDFs.

Spark SQL has no error function, incomplete beta or log-gamma, so the tail
probabilities run as Arrow-batched pandas UDFs over numpy; everything else
(means, variances, ranks, BH) stays in native expressions.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

try:
    from pyspark import cloudpickle as _cloudpickle
except ImportError:
    _cloudpickle = None


def ship_by_value(module_name: str) -> None:
    """Pickle a module's UDFs by value, so executors need not have the package installed."""
    if _cloudpickle is not None and hasattr(_cloudpickle, "register_pickle_by_value"):
        _cloudpickle.register_pickle_by_value(sys.modules[module_name])

_LGAMMA = np.vectorize(math.lgamma, otypes=[float])
_ERFC = np.vectorize(math.erfc, otypes=[float])


def _betacf(a: np.ndarray, b: np.ndarray, x: np.ndarray, iters: int = 300) -> np.ndarray:
    """Continued fraction of the incomplete beta function (modified Lentz), vectorised."""
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c = np.ones_like(x)
    d = 1.0 - qab * x / qap
    d = np.where(np.abs(d) < tiny, tiny, d)
    d = 1.0 / d
    h = d.copy()
    done = np.zeros_like(x, dtype=bool)
    for m in range(1, iters + 1):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = np.where(np.abs(d) < tiny, tiny, d)
        c = 1.0 + aa / c
        c = np.where(np.abs(c) < tiny, tiny, c)
        d = 1.0 / d
        h = np.where(done, h, h * d * c)
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = np.where(np.abs(d) < tiny, tiny, d)
        c = 1.0 + aa / c
        c = np.where(np.abs(c) < tiny, tiny, c)
        d = 1.0 / d
        delta = d * c
        h = np.where(done, h, h * delta)
        done = done | (np.abs(delta - 1.0) < 3e-16)
        if done.all():
            break
    return h


def betainc(a: np.ndarray, b: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Regularised incomplete beta I_x(a, b) for arrays."""
    a, b, x = (np.asarray(v, dtype=float) for v in (a, b, x))
    out = np.full(x.shape, np.nan)
    ok = np.isfinite(a) & np.isfinite(b) & np.isfinite(x) & (a > 0) & (b > 0)
    out[ok & (x <= 0)] = 0.0
    out[ok & (x >= 1)] = 1.0
    mid = ok & (x > 0) & (x < 1)
    if mid.any():
        am, bm, xm = a[mid], b[mid], x[mid]
        lbt = _LGAMMA(am + bm) - _LGAMMA(am) - _LGAMMA(bm) + am * np.log(xm) + bm * np.log1p(-xm)
        bt = np.exp(lbt)
        direct = xm < (am + 1.0) / (am + bm + 2.0)
        res = np.empty_like(xm)
        if direct.any():
            res[direct] = bt[direct] * _betacf(am[direct], bm[direct], xm[direct]) / am[direct]
        if (~direct).any():
            r = ~direct
            res[r] = 1.0 - bt[r] * _betacf(bm[r], am[r], 1.0 - xm[r]) / bm[r]
        out[mid] = res
    return out


def t_two_sided_p(t: np.ndarray, df: np.ndarray) -> np.ndarray:
    """Two-sided Student t tail: I_{df/(df+t^2)}(df/2, 1/2)."""
    t, df = np.asarray(t, dtype=float), np.asarray(df, dtype=float)
    x = df / (df + t * t)
    return betainc(df / 2.0, np.full_like(df, 0.5), x)


def normal_two_sided_p(z: np.ndarray) -> np.ndarray:
    z = np.asarray(z, dtype=float)
    out = np.full(z.shape, np.nan)
    ok = np.isfinite(z)
    if ok.any():
        out[ok] = _ERFC(np.abs(z[ok]) / math.sqrt(2.0))
    return out


def trigamma(x: np.ndarray) -> np.ndarray:
    """The second derivative of ln Γ, for arrays."""
    x = np.asarray(x, dtype=float).copy()
    out = np.zeros_like(x)
    ok = np.isfinite(x) & (x > 0)
    out[~ok] = np.nan
    xx = x[ok]
    acc = np.zeros_like(xx)
    while True:
        small = xx < 6
        if not small.any():
            break
        acc[small] += 1.0 / (xx[small] ** 2)
        xx[small] += 1.0
    f = 1.0 / (xx * xx)
    acc += 1 / xx + f / 2 + f / xx * (1 / 6 - f * (1 / 30 - f * (1 / 42 - f / 30)))
    out[ok] = acc
    return out


def hypergeom_upper_tail(k: np.ndarray, N: np.ndarray, K: np.ndarray, n: np.ndarray) -> np.ndarray:
    """P(X >= k) for X ~ Hypergeometric(population N, successes K, draws n), in log space."""
    k, N, K, n = (np.asarray(v, dtype=float) for v in (k, N, K, n))
    out = np.full(k.shape, np.nan)
    for i in range(len(k)):
        ki, Ni, Ki, ni = k[i], N[i], K[i], n[i]
        if not (np.isfinite(ki) and np.isfinite(Ni) and np.isfinite(Ki) and np.isfinite(ni)):
            continue
        lo, hi = max(ki, 0.0, ni - (Ni - Ki)), min(Ki, ni)
        if lo > hi:
            out[i] = 0.0 if ki > hi else 1.0
            continue
        if ki <= max(0.0, ni - (Ni - Ki)):
            out[i] = 1.0
            continue
        xs = np.arange(lo, hi + 1.0)
        lc = (_LGAMMA(Ki + 1) - _LGAMMA(xs + 1) - _LGAMMA(Ki - xs + 1)
              + _LGAMMA(Ni - Ki + 1) - _LGAMMA(ni - xs + 1) - _LGAMMA(Ni - Ki - ni + xs + 1)
              - (math.lgamma(Ni + 1) - math.lgamma(ni + 1) - math.lgamma(Ni - ni + 1)))
        mx = lc.max()
        out[i] = min(1.0, float(np.exp(mx) * np.exp(lc - mx).sum()))
    return out


@F.pandas_udf(DoubleType())
def t_pvalue(t: pd.Series, df: pd.Series) -> pd.Series:
    """Two-sided p-value of a t statistic with ``df`` degrees of freedom."""
    return pd.Series(t_two_sided_p(t.to_numpy(dtype=float, na_value=np.nan),
                                   df.to_numpy(dtype=float, na_value=np.nan)))


@F.pandas_udf(DoubleType())
def normal_pvalue(z: pd.Series) -> pd.Series:
    """Two-sided p-value of a standard normal statistic."""
    return pd.Series(normal_two_sided_p(z.to_numpy(dtype=float, na_value=np.nan)))


@F.pandas_udf(DoubleType())
def hypergeom_pvalue(k: pd.Series, N: pd.Series, K: pd.Series, n: pd.Series) -> pd.Series:
    """Upper tail P(X >= k) of the hypergeometric distribution."""
    arrs = [s.to_numpy(dtype=float, na_value=np.nan) for s in (k, N, K, n)]
    return pd.Series(hypergeom_upper_tail(*arrs))


def nan_to_null(c) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def bh_adjust(df: DataFrame, p: str, by: list[str], out: str = "q") -> DataFrame:
    """Benjamini–Hochberg q-values of column ``p`` within groups ``by``.

    Ties share the largest rank; null p-values are excluded from the count and
    get a null q.  All windows go from the largest p-value down, so a group is
    sorted once.
    """
    pc = F.col(p)
    down = Window.partitionBy(*by).orderBy(pc.desc_nulls_last())
    m = F.count(pc).over(down.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    r = m + 1 - F.rank().over(down)
    tmp = df.withColumn("_bh", F.when(pc.isNotNull(), pc * m / r))
    run = F.min("_bh").over(down.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    return tmp.withColumn(out, F.when(pc.isNotNull(), F.least(run, F.lit(1.0)))).drop("_bh")


def welch(m1, v1, n1, m2, v2, n2) -> tuple[Column, Column]:
    """Welch t statistic and Welch–Satterthwaite degrees of freedom (null when undefined)."""
    a = F.try_divide(v1, n1)
    b = F.try_divide(v2, n2)
    se2 = a + b
    t = F.when(se2 > 0, (m1 - m2) / F.sqrt(se2))
    dof_den = F.try_divide(a * a, n1 - 1) + F.try_divide(b * b, n2 - 1)
    dof = F.when(dof_den > 0, se2 * se2 / dof_den)
    return t, dof


def sample_variance(s, ss, n) -> Column:
    """Sample variance from sum, sum of squares and count (n − 1 denominator)."""
    return F.when(n > 1, F.greatest((ss - s * s / n) / (n - 1), F.lit(0.0)))


def average_rank(df: DataFrame, keys: list[str], value: str, out: str = "rank", buckets: int = 64) -> DataFrame:
    """Adds ``out``: the 1-based rank of ``value`` within ``keys``, ties sharing their mean position.

    Exact, but no task sorts a whole group: each group's values are cut into
    value ranges at approximate quantiles, ranges are counted and prefix-summed
    (a few rows per group), and only values inside one range are sorted
    together.  Equal values always fall in the same range, so ties stay whole.
    """
    fractions = [i / buckets for i in range(1, buckets)]
    bounds = df.groupBy(*keys).agg(F.percentile_approx(value, fractions, 10000).alias("_bounds"))
    v = F.col(value)
    x = df.join(bounds, keys).withColumn("_range", F.size(F.filter("_bounds", lambda b: b < v))).drop("_bounds")
    sizes = x.groupBy(*keys, "_range").agg(F.count("*").alias("_n"))
    before = F.sum("_n").over(Window.partitionBy(*keys).orderBy("_range")
                              .rowsBetween(Window.unboundedPreceding, -1))
    sizes = sizes.select(*keys, "_range", F.coalesce(before, F.lit(0)).alias("_before"))
    x = x.join(sizes, [*keys, "_range"])
    inside = Window.partitionBy(*keys, "_range").orderBy(value)
    ties = Window.partitionBy(*keys, "_range", value)
    r = F.col("_before") + F.rank().over(inside) + (F.count("*").over(ties) - 1) / 2.0
    return x.withColumn(out, r).drop("_range", "_before")


ship_by_value(__name__)
