"""Tukey-adjusted p-values and critical values.

The studentised range distribution is not available in the JVM, so both functions are pandas UDFs. They run on one
row per contrast, never on raw observations.
"""

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from ratingshift.functions.distributions import ALPHA

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MIN_ADJUSTED_P_VALUE = 0.0001

_MAX_RANGE_WIDTH = 16.0
_INFINITE_DF = 1e15


def tukey_p_value(q: str, means: str, df: str) -> Column:
    """Return the upper-tail p-value at ``q``, floored at ``MIN_ADJUSTED_P_VALUE``. A null ``df`` means infinite."""
    return F.pandas_udf(_p_values, DoubleType())(
        F.expr(q), F.expr(means), F.expr(f"double({df})")
    )


def tukey_critical(means: str, df: str) -> Column:
    """Return the 95th percentile of the studentised range distribution."""
    return F.pandas_udf(_critical_values, DoubleType())(
        F.expr(means), F.expr(f"double({df})")
    )


def _p_values(q: pd.Series, means: pd.Series, df: pd.Series) -> pd.Series:
    q = q.to_numpy(float)
    df = df.fillna(_INFINITE_DF).to_numpy()
    p_values = np.full(len(q), np.nan)
    for n_means, indices in means.groupby(means).indices.items():
        p_values[indices] = _studentized_tail(
            _approximate_range_tail(n_means), q[indices], df[indices]
        )
    return pd.Series(p_values.clip(MIN_ADJUSTED_P_VALUE, 1))


def _critical_values(means: pd.Series, df: pd.Series) -> pd.Series:
    df = df.fillna(_INFINITE_DF).to_numpy()
    critical_values = np.full(len(df), np.nan)
    for n_means, indices in means.groupby(means).indices.items():
        range_tail = _approximate_range_tail(n_means)
        distinct_df, inverse_indices = np.unique(df[indices], return_inverse=True)
        log_q = np.zeros(len(distinct_df))
        for step in 4.0 / 2.0 ** np.arange(44):
            log_q += step * (
                _studentized_tail(range_tail, np.exp(log_q + step), distinct_df) > ALPHA
            )
        critical_values[indices] = np.exp(log_q)[inverse_indices]
    return pd.Series(critical_values)


def _approximate_range_tail(means: int) -> np.polynomial.Chebyshev:
    """Fit a Chebyshev approximation to the survival function of the range of ``means`` standard normal samples."""
    normal_cdf = np.vectorize(lambda z: math.erfc(-z / math.sqrt(2)) / 2)
    z_min, step = np.linspace(-8.5, 8.5, 171, retstep=True)
    weights = means * step * np.exp(-(z_min**2) / 2) / math.sqrt(2 * math.pi)

    def tail_probability(width: np.ndarray) -> np.ndarray:
        return (
            1
            - (normal_cdf(z_min + width[:, None]) - normal_cdf(z_min)) ** (means - 1)
            @ weights
        )

    return np.polynomial.Chebyshev.interpolate(
        tail_probability, 96, domain=[0, _MAX_RANGE_WIDTH]
    )


def _studentized_tail(
    range_tail: np.polynomial.Chebyshev, q: np.ndarray, df: np.ndarray
) -> np.ndarray:
    """Integrate the range's tail probability over the sample standard deviation, on a sinh-spaced log-scale grid."""
    scale, cutoff = np.sqrt(0.5 / df), 30 / df
    lower = -np.sqrt(cutoff) - cutoff
    upper = np.log1p(2 * np.sqrt(cutoff) + 2 * cutoff) / 2
    grid = np.linspace(np.arcsinh(lower / scale), np.arcsinh(upper / scale), 128)
    log_sd = scale * np.sinh(grid)
    weights = np.cosh(grid) * np.exp(df * (log_sd - np.expm1(2 * log_sd) / 2))
    return np.average(
        range_tail(np.minimum(q * np.exp(log_sd), _MAX_RANGE_WIDTH)),
        axis=0,
        weights=weights,
    )
