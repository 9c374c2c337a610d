"""P-values and critical values of the t, F and chi-square distributions.

These are evaluated in the JVM, using the incomplete beta and gamma functions from Apache Commons Math, which ships
with Spark. Null arguments produce a null result.
"""

from statistics import NormalDist

from ratingshift.functions.sql import literal

ALPHA = 0.05
MIN_P_VALUE = 2.2e-16
NORMAL_CRITICAL = literal(NormalDist().inv_cdf(1 - ALPHA / 2))

# Above this many degrees of freedom the distributions have converged, and the beta function's argument loses precision.
_MAX_DF = 1e9
_LOG_CRITICAL_BOUND = 256.0
_BISECTION_STEPS = 60


def f_p_value(f_statistic: str, df_effect: str, df_error: str) -> str:
    """Return the upper-tail p-value of the F distribution, floored at ``MIN_P_VALUE``."""
    df = f"IF({df_error} > {_MAX_DF}D, {_MAX_DF}D, {df_error})"
    beta_x = f"try_divide({df}, {df} + ({df_effect}) * ({f_statistic}))"
    return _floor_p_value(
        _call_special_function(
            "Beta", "regularizedBeta", beta_x, f"{df} / 2", f"({df_effect}) / 2"
        )
    )


def t_p_value(t_statistic: str, df: str) -> str:
    """Return the two-sided p-value of Student's t distribution, floored at ``MIN_P_VALUE``."""
    return f_p_value(f"pow({t_statistic}, 2)", "1", df)


def chi_square_p_value(statistic: str, df: str) -> str:
    """Return the upper-tail p-value of the chi-square distribution, floored at ``MIN_P_VALUE``."""
    return _floor_p_value(
        _call_special_function(
            "Gamma", "regularizedGammaQ", f"({df}) / 2", f"({statistic}) / 2"
        )
    )


def t_critical(df: str) -> str:
    """Return the critical t value for a 95% confidence interval. A null ``df`` is treated as infinite."""
    midpoint = f"log_t + {_LOG_CRITICAL_BOUND}D / pow(2, halving)"
    bisect_step = f"(log_t, halving) -> IF({t_p_value(f'exp({midpoint})', df)} > {ALPHA}D, {midpoint}, log_t)"
    return f"IF({df} IS NULL, {NORMAL_CRITICAL}, exp(aggregate(sequence(1, {_BISECTION_STEPS}), 0D, {bisect_step})))"


def _call_special_function(class_name: str, method: str, *arguments: str) -> str:
    # The Java methods take primitives, so nulls are passed as NaN.
    double_args = ", ".join(
        f"coalesce(double({argument}), double('NaN'))" for argument in arguments
    )
    return f"double(java_method('org.apache.commons.math3.special.{class_name}', '{method}', {double_args}))"


def _floor_p_value(p_value: str) -> str:
    return f"nanvl(greatest({p_value}, {literal(MIN_P_VALUE)}), NULL)"
