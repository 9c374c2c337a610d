"""SQL expression builders for aggregates with explicit null handling and floating-point tolerance."""

from collections.abc import Iterable

DECIMALS = 9
_NOISE_VARIANCE = 1e-22


def round_off_noise(value: str) -> str:
    """Round off floating-point error so equivalent sums (e.g. of thirds) compare equal and -0.0 becomes 0.0."""
    return f"round({value}, {DECIMALS})"


def has_variance(variance: str, magnitude: str) -> str:
    """Check whether the variance exceeds the floating-point noise floor for values of the given magnitude."""
    return f"({variance} > {_NOISE_VARIANCE} * (1 + pow({magnitude}, 2)))"


def strict_sum(value: str) -> str:
    """Compute the group sum, or null if any value is null."""
    return f"IF(count({value}) = count(*), sum({value}), NULL)"


def strict_mean(value: str) -> str:
    """Compute the group mean, or null if any value is null."""
    return f"IF(count({value}) = count(*), avg({value}), NULL)"


def standard_error(value: str) -> str:
    """Compute the standard error of the group mean, or null for a single value."""
    return f"try_divide(stddev_samp({value}), sqrt(count({value})))"


def weighted_mean(value: str, weight: str) -> str:
    """Compute the weighted mean of non-null values, using ``weight`` as a frequency weight."""
    return f"sum({weight} * {value}) / sum(IF({value} IS NULL, NULL, {weight}))"


def weighted_sum_of_squares(value: str, weight: str) -> str:
    """Compute the weighted sum of squared deviations from the weighted mean.

    Uses covariances so the result is exactly 0 when all values are equal.
    """
    covariance = f"covar_pop({weight}, {value})"
    weighted_mean_expr = f"avg({value}) + {covariance} / regr_avgx({value}, {weight})"
    return f"abs(count({value}) * (covar_pop({weight} * {value}, {value}) - {covariance} * ({weighted_mean_expr})))"


def row_sum(values: Iterable[str], skip_nulls: bool = False) -> str:
    """Sum expressions row-wise, from left to right. Nulls propagate, or count as 0 if ``skip_nulls`` is set."""
    return (
        "("
        + " + ".join(
            f"coalesce({value}, 0)" if skip_nulls else value for value in values
        )
        + ")"
    )


def row_mean(values: Iterable[str]) -> str:
    """Compute the row-wise mean of non-null expressions, or null if all are null."""
    values = list(values)
    non_null_count = row_sum(f"int({value} IS NOT NULL)" for value in values)
    return f"coalesce({row_sum(values)} / {len(values)}, try_divide({row_sum(values, skip_nulls=True)}, {non_null_count}))"
