"""Random-intercept likelihood and small-sample corrections, computed from cross-products.

The covariance matrix of the observations has one within-subject eigenvalue, the residual variance, and one
between-subject eigenvalue per subject size ``m``, which adds ``m`` times the subject variance. Each eigenspace is a
*stratum*. Expressions involving this matrix reduce to weighted sums of the per-stratum cross-products of the design
matrix and response.

See Patterson and Thompson (1971) for REML, Giesbrecht and Burns (1985) for Satterthwaite's degrees of freedom,
and Kenward and Roger (1997).
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

_RELATIVE_TOLERANCE = 1e-11
_VARIANCE_NOISE_FLOOR = 1e-22
_MAX_VARIANCE_RATIO = 1e12


class Strata(NamedTuple):
    """Sufficient statistics for one group.

    Attributes:
        sizes: Rows per subject in each stratum; 0 for the first (within-subject) stratum.
        dimensions: The dimension of each stratum. These sum to the row count.
        products: Per-stratum cross-product matrices of the design columns followed by the centred response.
        centre: The mean response.
    """

    sizes: np.ndarray
    dimensions: np.ndarray
    products: np.ndarray
    centre: float

    def recoded(self, design: np.ndarray) -> "Strata":
        """Transform the cross-products from cell indicators to the columns of ``design`` (one row per cell)."""
        transform = np.zeros((design.shape[0] + 1, design.shape[1] + 1))
        transform[:-1, :-1], transform[-1, -1] = design, 1
        return self._replace(products=transform.T @ self.products @ transform)

    def weighted(self, weights: np.ndarray) -> np.ndarray:
        """Return the weighted sum of the cross-products. The last axis of ``weights`` indexes the strata."""
        return (weights @ self.products.reshape(len(self.sizes), -1)).reshape(
            weights.shape[:-1] + self.products.shape[1:]
        )


class ModelFit(NamedTuple):
    """Estimates at the optimum. ``criterion`` is -2 times the ML or REML log-likelihood."""

    strata: Strata
    estimates: np.ndarray
    covariance: np.ndarray
    subject_var: float
    residual_var: float
    criterion: float


class _LikelihoodProfile(NamedTuple):
    criterion: np.ndarray
    estimates: np.ndarray
    unscaled_covariance: np.ndarray
    residual_var: np.ndarray


def maximise_likelihood(strata: Strata, restricted: bool) -> ModelFit | None:
    """Fit a full-rank design with the intercept first. Return ``None`` if the within-subject fit is exact."""
    n_rows = strata.dimensions.sum()
    n_subjects = strata.dimensions[1:].sum()
    within_products = strata.products[0]
    eigenvalues, eigenvectors = np.linalg.eigh(within_products[:-1, :-1])
    is_nonzero = eigenvalues > _RELATIVE_TOLERANCE * n_rows
    residual_ss = within_products[-1, -1] - np.sum(
        (within_products[-1, :-1] @ eigenvectors[:, is_nonzero]) ** 2
        / eigenvalues[is_nonzero]
    )
    tolerance = _RELATIVE_TOLERANCE * strata.products[
        :, -1, -1
    ].sum() + _VARIANCE_NOISE_FLOOR * n_rows * (1 + strata.centre**2)
    if residual_ss <= tolerance:
        return None
    # The subject variance is unidentifiable if the fixed effects absorb every subject's mean.
    ratio = (
        _find_optimal_ratio(strata, restricted)
        if n_subjects > np.sum(~is_nonzero)
        else 0.0
    )
    return fit_at_ratio(strata, ratio, restricted)


def fit_at_ratio(strata: Strata, ratio: float, restricted: bool) -> ModelFit:
    """Fit a full-rank design at a known ratio of subject variance to residual variance."""
    profile = _LikelihoodProfile(
        *(
            values[0]
            for values in _profile_likelihood(strata, np.array([ratio]), restricted)
        )
    )
    estimates = np.r_[profile.estimates[0] + strata.centre, profile.estimates[1:]]
    covariance = profile.residual_var * profile.unscaled_covariance
    return ModelFit(
        strata,
        estimates,
        covariance,
        ratio * profile.residual_var,
        profile.residual_var,
        profile.criterion,
    )


def satterthwaite_df(fit: ModelFit, contrasts: np.ndarray) -> np.ndarray:
    """Return each contrast's degrees of freedom, using the observed REML information of the variance components."""
    if fit.subject_var == 0:
        return np.full(len(contrasts), fit.strata.dimensions.sum() - len(fit.estimates))
    first_order, second_order, expected_info = _variance_sensitivities(fit)
    residual_coefs = np.r_[fit.strata.centre - fit.estimates[0], -fit.estimates[1:], 1]
    cross_derivatives = (first_order @ residual_coefs)[:, :-1]
    observed_info = (
        second_order @ residual_coefs @ residual_coefs
        - cross_derivatives @ fit.covariance @ cross_derivatives.T
        - expected_info
    )
    return _moment_matched_df(
        fit, contrasts, first_order[:, :-1, :-1], _invert_information(observed_info)
    )


def kenward_roger(
    fit: ModelFit, contrasts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each contrast's adjusted standard error and degrees of freedom, using the expected information."""
    first_order, second_order, expected_info = _variance_sensitivities(fit)
    first_order = first_order[:, :-1, :-1]
    second_order = second_order[..., :-1, :-1]
    inverse_info = _invert_information(expected_info)
    bias = np.tensordot(
        inverse_info,
        second_order - first_order[:, None] @ fit.covariance @ first_order,
        2,
    )
    adjusted_cov = fit.covariance + 2 * fit.covariance @ bias @ fit.covariance
    return np.sqrt(quadratic_forms(contrasts, adjusted_cov)), _moment_matched_df(
        fit, contrasts, first_order, inverse_info
    )


def quadratic_forms(vectors: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Return ``v' M v`` for each row ``v``."""
    return np.sum(vectors @ matrix * vectors, axis=-1)


def _profile_likelihood(
    strata: Strata, ratios: np.ndarray, restricted: bool
) -> _LikelihoodProfile:
    """Evaluate the profile likelihood at each ratio of subject variance to residual variance."""
    inflation = 1 + ratios[:, None] * strata.sizes
    products = strata.weighted(1 / inflation)
    inverse = np.linalg.inv(products[:, :-1, :-1])
    estimates = np.einsum("rij,rj->ri", inverse, products[:, :-1, -1])
    residual_coefs = np.hstack([-estimates, np.ones((len(ratios), 1))])
    dof = strata.dimensions.sum() - (estimates.shape[1] if restricted else 0)
    residual_var = (
        np.einsum("ri,rij,rj->r", residual_coefs, products, residual_coefs) / dof
    )
    criterion = np.log(inflation) @ strata.dimensions + dof * (
        1 + np.log(2 * np.pi * residual_var)
    )
    if restricted:
        criterion += np.linalg.slogdet(products[:, :-1, :-1]).logabsdet
    return _LikelihoodProfile(criterion, estimates, inverse, residual_var)


def _criterion_derivative(
    strata: Strata, restricted: bool
) -> Callable[[np.ndarray | float], np.ndarray]:
    """Return the vectorised derivative of the profiled criterion. Root finding needs only this derivative."""
    sizes = strata.sizes
    dimensions = strata.dimensions
    dof = dimensions.sum() - (strata.products.shape[1] - 1 if restricted else 0)

    def derivative(ratios: np.ndarray | float) -> np.ndarray:
        weights = 1 / (1 + np.multiply.outer(ratios, sizes))
        log_derivatives = sizes * weights
        products = strata.weighted(weights)
        neg_products_grad = strata.weighted(log_derivatives * weights)
        inverse = np.linalg.inv(products[..., :-1, :-1])
        residual_coefs = products[..., -1:].copy()
        residual_coefs[..., :-1, :], residual_coefs[..., -1, :] = (
            inverse @ residual_coefs[..., :-1, :],
            -1,
        )
        neg_log_rss_grad = (residual_coefs.mT @ neg_products_grad @ residual_coefs) / (
            residual_coefs.mT @ products @ residual_coefs
        )
        gradient = log_derivatives @ dimensions - dof * neg_log_rss_grad[..., 0, 0]
        return (
            gradient - (inverse * neg_products_grad[..., :-1, :-1]).sum((-2, -1))
            if restricted
            else gradient
        )

    return derivative


def _find_optimal_ratio(strata: Strata, restricted: bool) -> float:
    """Search a wide grid of ratios for local optima and return the best. Unbalanced data can have several."""
    derivative = _criterion_derivative(strata, restricted)
    grid = np.r_[0, 3.0 ** np.arange(-9, 7)]
    slopes = derivative(grid)
    while slopes[-1] < 0 and grid[-1] < _MAX_VARIANCE_RATIO:
        grid = np.r_[grid, 3 * grid[-1]]
        slopes = np.r_[slopes, derivative(grid[-1])]
    bracket_starts = np.flatnonzero((slopes[:-1] < 0) & (slopes[1:] >= 0))
    candidates = np.array(
        [
            0,
            grid[-1],
            *(
                _find_root(derivative, *grid[i : i + 2], *slopes[i : i + 2])
                for i in bracket_starts
            ),
        ]
    )
    optima = candidates[
        np.r_[slopes[0] >= 0, slopes[-1] < 0, np.ones(len(bracket_starts), bool)]
    ]
    return (
        optima[0]
        if len(optima) == 1
        else optima[
            np.argmin(_profile_likelihood(strata, optima, restricted).criterion)
        ]
    )


def _find_root(
    function: Callable[[float], np.ndarray],
    old: float,
    new: float,
    f_old: float,
    f_new: float,
) -> float:
    """Find a bracketed root using the Pegasus variant of regula falsi."""
    for _ in range(100):
        step = f_new * (new - old) / (f_old - f_new)
        if abs(step) <= 1e-12 * new:
            break
        f_next = function(new + step)
        old, f_old = (
            (new, f_new)
            if f_next * f_new < 0
            else (old, f_old * f_new / (f_new + f_next))
        )
        new, f_new = new + step, f_next
    return new


def _variance_sensitivities(fit: ModelFit) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the weighted cross-products' first- and second-order derivative terms, and the expected information.

    All three are with respect to the two variance components.
    """
    strata = fit.strata
    eigenvalues = fit.residual_var + strata.sizes * fit.subject_var
    log_derivatives = np.stack([np.ones_like(strata.sizes), strata.sizes]) / eigenvalues
    derivative_products = log_derivatives[:, None] * log_derivatives
    first_order = strata.weighted(log_derivatives / eigenvalues)
    second_order = strata.weighted(derivative_products / eigenvalues)
    leverage = fit.covariance @ first_order[:, :-1, :-1]
    expected_info = (
        derivative_products @ strata.dimensions
        + np.einsum("jab,kba->jk", leverage, leverage)
    ) / 2
    return (
        first_order,
        second_order,
        expected_info
        - np.einsum("ab,jkba->jk", fit.covariance, second_order[..., :-1, :-1]),
    )


def _moment_matched_df(
    fit: ModelFit, contrasts: np.ndarray, first: np.ndarray, inverse_info: np.ndarray
) -> np.ndarray:
    """Return degrees of freedom by moment-matching each contrast's estimated variance to a chi-square distribution."""
    gradients = quadratic_forms(contrasts @ fit.covariance, first).T
    return (
        2
        * quadratic_forms(contrasts, fit.covariance) ** 2
        / quadratic_forms(gradients, inverse_info)
    )


def _invert_information(information: np.ndarray) -> np.ndarray:
    """Invert the information matrix, allowing for variance components that differ in scale or are unidentifiable."""
    scale = np.sqrt(np.abs(np.diag(information))) + np.finfo(float).tiny ** 0.25
    return np.linalg.pinv(
        information / np.outer(scale, scale), hermitian=True
    ) / np.outer(scale, scale)
