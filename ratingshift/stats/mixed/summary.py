"""Per-group model fitting: fit a mixed model from sufficient statistics within a task and format the results."""

from collections.abc import Sequence
from functools import cached_property
from itertools import combinations

import numpy as np
import pyarrow as pa

from ratingshift.stats.mixed.coding import ModelSpec, SumCoding, level_grid
from ratingshift.stats.mixed.likelihood import (
    ModelFit,
    Strata,
    fit_at_ratio,
    kenward_roger,
    maximise_likelihood,
    quadratic_forms,
    satterthwaite_df,
)

# ``levels`` lists each factor's levels, and ``cell_means`` holds the prediction for every combination of levels.
# ``fitted`` repeats the predictions for the non-empty cells, keyed by cell id.
SUMMARY_SCHEMA = """struct<
    levels: array<array<string>>,
    participant_var: double,
    residual_var: double,
    reml_criterion: double,
    cell_means: array<double>,
    fitted: map<bigint, double>,
    terms: array<struct<term: string, estimate: double, se: double, df: double, covariances: array<double>>>,
    effects: array<struct<effect: string, chisq: double, df: bigint>>
>"""

MEANS_SCHEMA = "array<struct<factor: string, level: string, estimate: double, se: double, df: double>>"

CONTRASTS_SCHEMA = """array<struct<
    factor: string, given_level: string, means: int, level_a: string, level_b: string,
    mean_a: double, mean_b: double, se: double, df: double
>>"""

DEVIANCES_SCHEMA = "array<struct<npar: bigint, deviance: double>>"


class GroupStatistics:
    """One group's sufficient statistics from ``moments.aggregate_group_moments``. Cells are indexed per group.

    ``ratio`` is the variance ratio of the model's REML fit. If provided, it is reused instead of re-estimated.
    """

    def __init__(
        self,
        size_moments: pa.Array,
        cell_moments: pa.StructArray,
        factors: Sequence[str],
        ratio: float | None = None,
    ) -> None:
        self._ratio = ratio
        self._size_rows = size_moments.to_numpy().reshape(-1, 5)
        self._pairs = cell_moments
        left_ids, right_ids, encoded_levels = (
            cell_moments.field(name).to_numpy(False)
            for name in ("one", "other", "levels")
        )
        is_diagonal = left_ids == right_ids
        self._ids, labels = zip(
            *sorted(
                set(
                    zip(
                        left_ids[is_diagonal].tolist(),
                        encoded_levels[is_diagonal],
                        strict=True,
                    )
                )
            ),
            strict=True
        )
        self._cells = [
            {
                factor: bytes.fromhex(level).decode()
                for factor, level in zip(factors, levels.split(","), strict=False)
            }
            for levels in labels
        ]
        self._levels = {
            factor: sorted({cell[factor] for cell in self._cells}) for factor in factors
        }

    def summary(self, spec: ModelSpec) -> dict:
        """Fit by REML and return a summary matching ``SUMMARY_SCHEMA``. If the fit fails, only ``levels`` is set."""
        coding = SumCoding(spec, self._levels)
        levels = list(self._levels.values())
        fit = self._fit(coding, restricted=True)
        if fit is None:
            return {"levels": levels}
        standard_errors = np.sqrt(np.diag(fit.covariance))
        df = satterthwaite_df(fit, np.eye(len(fit.estimates)))
        return {
            "levels": levels,
            "participant_var": fit.subject_var,
            "residual_var": fit.residual_var,
            "reml_criterion": fit.criterion,
            "cell_means": coding.rows(level_grid(self._levels)) @ fit.estimates,
            "fitted": list(
                zip(self._ids, coding.rows(self._cells) @ fit.estimates, strict=True)
            ),
            "terms": list(
                zip(
                    coding.term_names,
                    fit.estimates,
                    standard_errors,
                    df,
                    fit.covariance,
                    strict=True,
                )
            ),
            "effects": _wald_statistics(fit, coding),
        }

    def marginal_means(
        self, spec: ModelSpec, factors: Sequence[str], max_corrected_rows: float
    ) -> list[tuple] | None:
        """Return the estimated marginal means as ``MEANS_SCHEMA``, or None if the fit fails."""
        coding = SumCoding(spec, self._levels)
        fit = self._fit(coding, restricted=True)
        if fit is None:
            return None
        labels = [
            (factor, level) for factor in factors for level in self._levels[factor]
        ]
        design = coding.rows([{factor: level} for factor, level in labels])
        return _prepend_labels(
            labels,
            design @ fit.estimates,
            *_standard_errors_and_df(fit, design, max_corrected_rows)
        )

    def contrasts(
        self,
        spec: ModelSpec,
        factors: Sequence[str],
        within: str | None,
        max_corrected_rows: float,
    ) -> list[tuple] | None:
        """Return pairwise contrasts as ``CONTRASTS_SCHEMA``, overall or per ``within`` level. None if the fit fails."""
        coding = SumCoding(spec, self._levels)
        fit = self._fit(coding, restricted=True)
        if fit is None:
            return None
        labels, settings_a, settings_b = [], [], []
        for fixed_levels in level_grid(
            {within: self._levels[within]} if within else {}
        ):
            for factor in factors:
                for level_a, level_b in combinations(self._levels[factor], 2):
                    labels.append(
                        (
                            factor,
                            fixed_levels.get(within),
                            len(self._levels[factor]),
                            level_a,
                            level_b,
                        )
                    )
                    settings_a.append({factor: level_a, **fixed_levels})
                    settings_b.append({factor: level_b, **fixed_levels})
        design_a = coding.rows(settings_a)
        design_b = coding.rows(settings_b)
        se_and_df = _standard_errors_and_df(
            fit, design_a - design_b, max_corrected_rows
        )
        return _prepend_labels(
            labels, design_a @ fit.estimates, design_b @ fit.estimates, *se_and_df
        )

    def deviances(self, specs: Sequence[ModelSpec]) -> list[tuple[int, float]] | None:
        """Return each model's maximum likelihood deviance as ``DEVIANCES_SCHEMA``, or None if any fit fails."""
        fits = [
            self._fit(SumCoding(spec, self._levels), restricted=False) for spec in specs
        ]
        return (
            [(len(fit.estimates) + 2, fit.criterion) for fit in fits]
            if all(fits)
            else None
        )

    def _fit(self, coding: SumCoding, restricted: bool) -> ModelFit | None:
        design = coding.rows(self._cells)
        if restricted and self._ratio is not None:
            return fit_at_ratio(self._strata.recoded(design), self._ratio, restricted)
        if np.linalg.matrix_rank(design) < design.shape[1]:
            return None
        return maximise_likelihood(self._strata.recoded(design), restricted)

    @cached_property
    def _strata(self) -> Strata:
        return _build_cell_strata(self._size_rows, self._pairs)


def _build_cell_strata(
    size_moments: np.ndarray, cell_moments: pa.StructArray
) -> Strata:
    """Build cross-product matrices of the cell indicators, ordered by cell hash, followed by the centred response."""
    sizes, subject_counts, means, variances, ss_within = size_moments.T
    size, left_ids, right_ids, products, deviations, summed_means = (
        cell_moments.field(name).to_numpy()
        for name in ("size", "one", "other", "products", "deviations", "means")
    )
    cell_ids = np.unique(left_ids)
    is_diagonal = left_ids == right_ids
    stratum = np.searchsorted(sizes, size)
    row = np.searchsorted(cell_ids, left_ids)
    column = np.searchsorted(cell_ids, right_ids)
    grand_mean = np.average(means, weights=sizes * subject_counts)

    # Between-subject component: every observation is replaced by its subject's mean.
    between = np.zeros((len(sizes), len(cell_ids) + 1, len(cell_ids) + 1))
    between[stratum, row, column] = between[stratum, column, row] = products / size
    # A subject's cell counts sum to their size, so each of these rows sums to its cell's observation count.
    stratum = stratum[is_diagonal]
    row = row[is_diagonal]
    observation_counts = between[stratum, row].sum(axis=1)
    between[stratum, row, -1] = between[stratum, -1, row] = (
        summed_means[is_diagonal] - grand_mean * observation_counts
    )
    between[:, -1, -1] = (
        sizes * subject_counts * (variances + (means - grand_mean) ** 2)
    )

    # Within-subject component: the total minus the between-subject component.
    within = np.diag(np.r_[np.bincount(row, observation_counts), ss_within.sum()])
    within[:-1, :-1] -= between[:, :-1, :-1].sum(axis=0)
    within[:-1, -1] = within[-1, :-1] = np.bincount(row, deviations[is_diagonal])

    dimensions = np.r_[(sizes - 1) @ subject_counts, subject_counts]
    return Strata(
        np.r_[0, sizes], dimensions, np.concatenate([[within], between]), grand_mean
    )


def _wald_statistics(fit: ModelFit, coding: SumCoding) -> list[tuple]:
    statistics = []
    for effect in dict.fromkeys(coding.effect_names):
        term_indices = [
            index for index, name in enumerate(coding.effect_names) if name == effect
        ]
        estimates = fit.estimates[term_indices]
        covariance = fit.covariance[np.ix_(term_indices, term_indices)]
        statistics.append(
            (
                effect,
                estimates @ np.linalg.solve(covariance, estimates),
                len(term_indices),
            )
        )
    return statistics


def _standard_errors_and_df(
    fit: ModelFit, contrasts: np.ndarray, max_corrected_rows: float
) -> tuple[Sequence, Sequence]:
    if fit.strata.dimensions.sum() <= max_corrected_rows:
        return kenward_roger(fit, contrasts)
    return np.sqrt(quadratic_forms(contrasts, fit.covariance)), [None] * len(contrasts)


def _prepend_labels(labels: Sequence[tuple], *columns: Sequence) -> list[tuple]:
    return [(*label, *values) for label, *values in zip(labels, *columns, strict=True)]
