"""Mixed model fitting and result tables."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from ratingshift.functions.distributions import (
    chi_square_p_value,
    t_critical,
    t_p_value,
)
from ratingshift.functions.sql import (
    array,
    with_columns,
    literal,
    aliased_columns,
    quoted,
)
from ratingshift.functions.studentized_range import tukey_p_value
from ratingshift.operators.joins import join_lookup, with_group_value
from ratingshift.sources.scratch import checkpoint_table
from ratingshift.stats.mixed.coding import ModelSpec
from ratingshift.stats.mixed.moments import (
    aggregate_group_moments,
    aggregate_subject_moments,
)
from ratingshift.stats.mixed.summary import (
    CONTRASTS_SCHEMA,
    DEVIANCES_SCHEMA,
    MEANS_SCHEMA,
    SUMMARY_SCHEMA,
    GroupStatistics,
)

_FIT_STATISTICS = (
    "n_rows",
    "n_participants",
    "participant_var",
    "residual_var",
    "reml_criterion",
)


@dataclass(frozen=True)
class MixedModel:
    """A mixed model fitted by REML to each group, using the factor levels observed in that group.

    A group cannot be fitted if its design is rank-deficient or leaves no residual variation within participants.
    Such groups have null estimates in ``fits`` and are omitted from the result tables.

    Attributes:
        spec: The model specification.
        by: The grouping columns.
        observations: The input rows with no missing values in the model's columns.
        subjects: One row per group and subject, as returned by ``moments.aggregate_subject_moments``.
        fits: One row per group, with its sufficient statistics and the fields of ``SUMMARY_SCHEMA``.
    """

    spec: ModelSpec
    by: tuple[str, ...]
    observations: DataFrame
    subjects: DataFrame
    fits: DataFrame

    def checkpointed(self) -> "MixedModel":
        """Checkpoint the subject moments and fits so that multiple result tables share one pass over the data."""
        subjects_df = checkpoint_table(self.subjects)
        # Co-locate each group's subjects; otherwise map-side aggregation is ineffective with many small groups.
        partitioned_df = (
            subjects_df.repartitionByRange(*self.by, self.spec.subject)
            if self.by
            else subjects_df
        )
        return replace(
            self,
            subjects=subjects_df,
            fits=checkpoint_table(_fit_groups(partitioned_df, self.spec, self.by)),
        )

    def coefficients(self) -> DataFrame:
        """Return each fixed effect's estimate and model-based standard error, with the fit statistics."""
        return self._select(
            self._entries("terms"), "term", "estimate", "se", *_FIT_STATISTICS
        )

    def coefficient_tests(self) -> DataFrame:
        """Return a two-sided t-test of each fixed effect, with Satterthwaite's degrees of freedom."""
        terms_df = with_columns(self._entries("terms"), t="estimate / se")
        return self._select(
            terms_df,
            "term",
            "estimate",
            "se",
            "t",
            "df",
            f"{t_p_value('t', 'df')} AS p",
        )

    def estimate_correlations(self) -> DataFrame:
        """Return the upper triangle of the fixed-effect estimates' correlation matrix."""
        covariances_df = self._entries("terms").selectExpr(
            "*", "posexplode(covariances) AS (other, covariance)"
        )
        return self._select(
            covariances_df.where("term < terms[other].term"),
            "term AS term_a",
            "terms[other].term AS term_b",
            "round(covariance / (se * terms[other].se), 4) AS correlation",
        )

    def wald_tests(self) -> DataFrame:
        """Return a type III Wald chi-square test of each effect."""
        p_expr = chi_square_p_value("chisq", "df")
        return self._select(
            self._entries("effects"), "effect", "chisq", "df", f"{p_expr} AS p"
        )

    def marginal_means(
        self, factors: Sequence[str], kenward_roger_rows: float = math.inf
    ) -> DataFrame:
        """Return estimated marginal means with 95% confidence intervals, averaging equally over the other factors.

        Standard errors and ``df`` use the Kenward-Roger method by default. Fits with more than ``kenward_roger_rows``
        rows use model-based standard errors and an infinite ``df`` instead, which is reported as null.
        """
        self._require_factors(factors)
        spec = self.spec
        means_df = self._computed(
            lambda group: group.marginal_means(spec, factors, kenward_roger_rows),
            MEANS_SCHEMA,
        )
        return self._select(
            with_columns(means_df, margin=f"se * {t_critical('df')}"),
            *("factor", "level", "estimate", "se", "df"),
            *("estimate - margin AS ci_low", "estimate + margin AS ci_high"),
        )

    def contrasts(
        self,
        factors: Sequence[str],
        within: str | None = None,
        kenward_roger_rows: float = math.inf,
    ) -> DataFrame:
        """Return Tukey-adjusted pairwise comparisons of each factor's marginal means.

        If ``within`` is set, comparisons are made at each of its levels. It must be the second factor of one of the
        model's interactions. See ``marginal_means`` for ``kenward_roger_rows``.
        """
        self._require_factors(factors)
        if within and not {(factor, within) for factor in factors} <= set(
            self.spec.interactions
        ):
            raise ValueError(
                f"The model has no interaction of {', '.join(factors)} with {within}"
            )
        spec = self.spec
        pairs_df = self._computed(
            lambda group: group.contrasts(spec, factors, within, kenward_roger_rows),
            CONTRASTS_SCHEMA,
        )
        contrasts_df = with_columns(
            pairs_df, estimate="mean_a - mean_b", t="(mean_a - mean_b) / se"
        )
        return self._select(
            contrasts_df.withColumn(
                "p_adj", tukey_p_value("sqrt(2) * abs(t)", "means", "df")
            ),
            *([f"given_level AS {quoted(within)}"] if within else []),
            *(
                "factor",
                "level_a",
                "level_b",
                "mean_a",
                "mean_b",
                "estimate",
                "se",
                "df",
                "t",
                "p_adj",
            ),
        )

    def interaction_test(self, factor_a: str, factor_b: str) -> DataFrame:
        """Run a likelihood-ratio test of the ``additive`` model against one with the two factors' ``interaction``."""
        additive_spec = replace(self.spec, interactions=())
        interaction_spec = replace(self.spec, interactions=((factor_a, factor_b),))
        return self.likelihood_ratio_test(
            additive_spec, interaction_spec, ("additive", "interaction")
        )

    def likelihood_ratio_test(
        self,
        reduced_spec: ModelSpec,
        full_spec: ModelSpec,
        names: tuple[str, str] = ("smaller", "larger"),
    ) -> DataFrame:
        """Compare two nested models that use this model's response and factors, returning one row per ``variant``.

        Both are fitted by maximum likelihood from this model's sufficient statistics, so they use the same rows.
        """
        specs = [reduced_spec, full_spec]
        self._require_factors([*reduced_spec.factors, *full_spec.factors])
        deviances = _apply_group_udf(
            lambda group: group.deviances(specs), DEVIANCES_SCHEMA, self.spec
        )
        variants_df = self.fits.withColumn("variants", deviances).selectExpr(
            "*", "posexplode(variants) AS (step, own)"
        )
        comparison_df = with_columns(
            variants_df,
            chisq="IF(step = 1, greatest(variants[0].deviance - own.deviance, 0), NULL)",
            df="IF(step = 1, own.npar - variants[0].npar, NULL)",
        )
        return self._select(
            comparison_df,
            f"{array(map(literal, names))}[step] AS variant",
            "own.npar",
            "-own.deviance / 2 AS log_lik",
            "own.deviance",
            "own.deviance + 2 * own.npar AS aic",
            "own.deviance + own.npar * ln(n_rows) AS bic",
            *("chisq", "df", f"{chi_square_p_value('chisq', 'df')} AS p"),
        )

    def random_intercepts(self) -> DataFrame:
        """Return each participant's predicted random intercept: their mean marginal residual, shrunk towards zero."""
        residual_sum = "aggregate(cells, 0D, (sum, cell) -> sum + cell.n * (cell.mean - _fit.fitted[cell.id]))"
        scaled_subject_var = "size * _fit.participant_var"
        subjects_df = self._select(
            self._with_fit(self.subjects, rows_per_group="n_participants").where(
                "_fit.residual_var IS NOT NULL"
            ),
            quoted(self.spec.subject),
            "size AS n_rows",
            f"{residual_sum} / size AS mean_residual",
            f"{scaled_subject_var} / ({scaled_subject_var} + _fit.residual_var) AS shrinkage",
        )
        return with_columns(subjects_df, intercept="shrinkage * mean_residual")

    def scaled_residuals(self) -> DataFrame:
        """Return the observations with their conditional ``residual``, divided by the residual standard deviation."""
        join_keys = [*self.by, self.spec.subject]
        fitted_df = self._with_fit(self.observations, rows_per_group="n_rows").where(
            "_fit.residual_var IS NOT NULL"
        )
        marginal_df = fitted_df.select(
            *map(quoted, self.observations.columns),
            *aliased_columns(
                _marginal=f"{quoted(self.spec.response)} - {self._cell_mean()}",
                _scale="sqrt(_fit.residual_var)",
            ),
        )
        intercepts_df = self.random_intercepts().select(
            *join_keys, "intercept", "n_rows"
        )
        joined_df = join_lookup(
            marginal_df, intercepts_df, join_keys, rows_per_key="n_rows"
        )
        return joined_df.selectExpr(
            *map(quoted, self.observations.columns),
            "(_marginal - intercept) / _scale AS residual",
        )

    def predict(self, input_df: DataFrame) -> DataFrame:
        """Add a ``predicted`` column, including the random intercept for participants flagged ``seen_before``.

        The prediction is null if a row has a factor level that was not observed when fitting its group.
        """
        join_keys = [*self.by, self.spec.subject]
        fitted_df = with_columns(
            self._with_fit(input_df), _cell_mean=self._cell_mean()
        ).drop("_fit")
        joined_df = join_lookup(
            fitted_df,
            self.random_intercepts().select(*join_keys, "intercept"),
            join_keys,
            "left",
        )
        return joined_df.selectExpr(
            *map(quoted, input_df.columns),
            "intercept IS NOT NULL AS seen_before",
            "_cell_mean + coalesce(intercept, 0) AS predicted",
        )

    def _select(self, input_df: DataFrame, *columns: str) -> DataFrame:
        return input_df.selectExpr(*map(quoted, self.by), *columns)

    def _entries(self, array_col: str) -> DataFrame:
        return self.fits.selectExpr("*", f"inline({array_col})")

    def _computed(
        self, compute: Callable[[GroupStatistics], object], schema: str
    ) -> DataFrame:
        """Apply ``compute`` to each group's statistics in a UDF and explode the resulting array into rows."""
        entries = _apply_group_udf(
            compute, schema, self.spec, ratio="participant_var / residual_var"
        )
        entries_df = self.fits.select(*self.by, entries.alias("_entries"))
        return self._select(entries_df, "inline(_entries)")

    def _require_factors(self, factors: Sequence[str]) -> None:
        unknown_factors = [
            factor for factor in factors if factor not in self.spec.factors
        ]
        if unknown_factors:
            raise ValueError(f"The model has no factor {', '.join(unknown_factors)}")

    @cached_property
    def _parameters(self) -> DataFrame:
        fit_struct = (
            "struct(levels, cell_means, fitted, participant_var, residual_var) AS _fit"
        )
        return checkpoint_table(
            self._select(self.fits, fit_struct, "n_rows", "n_participants")
        )

    def _with_fit(
        self, input_df: DataFrame, rows_per_group: str | None = None
    ) -> DataFrame:
        return with_group_value(
            input_df, self._parameters, self.by, "_fit", rows_per_group
        )

    def _cell_mean(self) -> str:
        """Return a SQL expression that looks up a row's fixed-effect prediction in ``_fit``."""
        cell_index = "0"
        for factor_index, factor in enumerate(self.spec.factors):
            levels = f"_fit.levels[{factor_index}]"
            position = f"nullif(array_position({levels}, string({quoted(factor)})), 0)"
            cell_index = f"({cell_index}) * array_size({levels}) + {position} - 1"
        return f"get(_fit.cell_means, int({cell_index}))"


def fit_mixed_model(
    input_df: DataFrame, spec: ModelSpec, by: Sequence[str] = ()
) -> MixedModel:
    """Lazily fit a model to each group, dropping rows with missing values in the model's columns."""
    model_cols = [spec.subject, *spec.factors, spec.response]
    observations_df = input_df.select(*by, *model_cols).dropna(subset=model_cols)
    subjects_df = aggregate_subject_moments(observations_df, spec, by)
    return MixedModel(
        spec,
        tuple(by),
        observations_df,
        subjects_df,
        _fit_groups(subjects_df, spec, by),
    )


def _fit_groups(
    subjects_df: DataFrame, spec: ModelSpec, by: Sequence[str]
) -> DataFrame:
    summary = _apply_group_udf(lambda group: group.summary(spec), SUMMARY_SCHEMA, spec)
    return (
        aggregate_group_moments(subjects_df, by)
        .withColumn("_fit", summary)
        .selectExpr("* EXCEPT (_fit)", "_fit.*")
    )


def _apply_group_udf(
    compute: Callable[[GroupStatistics], object],
    schema: str,
    spec: ModelSpec,
    ratio: str = "NULL",
) -> Column:
    def process_batch(
        size_moments: pa.Array, cell_moments: pa.Array, ratios: pa.Array
    ) -> pa.Array:
        groups = (
            GroupStatistics(
                size_stats.values, cell_stats.values, spec.factors, known_ratio
            )
            for size_stats, cell_stats, known_ratio in zip(
                size_moments, cell_moments, ratios.to_pylist(), strict=True
            )
        )
        return pa.array([compute(group) for group in groups], arrow_type)

    result_type = DataType.fromDDL(schema)
    arrow_type = to_arrow_type(result_type)
    # Mark the UDF nondeterministic so Spark does not inline it into every filter on its result and refit the model.
    group_udf = F.arrow_udf(process_batch, result_type).asNondeterministic()
    return group_udf("size_moments", "cell_moments", F.expr(f"double({ratio})"))
