"""Experiment 2 analysis: differences in trust and trust change between dogs, robots and people."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from ratingshift.functions.aggregates import (
    round_off_noise,
    standard_error,
    weighted_mean,
    weighted_sum_of_squares,
)
from ratingshift.functions.sql import (
    array,
    level_position,
    literal,
    aliased_columns,
    is_in,
    quoted,
    relabel,
    struct,
)
from ratingshift.operators.reshape import union_with_label
from ratingshift.operators.summaries import (
    count_frequencies,
    mean_and_sd,
    pooled_mean_and_sd,
    with_error_bars,
    round_columns,
)
from ratingshift.operators.totals import (
    TOTAL_COLUMNS,
    deduplicate_values_per_key,
    participant_profile,
    sum_by_key_with_attribute,
    summed_scores,
)
from ratingshift.plans.analysis import (
    STUDY_KENWARD_ROGER_ROWS,
    TESTED_TOTALS,
    Analysis,
    shared,
)
from ratingshift.sources.scratch import checkpoint_table
from ratingshift.stats.anova import OneWayAnova, one_way_anova
from ratingshift.stats.correlation import build_covariate_pairs, spearman_test
from ratingshift.stats.mixed import ModelSpec, fit_mixed_model
from ratingshift.stats.repeated import (
    RepeatedMeasures,
    WithinSubjectTest,
    repeated_measures,
)
from ratingshift.studies import (
    AGENTS,
    DIRECTIONS,
    EXP2,
    EXP2_BASELINE_TOTAL_SUBSCALES,
    EXP2_FINAL_TOTAL_SUBSCALES,
    EXP2_SOCIAL_CLASS_OF_STORY,
)

# Only participants who rated one of these agents were asked about their experience and knowledge.
SELF_RATED_AGENTS = ("dog", "robot")
SELF_RATINGS = ("experience", "knowledge")

ORDER_TESTS = (
    WithinSubjectTest("scenario_order", EXP2.positions, "change_score"),
    WithinSubjectTest("scenario_order", EXP2.positions, "baseline_score"),
)

_AGENT_PAIR_RENAMES = {"level_a": "agent_a", "level_b": "agent_b"}
_AGENT_POSITION_EXPR = f"{level_position('agent', AGENTS)} AS agent_position"


class Exp2Analysis(Analysis):
    """Result tables for experiment 2, computed over the full dataset or per group (e.g. per site)."""

    TOTAL_MODEL = ModelSpec("magnitude_change_score", ("push_direction", "agent"))
    SUBSCALE_MODEL = ModelSpec(
        "change_magnitude",
        ("agent", "measured_dimension"),
        interactions=(("agent", "measured_dimension"),),
    )

    def summed_scores(
        self, baseline_subscales: Sequence[str] = EXP2_BASELINE_TOTAL_SUBSCALES
    ) -> DataFrame:
        """Return total scores per story, using the given subscales for the baseline total."""
        id_columns = ("participant_id", *dict.fromkeys(["site_id", *self.by]))
        condition_columns = [
            column
            for column in ("agent", "push_direction", "scenario_order")
            if column not in id_columns
        ]
        totals = summed_scores(
            self.stories,
            baseline_subscales,
            EXP2_FINAL_TOTAL_SUBSCALES,
            EXP2_SOCIAL_CLASS_OF_STORY,
            [*id_columns[1:], *condition_columns],
        )
        return totals.select(
            *id_columns,
            "scenario",
            "scenario_num",
            "social_scenario",
            *condition_columns,
            *TOTAL_COLUMNS,
        )

    @shared
    def totals(self) -> DataFrame:
        """Story totals as defined by the study, excluding the transparent subscale at baseline."""
        return self.summed_scores()

    @shared
    def profiles(self) -> DataFrame:
        """The agent, self-ratings and mean totals of each participant who did not rate a person."""
        covariates = self.stories.select(*self.by, "participant_id", *SELF_RATINGS)
        return participant_profile(
            self.totals.filter("agent <> 'person'"),
            covariates,
            self.by,
            condition="agent",
        )

    @shared
    def mean_baselines(self) -> DataFrame:
        """Each participant's mean baseline total, with one row per agent they rated."""
        sums = sum_by_key_with_attribute(
            self.totals, [*self.by, "participant_id"], "agent", ["baseline_score"]
        )
        return sums.select(
            *self.by,
            "agent",
            *aliased_columns(baseline_score="baseline_score / n_rows"),
        )

    @shared
    def agent_comparison(self) -> OneWayAnova:
        """One-way ANOVA of mean baseline totals by agent."""
        return one_way_anova(self.mean_baselines, "baseline_score", "agent", self.by)

    @shared
    def order_tests(self) -> RepeatedMeasures:
        """Repeated-measures tests of presentation order."""
        return repeated_measures(self.totals, ORDER_TESTS, self.by)

    @shared
    def change_moments(self) -> DataFrame:
        """Moments of the signed change and its magnitude by direction, measured dimension and agent."""
        return self.facts.groupBy(
            *self.by, "push_direction", "measured_dimension", "agent"
        ).agg(
            *aliased_columns(
                n="count(delta)",
                mean_delta="avg(delta)",
                se=standard_error("delta"),
                n_sizes="count(change_magnitude)",
                mean_size="avg(change_magnitude)",
                size_squares="count(change_magnitude) * var_pop(change_magnitude)",
            )
        )

    def agent_anova(self) -> DataFrame:
        """Test whether baseline totals differ between agents."""
        return self.agent_comparison.table()

    def agent_tukey(self) -> DataFrame:
        """Compare baseline totals between each pair of agents using Tukey's HSD."""
        return self.agent_comparison.tukey_hsd().withColumnsRenamed(_AGENT_PAIR_RENAMES)

    def order_anova(self) -> DataFrame:
        """Test whether totals depend on presentation order."""
        return self.order_tests.anova().drop("within_factor")

    def order_sphericity(self) -> DataFrame:
        """Return sphericity checks and corrections for the presentation order tests."""
        return self.order_tests.sphericity().drop("within_factor")

    def descriptives(self) -> DataFrame:
        """Return the means and standard deviations reported alongside the tests."""

        def summarize(df: DataFrame, value_column: str, factor: str) -> DataFrame:
            return mean_and_sd(df, value_column, [*self.by, factor]).withColumnRenamed(
                factor, "level"
            )

        def summarize_magnitudes(factor: str) -> DataFrame:
            magnitude_stats = pooled_mean_and_sd(
                self.change_moments,
                [*self.by, factor],
                "n_sizes",
                "mean_size",
                "size_squares",
            )
            return magnitude_stats.withColumnRenamed(factor, "level")

        summaries = {
            "baseline_by_agent": summarize(
                self.mean_baselines, "baseline_score", "agent"
            ),
            "change_by_direction": summarize(
                self.totals, "change_score", "push_direction"
            ),
            "magnitude_by_agent": summarize_magnitudes("agent"),
            "magnitude_by_direction": summarize_magnitudes("push_direction"),
        }
        return self._select(
            union_with_label("summary", summaries),
            "summary",
            "level",
            "n",
            "mean",
            "sd",
        )

    def baseline_chart(self) -> DataFrame:
        """Return mean baseline scores with error bars by dimension and agent.

        The analysis table repeats a story's scores on five rows, so ``se`` underestimates the standard error.
        ``se_once`` counts each story once.
        """
        story_key = [*self.by, "agent", "participant_id", "scenario", "scenario_num"]
        score_columns = {subscale.name: subscale.score for subscale in EXP2.subscales}
        stories = self.stories.select(
            *story_key, "n_rows", *aliased_columns(**score_columns)
        )
        if not self._condense:
            stories = checkpoint_table(
                stories.groupBy(*story_key, *score_columns).agg(
                    *aliased_columns(n_rows="sum(n_rows)")
                )
            )

        def build_stats_expr(dimension: str) -> str:
            score_expr = f"nanvl({quoted(dimension)}, NULL)"
            count_expr = f"sum(IF({score_expr} IS NULL, NULL, n_rows))"
            return struct(
                dimension=literal(dimension),
                n=count_expr,
                mean_score=weighted_mean(score_expr, "n_rows"),
                se=f"sqrt(try_divide({weighted_sum_of_squares(score_expr, 'n_rows')} / {count_expr}, {count_expr} - 1))",
                se_once=standard_error(score_expr),
            )

        deduplicated_df = deduplicate_values_per_key(
            stories, story_key, list(score_columns), "n_rows"
        )
        agent_stats = deduplicated_df.groupBy(*self.by, "agent").agg(
            *aliased_columns(bars=array(map(build_stats_expr, score_columns)))
        )
        chart_df = agent_stats.selectExpr("*", "inline_outer(bars)").filter("n > 0")
        return self._select(
            with_error_bars(chart_df, "mean_score"),
            *(
                "dimension",
                "agent",
                _AGENT_POSITION_EXPR,
                "n",
                "mean_score",
                "se",
                "bar_low",
                "bar_high",
                "se_once",
            ),
        )

    def change_chart(self) -> DataFrame:
        """Return mean changes with error bars by direction, measured dimension and agent."""
        group_columns = ["push_direction", "measured_dimension", "agent"]
        chart_df = with_error_bars(
            self.change_moments.filter(is_in("push_direction", DIRECTIONS)),
            "mean_delta",
        )
        return self._select(
            round_columns(chart_df, "mean_delta", "bar_low", "bar_high"),
            *group_columns,
            f"{relabel('measured_dimension', EXP2.dimension_labels)} AS dimension_label",
            *(_AGENT_POSITION_EXPR, "n", "mean_delta", "se", "bar_low", "bar_high"),
        )

    def covariate_frequencies(self) -> DataFrame:
        """Count participants at each experience and knowledge level, per agent."""
        return count_frequencies(self._self_rated(), SELF_RATINGS, [*self.by, "agent"])

    def covariate_spearman(
        self,
        covariates: Sequence[str] = SELF_RATINGS,
        measures: Sequence[str] = TESTED_TOTALS,
    ) -> DataFrame:
        """Compute Spearman correlations between self-ratings and participants' mean totals, per agent."""
        pairs = build_covariate_pairs(
            self._self_rated(), covariates, measures, [*self.by, "agent"]
        )
        return spearman_test(pairs, [*self.by, "agent", "covariate", "measure"])

    def agent_contrasts(self) -> DataFrame:
        """Compare the magnitude of total change between agents."""
        contrasts = self.total_model.contrasts(
            ["agent"], kenward_roger_rows=STUDY_KENWARD_ROGER_ROWS
        )
        return contrasts.drop("factor").withColumnsRenamed(_AGENT_PAIR_RENAMES)

    def conditional_contrasts(self) -> DataFrame:
        """Compare change magnitude between agents within each measured dimension."""
        contrasts = self.subscale_model.contrasts(
            ["agent"], "measured_dimension", STUDY_KENWARD_ROGER_ROWS
        )
        return contrasts.drop("factor").withColumnsRenamed(_AGENT_PAIR_RENAMES)

    def marginal_means(self) -> DataFrame:
        """Estimate the marginal mean change magnitude at each level of each model's factors."""
        return self._per_model(lambda model: model.marginal_means(model.spec.factors))

    def direction_contrasts(self) -> DataFrame:
        """Compare total change magnitude between agents per direction, using an agent-by-direction interaction."""
        spec = replace(self.TOTAL_MODEL, interactions=(("agent", "push_direction"),))
        model = fit_mixed_model(self.totals, spec, self.by)
        return (
            model.contrasts(["agent"], within="push_direction")
            .drop("factor")
            .withColumnsRenamed(_AGENT_PAIR_RENAMES)
        )

    def baseline_variants(self) -> DataFrame:
        """Return mean totals with the transparent subscale excluded from the baseline (as written) and included."""
        variants = {
            "as_written": self.summed_scores(),
            "corrected": self.summed_scores(EXP2_FINAL_TOTAL_SUBSCALES),
        }
        aliases = ("mean_baseline", "mean_final", "mean_change", "mean_magnitude")
        mean_exprs = {
            alias: round_off_noise(f"avg({column})")
            for alias, column in zip(aliases, TOTAL_COLUMNS, strict=True)
        }
        grouped = union_with_label("variant", variants).groupBy(
            *self.by, "variant", "agent", "push_direction"
        )
        return grouped.agg(*aliased_columns(n="count(*)", **mean_exprs))

    def _self_rated(self) -> DataFrame:
        return self.profiles.filter(is_in("agent", SELF_RATED_AGENTS))

    def _select(self, df: DataFrame, *columns: str) -> DataFrame:
        return df.selectExpr(*map(quoted, self.by), *columns)


class CorrectedExp2Analysis(Exp2Analysis):
    """Experiment 2 analysis with all five subscales in the baseline total, so identical answers yield zero change."""

    @shared
    def totals(self) -> DataFrame:
        """Story totals including the transparent subscale at baseline."""
        return self.summed_scores(EXP2_FINAL_TOTAL_SUBSCALES)
