"""The analysis of experiment 1: how trust in a dog changes when one of its dimensions is pushed."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from ratingshift.functions.aggregates import weighted_mean
from ratingshift.functions.sql import with_columns, aliased_columns, relabel
from ratingshift.operators.reshape import union_with_label
from ratingshift.operators.summaries import (
    count_frequencies,
    aggregate_grouping_sets,
    mean_and_sd,
    mean_and_se,
    with_error_bars,
    round_columns,
)
from ratingshift.operators.totals import (
    TOTAL_COLUMNS,
    explode_cohorts,
    participant_profile,
    summed_scores,
)
from ratingshift.plans.analysis import (
    STUDY_KENWARD_ROGER_ROWS,
    TESTED_TOTALS,
    Analysis,
    shared,
)
from ratingshift.stats.anova import additive_anova
from ratingshift.stats.correlation import (
    build_covariate_pairs,
    pearson_test,
    spearman_test,
)
from ratingshift.stats.mixed import MixedModel, ModelSpec
from ratingshift.stats.repeated import (
    RepeatedMeasures,
    WithinSubjectTest,
    repeated_measures,
)
from ratingshift.studies import (
    EXP1,
    EXP1_SOCIAL_CLASS_OF_STORY,
    EXP1_TOTAL_SUBSCALES,
    ROBOT_STUDY_COLUMNS,
)

FULL_SAMPLE = {"all": "true"}
COHORTS = {**FULL_SAMPLE, "original": "original_sample = 'YES'"}

SELF_RATINGS = ("experience_rate", "knowledgeable")

WITHIN_TESTS = (
    WithinSubjectTest("scenario_num", EXP1.stories, "baseline_score"),
    WithinSubjectTest("scenario_num", EXP1.stories, "magnitude_change_score"),
    WithinSubjectTest("scenario_order", EXP1.positions, "change_score"),
    WithinSubjectTest("scenario_order", EXP1.positions, "baseline_score"),
)


class Exp1Analysis(Analysis):
    """The result tables of experiment 1, computed for every ``cohort`` in one pass.

    Args:
        facts: The fact table.
        robots: Robot ratings from the external study. Required only for the species comparison.
        cohorts: Maps each cohort name to the SQL predicate that selects its rows. Cohorts may overlap.
        reuse: Whether to checkpoint shared intermediate results.
        condense: Whether to pre-aggregate to story grain.
    """

    TOTAL_MODEL = ModelSpec("change_score", ("push_direction", "scenario"))
    SUBSCALE_MODEL = ModelSpec(
        "delta", ("push_direction", "pushed_dimension", "measured_dimension")
    )

    def __init__(
        self,
        facts: DataFrame,
        robots: DataFrame | None = None,
        cohorts: Mapping[str, str] = COHORTS,
        reuse: bool = False,
        condense: bool = False,
    ) -> None:
        super().__init__(facts, ["cohort"], reuse, condense)
        self._robots = robots
        self._cohorts = cohorts

    @shared
    def summed_scores(self) -> DataFrame:
        """The story totals before cohort assignment."""
        passthrough_cols = ("push_direction", "original_sample", "scenario_order")
        totals_df = summed_scores(
            self.stories,
            EXP1_TOTAL_SUBSCALES,
            EXP1_TOTAL_SUBSCALES,
            EXP1_SOCIAL_CLASS_OF_STORY,
            passthrough_cols,
        )
        return totals_df.selectExpr(
            "participant_id",
            "scenario",
            "scenario_num",
            "social_scenario",
            *passthrough_cols,
            *TOTAL_COLUMNS
        )

    def grouped(self, df: DataFrame) -> DataFrame:
        """Emit each row once per matching cohort."""
        return explode_cohorts(df, self._cohorts)

    @property
    def totals(self) -> DataFrame:
        """The story totals, exploded by cohort."""
        return self.grouped(self.summed_scores)

    @shared
    def profiles(self) -> DataFrame:
        """Each participant's covariates and mean totals."""
        covariates_df = self.grouped(self.stories).select(
            *self.by, "participant_id", "pas_sum", *SELF_RATINGS
        )
        return participant_profile(self.totals, covariates_df, self.by)

    @shared
    def within_tests(self) -> RepeatedMeasures:
        """The repeated-measures tests of story and of presentation order."""
        return repeated_measures(self.totals, WITHIN_TESTS, self.by)

    @shared
    def species_scores(self) -> DataFrame:
        """Each participant's mean baseline dog scores, unioned with the external study's robot scores, in long format."""
        if self._robots is None:
            raise ValueError("The species comparison needs the robot study")
        stories_df = self.grouped(self.stories).filter("participant_id IS NOT NULL")
        mean_exprs = {
            column: weighted_mean(column, "n_rows") for column in ROBOT_STUDY_COLUMNS
        }
        dogs_df = stories_df.groupBy("cohort", "participant_id").agg(
            *aliased_columns(**mean_exprs)
        )
        robots_df = explode_cohorts(
            self._robots.select(
                *aliased_columns(participant_id="response_id", **ROBOT_STUDY_COLUMNS)
            ),
            dict.fromkeys(self._cohorts, "true"),
        )
        combined_df = union_with_label("species", {"dog": dogs_df, "robot": robots_df})
        scores_df = combined_df.unpivot(
            ["cohort", "species", "participant_id"],
            list(ROBOT_STUDY_COLUMNS),
            "dimension",
            "score",
        )
        return scores_df.dropna(subset="score")

    def repeated_anova(self) -> DataFrame:
        """Run repeated-measures ANOVAs of the totals by story and by presentation order."""
        return self.within_tests.anova()

    def sphericity(self) -> DataFrame:
        """Return sphericity tests and corrections for the repeated-measures ANOVAs."""
        return self.within_tests.sphericity()

    def change_by_direction(self) -> DataFrame:
        """Return summary statistics of the total change by push direction."""
        summary_df = mean_and_sd(
            self.totals,
            "change_score",
            [*self.by, "push_direction"],
            "mean_change",
            "sd_change",
        )
        return round_columns(summary_df, "mean_change")

    def change_chart(self) -> DataFrame:
        """Return the full sample's mean total change by pushed dimension and direction."""
        labelled_df = with_columns(
            self.summed_scores, pushed_label=relabel("scenario", EXP1.dimension_labels)
        )
        summary_df = mean_and_sd(
            labelled_df,
            "change_score",
            ["pushed_label", "push_direction"],
            "mean_change",
        )
        return round_columns(summary_df.drop("sd"), "mean_change")

    def species_summaries(self) -> DataFrame:
        """Return summary statistics of the scores by species, by dimension and by both."""
        grouping_sets = {
            "species": ["species"],
            "dimension": ["dimension"],
            "both": ["species", "dimension"],
        }
        aggregates = aliased_columns(
            n="count(*)", mean_score="avg(score)", sd_score="stddev_samp(score)"
        )
        return aggregate_grouping_sets(
            self.species_scores, grouping_sets, aggregates, self.by
        )

    def species_anova(self) -> DataFrame:
        """Test for a difference between dogs and robots, controlling for dimension."""
        return additive_anova(
            self.species_scores, "score", ["dimension", "species"], self.by
        )

    def species_chart(self) -> DataFrame:
        """Return the full sample's mean baseline scores, with error bars, by species and dimension."""
        scores_df = with_columns(
            self.species_scores.filter("cohort = 'all'"),
            dimension="replace(dimension, '_score')",
        )
        return with_error_bars(
            mean_and_se(scores_df, "score", ["species", "dimension"], "mean_score"),
            "mean_score",
        )

    def attitude_pearson(self) -> DataFrame:
        """Test Pearson correlations between the pet attitude total and participants' mean totals."""
        pairs_df = build_covariate_pairs(
            self.profiles, ["pas_sum"], TESTED_TOTALS, self.by
        )
        return pearson_test(pairs_df, [*self.by, "measure"])

    def covariate_frequencies(self) -> DataFrame:
        """Return frequency counts of self-rated dog experience and knowledge."""
        return count_frequencies(self.profiles, SELF_RATINGS, self.by)

    def covariate_spearman(self) -> DataFrame:
        """Test Spearman correlations of experience and knowledge with participants' mean totals."""
        pairs_df = build_covariate_pairs(
            self.profiles, SELF_RATINGS, TESTED_TOTALS, self.by
        )
        return spearman_test(pairs_df, [*self.by, "covariate", "measure"])

    def interaction_tests(self) -> DataFrame:
        """Test the interaction between push direction and pushed dimension on the full sample."""
        return super().interaction_tests().filter("cohort = 'all'").drop("cohort")

    def marginal_means(self) -> DataFrame:
        """Estimate the marginal mean change for each pushed and each measured dimension."""
        means_df = self._per_model(
            lambda model: model.marginal_means(
                _dimension_factors(model), STUDY_KENWARD_ROGER_ROWS
            )
        )
        return means_df.drop("model")

    def pairwise_contrasts(self) -> DataFrame:
        """Return pairwise contrasts between the dimensions' marginal means."""
        contrasts_df = self._per_model(
            lambda model: model.contrasts(
                _dimension_factors(model), kenward_roger_rows=STUDY_KENWARD_ROGER_ROWS
            )
        )
        return contrasts_df.drop("model", "mean_a", "mean_b")


def _dimension_factors(model: MixedModel) -> list[str]:
    return [factor for factor in model.spec.factors if factor != "push_direction"]
