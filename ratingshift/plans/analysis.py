"""Base class and helpers shared by the analyses of both experiments."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import Future
from contextlib import ExitStack, contextmanager
from functools import wraps
from typing import ClassVar, TypeVar

from pyspark.sql import DataFrame

from ratingshift.functions.sql import with_columns
from ratingshift.operators.joins import choose_partition_count
from ratingshift.operators.quantiles import exact_quantiles
from ratingshift.operators.reshape import union_with_label
from ratingshift.operators.totals import aggregate_by_story, valence_counts
from ratingshift.session import run_concurrently
from ratingshift.sources.scratch import cached, checkpoint_table
from ratingshift.stats.mixed import MixedModel, ModelSpec, fit_mixed_model
from ratingshift.stats.paired import paired_t_tests
from ratingshift.studies import SOCIAL_CLASSES

Intermediate = TypeVar("Intermediate")

# The outcome columns used in tests of story classes and participant covariates.
TESTED_TOTALS = ("baseline_score", "magnitude_change_score")

# The studies apply the Kenward-Roger correction to planned marginal means and contrasts only up to this row count.
STUDY_KENWARD_ROGER_ROWS = 3000

FIVE_NUMBER_QUANTILES = {
    "minimum": 0.0,
    "q1": 0.25,
    "median": 0.5,
    "q3": 0.75,
    "maximum": 1.0,
}


def shared(build: Callable[["Analysis"], Intermediate]) -> property:
    """Define a thread-safe memoised property for an intermediate result that several tables use."""

    @wraps(build)
    def getter(analysis: "Analysis") -> Intermediate:
        return analysis.share(build)

    return property(getter)


class Analysis(ABC):
    """Base class for an experiment's result tables, one per method, each with the ``by`` columns first.

    Args:
        facts: The experiment's fact table.
        by: The grouping columns. Each group is analysed separately.
        reuse: Whether to checkpoint shared intermediate results. Useful when computing several tables.
        condense: Whether to pre-aggregate to story grain, so that all story-level and participant-level tables
            share one scan of ``facts``. Useful when building a full report.
    """

    TOTAL_MODEL: ClassVar[ModelSpec]
    SUBSCALE_MODEL: ClassVar[ModelSpec]

    def __init__(
        self,
        facts: DataFrame,
        by: Sequence[str] = (),
        reuse: bool = False,
        condense: bool = False,
    ) -> None:
        self.facts = facts
        self.by = tuple(by)
        self._reuse = reuse
        self._condense = condense
        self._intermediates: dict[Callable, Future] = {}
        self._caches: ExitStack | None = None

    @contextmanager
    def caching(self) -> Iterator[None]:
        """Cache shared story-level DataFrames within this context instead of checkpointing them.

        Pre-aggregated stories stay partitioned by participant, unless a participant has too many rows for one task.
        This avoids a separate shuffle for each story-level and participant-level table.
        """
        try:
            with ExitStack() as self._caches:
                yield
        finally:
            self._caches = None
            self._intermediates.clear()

    def share(self, build: Callable[["Analysis"], Intermediate]) -> Intermediate:
        """Return a memoised intermediate. The first caller builds it; others block and get the same result or error."""
        future = Future()
        if self._intermediates.setdefault(build, future) is future:
            try:
                result = build(self)
                if self._reuse:
                    result = (
                        self._keep(result)
                        if isinstance(result, DataFrame)
                        else result.checkpointed()
                    )
                future.set_result(result)
            except BaseException as error:
                future.set_exception(error)
                raise
        return self._intermediates[build].result()

    def _keep(self, df: DataFrame) -> DataFrame:
        has_story_keys = {"participant_id", "scenario_num"} <= set(df.columns)
        return (
            self._caches.enter_context(cached(df))
            if self._caches and has_story_keys
            else checkpoint_table(df)
        )

    def grouped(self, df: DataFrame) -> DataFrame:
        """Return fact or story rows with the ``by`` columns. Subclasses override this to derive those columns."""
        return df

    @property
    def stories(self) -> DataFrame:
        """The input to story-level analyses. Each row represents ``n_rows`` fact rows and holds their summed ``delta``."""
        return (
            self._condensed if self._condense else with_columns(self.facts, n_rows="1L")
        )

    @shared
    def _condensed(self) -> DataFrame:
        stories_df = aggregate_by_story(self.facts, self.by)
        partition_cols = [
            column
            for column in (*self.by, "participant_id")
            if column in self.facts.columns
        ]
        num_partitions = (
            choose_partition_count(self.facts, partition_cols) if self._caches else None
        )
        if num_partitions is None:
            return stories_df
        # Range partitioning co-locates small groups for partial aggregation while still distributing large ones.
        return stories_df.repartitionByRange(
            num_partitions, *partition_cols
        ).sortWithinPartitions(*partition_cols, "scenario_num")

    @property
    @abstractmethod
    def totals(self) -> DataFrame:
        """The story totals, with the ``by`` columns."""

    @shared
    def total_model(self) -> MixedModel:
        """The mixed model of the story totals."""
        return fit_mixed_model(self.totals, self.TOTAL_MODEL, self.by)

    @shared
    def subscale_model(self) -> MixedModel:
        """The mixed model of the changes per subscale."""
        return fit_mixed_model(self.grouped(self.facts), self.SUBSCALE_MODEL, self.by)

    def social_t_tests(self) -> DataFrame:
        """Run paired t-tests comparing the two social classes of stories within participants."""
        return paired_t_tests(
            self.totals, "social_scenario", SOCIAL_CLASSES, TESTED_TOTALS, self.by
        )

    def valence_counts(self) -> DataFrame:
        """Count stories with positive and non-positive total change, per push direction."""
        return valence_counts(self.grouped(self.stories), self.by)

    def total_coefficients(self) -> DataFrame:
        """Return the coefficient estimates of the total score model."""
        return self.total_model.coefficients()

    def subscale_coefficients(self) -> DataFrame:
        """Return the coefficient estimates of the subscale model."""
        return self.subscale_model.coefficients()

    def coefficient_tests(self) -> DataFrame:
        """Test each coefficient of both models."""
        return self._per_model(MixedModel.coefficient_tests)

    def estimate_correlations(self) -> DataFrame:
        """Return the correlations between coefficient estimates within each model."""
        return self._per_model(MixedModel.estimate_correlations)

    def wald_tests(self) -> DataFrame:
        """Run a Wald test for each effect in both models."""
        return self._per_model(MixedModel.wald_tests)

    def interaction_tests(self) -> DataFrame:
        """Test whether the first two factors of each model interact."""
        return self._per_model(
            lambda model: model.interaction_test(*model.spec.factors[:2])
        )

    def residual_quartiles(self) -> DataFrame:
        """Return the five-number summary of each model's scaled residuals."""
        return self._per_model(
            lambda model: exact_quantiles(
                model.scaled_residuals(), "residual", FIVE_NUMBER_QUANTILES, self.by
            )
        )

    def _per_model(self, build_table: Callable[[MixedModel], DataFrame]) -> DataFrame:
        tasks = {
            "total": lambda: build_table(self.total_model),
            "subscale": lambda: build_table(self.subscale_model),
        }
        return union_with_label(
            "model", run_concurrently(self.facts.sparkSession, tasks)
        )
