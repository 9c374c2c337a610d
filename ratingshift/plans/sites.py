"""Per-site analysis of experiment 2. The site is an additional grouping key, so large sites stay distributed."""

from dataclasses import replace

from pyspark.sql import DataFrame

from ratingshift.functions.aggregates import round_off_noise
from ratingshift.functions.sql import with_columns, aliased_columns
from ratingshift.operators.joins import join_lookup
from ratingshift.operators.ranks import Ranking, with_average_ranks
from ratingshift.plans.exp2_analysis import Exp2Analysis
from ratingshift.stats.mixed import fit_mixed_model

SITE_KEY = ("site_id",)
MIN_PARTICIPANTS = 10


def filter_known_sites(facts: DataFrame) -> DataFrame:
    """Keep rows with a non-null ``site_id``."""
    return facts.filter("site_id IS NOT NULL")


def filter_reportable_sites(facts: DataFrame) -> DataFrame:
    """Keep rows from sites with at least ``MIN_PARTICIPANTS`` participants, to avoid processing smaller sites."""
    known_sites_df = filter_known_sites(facts)
    rows_per_participant = known_sites_df.groupBy(*SITE_KEY, "participant_id").count()
    site_stats = rows_per_participant.groupBy(*SITE_KEY).agg(
        *aliased_columns(
            _reportable=f"count(participant_id) >= {MIN_PARTICIPANTS}",
            _rows="sum(count)",
        )
    )
    return (
        join_lookup(known_sites_df, site_stats, SITE_KEY, rows_per_key="_rows")
        .filter("_reportable")
        .drop("_reportable")
    )


def add_change_ranks(facts: DataFrame) -> DataFrame:
    """Add ``magnitude``, rounded to remove floating-point noise, and its average rank overall and per site."""
    join_keys = [*SITE_KEY, "change_magnitude"]
    counts = facts.groupBy(*join_keys).agg(*aliased_columns(n="count(*)"))
    rankings = {
        "overall_rank": Ranking("magnitude"),
        "site_rank": Ranking("magnitude", SITE_KEY),
    }
    ranks = with_average_ranks(
        with_columns(counts, magnitude=round_off_noise("change_magnitude")),
        rankings,
        count="n",
    )
    return join_lookup(facts, ranks.drop("n"), join_keys)


def compute_experience_spearman(facts: DataFrame) -> DataFrame:
    """Compute the Spearman correlation between experience and baseline totals per site and agent."""
    correlations = Exp2Analysis(filter_known_sites(facts), SITE_KEY).covariate_spearman(
        ["experience"], ["baseline_score"]
    )
    return correlations.select(*SITE_KEY, "agent", "n", "rho", "p")


def fit_additive_models(facts: DataFrame) -> DataFrame:
    """Fit an additive mixed model of change magnitude on agent and dimension per site with enough participants."""
    spec = replace(Exp2Analysis.SUBSCALE_MODEL, interactions=())
    complete_cases = facts.dropna(subset=[spec.subject, *spec.factors, spec.response])
    return fit_mixed_model(
        filter_reportable_sites(complete_cases), spec, SITE_KEY
    ).fits.selectExpr(
        *(*SITE_KEY, "n_rows", "n_participants", "participant_var", "residual_var"),
        f"bigint(array_size(levels[{spec.factors.index('agent')}]) - 1) AS agent_df",
        "get(filter(effects, entry -> entry.effect = 'agent'), 0).chisq AS agent_chisq",
    )
