"""Quality filtering by weak supervision.

Each rule votes a document good or bad, or abstains. No labels are needed: expectation-maximisation estimates each
rule's accuracy on good and bad documents from the agreement between rules (Dawid and Skene, 1979). Documents are then
scored by their posterior probability of being good, so a single weak negative vote does not reject one.
Abstentions are not evidence; otherwise, on a clean corpus, the bad class would be fitted to similar harmless documents.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingshift.functions.aggregates import row_sum
from ratingshift.functions.sql import array, with_columns, literal, quoted
from ratingshift.llm.text_statistics import STATISTIC_COLUMNS, with_text_statistics
from ratingshift.sources.scratch import checkpoint_table

BAD, ABSTAIN, GOOD = -1, 0, 1
# Fitting collects one count per vote combination, up to 3 ** MAX_RULES rows.
MAX_RULES = 12

# Prior accuracy of each rule on bad and good documents, and the prior's strength as a pseudo-count per class.
# Each rule detects only one kind of defect, so it misses many bad documents.
_PRIOR_ACCURACY = np.array([[0.6], [0.97]])
_PRIOR_STRENGTH = 20
_TOLERANCE = 1e-9
_MAX_ITERATIONS = 1000


@dataclass(frozen=True)
class Rule:
    """A labelling rule with SQL predicates on text statistics or other columns. Abstains if both are false or null."""

    name: str
    bad: str
    good: str


RULES = (
    Rule("symbols", bad="n_symbols > 0.1 * n_words", good="n_symbols < 0.02 * n_words"),
    Rule(
        "letters",
        bad="n_letters < 0.88 * word_chars",
        good="n_letters > 0.93 * word_chars",
    ),
    Rule(
        "plain_words",
        bad="n_plain_words < 0.8 * n_words",
        good="n_plain_words > 0.9 * n_words",
    ),
    Rule(
        "line_ends",
        bad="n_ended_lines < 0.5 * n_lines",
        good="n_ended_lines > 0.95 * n_lines",
    ),
    Rule(
        "repeated_words",
        bad="n_repeat_words > 0.4 * n_words",
        good="n_repeat_words < 0.1 * n_words",
    ),
    Rule(
        "repeated_lines",
        bad="n_dup_lines > 0.3 * n_lines",
        good="n_dup_lines < 0.1 * n_lines",
    ),
    Rule(
        "capitals",
        bad="n_capitals > 0.4 * n_letters",
        good="n_capitals < 0.15 * n_letters",
    ),
    Rule(
        "word_length",
        bad="word_chars NOT BETWEEN 3 * n_words AND 10 * n_words",
        good="word_chars > 3.5 * n_words AND word_chars < 8 * n_words",
    ),
)


@dataclass(frozen=True, eq=False)
class LabelModel:
    """Fitted label model parameters for a set of rules.

    Attributes:
        rules: The labelling rules.
        good_share: The estimated fraction of good documents.
        accuracy_on_bad: The accuracy of each rule's votes on bad documents.
        accuracy_on_good: The accuracy of each rule's votes on good documents.
    """

    rules: tuple[Rule, ...]
    good_share: float
    accuracy_on_bad: np.ndarray
    accuracy_on_good: np.ndarray

    def accuracies(self) -> dict[str, float]:
        """Return each rule's overall accuracy, excluding abstentions."""
        overall = (
            1 - self.good_share
        ) * self.accuracy_on_bad + self.good_share * self.accuracy_on_good
        return dict(
            zip((rule.name for rule in self.rules), overall.tolist(), strict=True)
        )

    def posterior(self, votes: str) -> str:
        """Return a SQL expression for the probability that a document is good, given its array of votes."""
        prior_log_odds = np.log(self.good_share / (1 - self.good_share))
        bad_vote_weights = np.log((1 - self.accuracy_on_good) / self.accuracy_on_bad)
        good_vote_weights = np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad))
        weights = np.column_stack(
            [bad_vote_weights, np.zeros(len(self.rules)), good_vote_weights]
        ).tolist()
        evidence = [
            f"{array(map(literal, rule_weights))}[{votes}[{i}] + 1]"
            for i, rule_weights in enumerate(weights)
        ]
        return f"1 / (1 + exp(-{row_sum([literal(float(prior_log_odds)), *evidence])}))"


def score_quality(
    docs: DataFrame,
    carry: Sequence[str] = ("doc_id",),
    text_col: str = "text",
    rules: Sequence[Rule] = RULES,
    min_posterior: float = 0.5,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Compute statistics once per full text, fit the label model on all documents, and score each one.

    Null or empty text has no words, so all default rules abstain. Duplicate rows are preserved and each contributes to
    the fit. Empty input gives empty output. A passthrough column with the same name as an output column is replaced.

    Args:
        docs: The input DataFrame.
        carry: The columns to pass through to the output. They are checkpointed between the two passes.
        text_col: The name of the text column.
        rules: The labelling rules.
        min_posterior: The minimum probability of being good (inclusive) required to keep a document.
        min_words: Texts with fewer words are too short to assess and always fail.
        max_repeat_percent: Texts with a higher percentage of words in repeated trigrams always fail.

    Returns:
        The passthrough columns, the text statistics, ``votes``, ``p_good``, ``base_failed`` and ``kept``.
    """
    votes_df = with_columns(
        with_text_statistics(docs, text_col), votes=rule_votes(rules)
    )
    result_cols = (*STATISTIC_COLUMNS, "votes")
    checkpointed_df = checkpoint_table(
        votes_df.select(
            *(quoted(name) for name in carry if name.lower() not in result_cols),
            *result_cols,
        )
    )
    scored_df = with_columns(
        checkpointed_df,
        p_good=fit_label_model(checkpointed_df, rules).posterior("votes"),
        base_failed=f"n_words < {min_words} OR 100 * n_repeat_words > {max_repeat_percent} * n_words",
    )
    return with_columns(
        scored_df, kept=f"NOT base_failed AND p_good >= {literal(min_posterior)}"
    )


def rule_votes(rules: Sequence[Rule]) -> str:
    """Return a SQL expression for a document's array of votes: -1 for bad, 0 for abstain and 1 for good."""
    return array(
        f"CASE WHEN {rule.bad} THEN {BAD} WHEN {rule.good} THEN {GOOD} ELSE {ABSTAIN} END"
        for rule in rules
    )


def fit_label_model(
    votes_df: DataFrame, rules: Sequence[Rule], votes_col: str = "votes"
) -> LabelModel:
    """Fit the label model on all documents. Votes are aggregated once, so EM iterations do not rescan the data.

    Raises:
        ValueError: If there are no rules, or more than ``MAX_RULES``.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"A label model takes 1 to {MAX_RULES} rules")
    combinations = (
        votes_df.groupBy(F.col(quoted(votes_col)).alias("votes")).count().toArrow()
    )
    counts = combinations["count"].to_numpy()
    vote_matrix = (
        combinations["votes"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(rules))
    )
    # Whether each vote is correct given the class, indexed by (class, combination, rule).
    correct = np.array([vote_matrix == BAD, vote_matrix == GOOD], float)
    has_vote = correct.sum(axis=0)

    # Initialise combinations with no bad votes as good, which fixes which latent class is the good one.
    p_good = (vote_matrix != BAD).all(axis=1).astype(float)
    for _ in range(_MAX_ITERATIONS):
        expected_counts = np.array([1 - p_good, p_good]) * counts
        class_sizes = expected_counts.sum(axis=1) + _PRIOR_STRENGTH
        correct_counts = (
            np.einsum("kc,kcr->kr", expected_counts, correct)
            + _PRIOR_STRENGTH * _PRIOR_ACCURACY
        )
        accuracy = correct_counts / (expected_counts @ has_vote + _PRIOR_STRENGTH)
        (log_acc_bad, log_acc_good), (log_err_bad, log_err_good) = np.log(
            accuracy
        ), np.log1p(-accuracy)
        log_odds = (
            np.log(class_sizes[1] / class_sizes[0])
            + correct[1] @ (log_acc_good - log_err_bad)
            + correct[0] @ (log_err_good - log_acc_bad)
        )
        p_good, prev_p_good = np.exp(-np.logaddexp(0, -log_odds)), p_good
        if np.abs(p_good - prev_p_good).max(initial=0) < _TOLERANCE:
            break
    return LabelModel(
        tuple(rules), float(class_sizes[1] / class_sizes.sum()), *accuracy
    )
