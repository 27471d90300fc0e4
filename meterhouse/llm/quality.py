"""Document quality classification using weak supervision.

Each rule is a labeling function that votes good or bad, or abstains. Rule accuracies are unknown up front and are
estimated from rule agreement by expectation-maximization (EM; Dawid and Skene, 1979). Documents are classified by the
posterior probability of being good given all votes, so a single unreliable rule cannot reject a document.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, concat_ws, exp, expr, lit, when

from meterhouse.llm.text_signals import compute_text_signals
from meterhouse.sources.scratch import materialize

GOOD, ABSTAIN, BAD = 1, 0, -1

# Fitting collects one count per vote pattern to the driver, so at most 3 ** MAX_RULES entries.
MAX_RULES = 12

# Prior pseudo-counts of (correct, incorrect) votes for each rule. A rule detects one kind of defect, so it is
# expected to pass nearly all good documents, as well as many bad documents that have other defects.
_PRIOR_ON_GOOD = (19.0, 1.0)
_PRIOR_ON_BAD = (4.0, 6.0)


@dataclass(frozen=True)
class Rule:
    """A labeling function that votes once the ``good`` or ``bad`` threshold is reached, and otherwise abstains.

    ``measure`` is a SQL expression over the output columns of ``compute_text_signals``. A null value abstains.
    """

    name: str
    measure: str
    good: float
    bad: float

    def vote(self) -> Column:
        """Return a column that evaluates to ``GOOD``, ``BAD`` or ``ABSTAIN``."""
        defect_score = (expr(self.measure) - self.good) / (self.bad - self.good)
        return (
            when(defect_score <= 0, GOOD)
            .when(defect_score >= 1, BAD)
            .otherwise(ABSTAIN)
        )


RULES = (
    Rule("symbols", "try_divide(n_symbols, n_words)", good=0.02, bad=0.1),
    Rule("non_letters", "try_divide(n_non_letters, n_words)", good=0.4, bad=0.9),
    Rule("mark_runs", "try_divide(n_mark_runs, n_words)", good=0.01, bad=0.1),
    Rule("capitals", "try_divide(n_capitals, word_chars)", good=0.1, bad=0.4),
    Rule("stop_words", "try_divide(n_stop_words, n_words)", good=0.1, bad=0.04),
    Rule(
        "word_length", "abs(try_divide(word_chars, n_words) - 6.5)", good=2.5, bad=3.5
    ),
    Rule(
        "vocabulary",
        "try_divide(ln(n_distinct_words), ln(n_words))",
        good=0.75,
        bad=0.6,
    ),
    Rule("repeated_phrases", "try_divide(n_repeat_words, n_words)", good=0.2, bad=0.5),
    Rule("repeated_lines", "try_divide(n_dup_lines, n_lines)", good=0.1, bad=0.3),
    Rule("open_lines", "try_divide(n_open_lines, n_lines)", good=0.3, bad=0.8),
)


@dataclass(frozen=True)
class LabelModel:
    """The class prior (fraction of good documents) and each rule's accuracy on good and on bad documents."""

    good_share: float
    accuracies: tuple[tuple[float, float], ...]

    def evidence(self) -> list[dict[int, float]]:
        """Return each rule's log-odds weight per vote. Rules no better than chance get zero weight."""
        return [
            {
                GOOD: max(math.log(sensitivity / (1 - specificity)), 0.0),
                ABSTAIN: 0.0,
                BAD: min(math.log((1 - sensitivity) / specificity), 0.0),
            }
            for sensitivity, specificity in self.accuracies
        ]

    def prior_log_odds(self) -> float:
        """Return the log odds that a document is good when all rules abstain."""
        return math.log(self.good_share / (1 - self.good_share))

    def probability(self, votes: Column) -> Column:
        """Return the posterior probability that a document is good, given its ``votes`` array."""
        log_odds = lit(self.prior_log_odds())
        for i, weights in enumerate(self.evidence()):
            log_odds += (
                when(votes[i] == GOOD, weights[GOOD])
                .when(votes[i] == BAD, weights[BAD])
                .otherwise(0.0)
            )
        return 1 / (1 + exp(-log_odds))


def fit_label_model(
    votes_df: DataFrame, n_rules: int, max_steps: int = 200, tolerance: float = 1e-7
) -> LabelModel:
    """Fit the label model to the ``votes`` array column using EM.

    Row counts per vote pattern are sufficient statistics, so a single aggregation serves all iterations.
    """
    if n_rules > MAX_RULES:
        raise ValueError(f"At most {MAX_RULES} rules can vote")
    counts = dict(
        sorted(
            (tuple(votes), n_rows)
            for votes, n_rows in votes_df.groupBy("votes").count().collect()
        )
    )
    model = LabelModel(
        0.5,
        (
            (
                _smoothed_accuracy(0, 0, _PRIOR_ON_GOOD),
                _smoothed_accuracy(0, 0, _PRIOR_ON_BAD),
            ),
        )
        * n_rules,
    )
    for _ in range(max_steps):
        previous = model
        model = _run_em_step(model, counts)
        accuracy_deltas = map(math.dist, previous.accuracies, model.accuracies)
        if (
            max([abs(previous.good_share - model.good_share), *accuracy_deltas])
            < tolerance
        ):
            break
    return model


def classify_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    min_probability: float = 0.5,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Return the ``compute_text_signals`` columns and a quality classification for each row.

    ``base_failed`` flags texts that are too short or too repetitive, regardless of the votes. Other rows are ``kept``
    if ``quality``, the probability of being good, is at least ``min_probability``. ``objections`` is a comma-separated
    list of the rules that voted bad. The texts are scanned once.

    Null and empty texts have no words and fail. Every row is classified individually and contributes to the fit,
    including duplicates and rows with null ids. Other columns are ignored. Empty input produces empty output.
    """
    votes = col("votes")
    votes_df = materialize(compute_text_signals(docs)).withColumn(
        "votes", array(*(rule.vote() for rule in rules))
    )
    quality = fit_label_model(votes_df, len(rules)).probability(votes)
    n_words = col("n_words")
    base_failed = (n_words < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * n_words
    )
    result_columns = {
        "base_failed": base_failed,
        "kept": ~base_failed & (quality >= min_probability),
        "quality": quality,
        "objections": concat_ws(
            ",", *(when(votes[i] == BAD, rule.name) for i, rule in enumerate(rules))
        ),
    }
    return votes_df.withColumns(result_columns).drop("votes")


def _run_em_step(
    model: LabelModel, counts: Mapping[tuple[int, ...], int]
) -> LabelModel:
    """Run one EM iteration: compute expected good and bad counts, then re-estimate the model parameters."""
    weights = model.evidence()
    prior = model.prior_log_odds()
    votes_on_good, votes_on_bad = (
        [dict.fromkeys((GOOD, ABSTAIN, BAD), 0.0) for _ in weights] for _ in range(2)
    )
    total_good = 0.0
    for votes, n_rows in counts.items():
        expected_good = n_rows / (
            1
            + math.exp(
                -prior - sum(w[vote] for w, vote in zip(weights, votes, strict=True))
            )
        )
        total_good += expected_good
        for i, vote in enumerate(votes):
            votes_on_good[i][vote] += expected_good
            votes_on_bad[i][vote] += n_rows - expected_good
    accuracies = tuple(
        (
            _smoothed_accuracy(good[GOOD], good[BAD], _PRIOR_ON_GOOD),
            _smoothed_accuracy(bad[BAD], bad[GOOD], _PRIOR_ON_BAD),
        )
        for good, bad in zip(votes_on_good, votes_on_bad, strict=True)
    )
    return LabelModel((total_good + 1) / (sum(counts.values()) + 2), accuracies)


def _smoothed_accuracy(
    n_correct: float, n_incorrect: float, prior: tuple[float, float]
) -> float:
    return (n_correct + prior[0]) / (n_correct + n_incorrect + sum(prior))
