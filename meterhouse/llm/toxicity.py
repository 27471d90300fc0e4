"""Document toxicity scoring based on fuzzy matches against a learned lexicon and their context."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_max,
    arrays_zip,
    arrow_udf,
    col,
    collect_list,
    concat,
    count,
    count_if,
    exp,
    explode,
    expr,
    inline,
    least,
    left,
    lit,
    log1p,
    size,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from meterhouse.llm.documents import (
    broadcast_if_small,
    limit_arrow_batch_size,
    select_id_and_text,
    tokenize_words,
)
from meterhouse.llm.fuzzy_lexicon import SUFFIX_WILDCARD, FuzzyLexicon
from meterhouse.llm.toxic_terms import Lexicon, Term, find_toxic_hits
from meterhouse.sources.scratch import materialize

# Log-odds coefficients used without labels: intercept, strongest abusive hit, total abusive hits, their density and
# total quoted hits. Fitting starts from these values and keeps them where the labels are uninformative.
DEFAULT_COEFFICIENTS = (-4.0, 2.0, 3.0, 0.0, 0.5)

STEM_LENGTHS = (5, 6, 7)

_DENSITY_CHARS = 1000
_PRIOR_PRECISION = 0.25
_NEWTON_STEPS = 50


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and the logistic regression coefficients that map its hits to a probability."""

    lexicon: Lexicon
    coefficients: tuple[float, ...] = DEFAULT_COEFFICIENTS


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 200_000,
    min_support: int = 3,
    min_weight: float = 0.55,
) -> ToxicityModel:
    """Train a model on the documents labelled in ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    At most ``max_training_rows`` labels are sampled by id hash, which bounds the data collected to the driver. A word
    becomes a term if it appears in ``min_support`` distinct contexts in toxic documents (so duplicate documents count
    once) and its weight, the smoothed fraction of its documents that are toxic, reaches ``min_weight``. A prefix shared
    by several words becomes a stem under the same criteria, and then also matches forms not seen in training.
    The support threshold grows with vocabulary size, since some words in a large vocabulary pass by chance.

    Labels with a null in either column are ignored, and conflicting labels resolve to toxic. Rows with the same id and
    text count once. Without toxic examples the lexicon is empty and every score is low.
    """
    doc_labels = (
        labels.select("doc_id", "toxic")
        .dropna()
        .groupBy("doc_id")
        .agg(expr("int(max(toxic)) AS toxic"))
    )
    sample = doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_training_rows)
    examples = materialize(
        select_id_and_text(docs).join(
            broadcast_if_small(sample, max_training_rows), "doc_id"
        )
    )
    counts = materialize(_word_counts(examples))
    lexicon = _learn_lexicon(
        counts, _support_threshold(examples, counts, min_support), min_weight
    )
    table = (
        _with_hits(examples, lexicon)
        .select("doc_id", "toxic", *_feature_columns())
        .distinct()
        .drop("doc_id")
        .toArrow()
    )
    targets, *features = (column.to_numpy() for column in table.columns)
    return ToxicityModel(lexicon, _fit_logistic(np.column_stack(features), targets))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id``, a ``score`` from 0 to 1 based only on its text, and the contributing ``hits``.

    Requires no shuffle. Null or empty text has no hits and gets the baseline score. Rows are scored independently,
    including duplicates and rows with a null id. Extra columns are ignored, and empty input yields empty output.
    """
    hits_df = _with_hits(select_id_and_text(docs), model.lexicon)
    log_odds = sum(
        coef * feature
        for coef, feature in zip(model.coefficients, _feature_columns(), strict=True)
    )
    return hits_df.select("doc_id", (1 / (1 + exp(-log_odds))).alias("score"), "hits")


def _with_hits(df: DataFrame, lexicon: Lexicon) -> DataFrame:
    return limit_arrow_batch_size(df).withColumns(
        {"n_chars": F.length("text"), "hits": find_toxic_hits(col("text"), lexicon)}
    )


def _feature_columns() -> list[Column]:
    """Build the regression features from ``hits``. Density lets the model discount chance hits in long texts."""

    def array_sum(values: Column) -> Column:
        return aggregate(values, lit(0.0), lambda acc, x: acc + x)

    abusive = transform("hits", lambda hit: hit["weight"] * hit["abuse"])
    quoted = transform("hits", lambda hit: hit["weight"] * (1 - hit["abuse"]))
    density = array_sum(abusive) / (1 + col("n_chars") / _DENSITY_CHARS)
    return [
        lit(1.0),
        zeroifnull(array_max(abusive)),
        *map(log1p, (array_sum(abusive), density, array_sum(quoted))),
    ]


def _word_counts(examples: DataFrame) -> DataFrame:
    """Return each ``word`` with its non-toxic document count (``clean``) and its ``support`` in toxic documents."""
    tokenized = examples.select(
        "doc_id", "toxic", tokenize_words(col("text")).alias("words")
    )
    doc_words = tokenized.select(
        "toxic", explode(array_distinct("words")).alias("word")
    )
    doc_counts = doc_words.groupBy("word").agg(
        expr("sum(toxic) AS toxic"), expr("sum(1 - toxic) AS clean")
    )
    bigrams = arrays_zip("words", F.slice("words", 2, size("words")).alias("next"))
    toxic_bigrams = (
        tokenized.filter("toxic = 1")
        .select(inline(bigrams))
        .toDF("word", "next")
        .distinct()
    )
    counts = doc_counts.join(
        toxic_bigrams.groupBy("word").agg(count("*").alias("surroundings")),
        "word",
        "left",
    )
    return counts.select(
        "word", "clean", least("toxic", "surroundings").alias("support")
    )


def _support_threshold(
    examples: DataFrame, counts: DataFrame, min_support: int
) -> float:
    """Return the support at which just one candidate word is expected to occur only in toxic documents by chance."""
    toxic_rate = examples.agg(
        (count_if(col("toxic") == 1) + 1) / (count("*") + 2)
    ).first()[0]
    n_words = counts.filter(col("clean") + col("support") >= min_support).count()
    return max(min_support, math.log(n_words + 1, 1 / toxic_rate))


def _stem_counts(counts: DataFrame) -> DataFrame:
    """Sum word counts by stem. Support excludes the most frequent form, which is no evidence for other suffixes."""
    stems = (
        when(F.length("word") >= length, left("word", lit(length)))
        for length in STEM_LENGTHS
    )
    word_stems = counts.withColumn("stem", explode(array_compact(array(*stems))))
    return word_stems.groupBy(concat("stem", lit(SUFFIX_WILDCARD)).alias("word")).agg(
        F.sum("clean").alias("clean"),
        (F.sum("support") - F.max("support")).alias("support"),
    )


def _learn_lexicon(counts: DataFrame, min_support: float, min_weight: float) -> Lexicon:
    """Select the toxic terms and allowlist their lookalikes from non-toxic documents.

    The more lookalikes a term has, the more likely an unseen near match is another benign word rather than a typo.
    This discount does not apply to obfuscated spellings, which keep their weight.
    """
    weight = col("support") / (col("support") + col("clean") + 2)
    selected = counts.union(_stem_counts(counts)).filter(
        (col("support") >= min_support) & (weight >= min_weight)
    )
    weights = dict(selected.select("word", weight).collect())

    def find_nearest_terms(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = FuzzyLexicon(weights)
        for words in batches:
            yield pa.array(
                [
                    match and match[1]
                    for match in map(automaton.match, words.to_pylist())
                ],
                pa.string(),
            )

    matches = counts.filter("clean > 0").select(
        "word", arrow_udf(find_nearest_terms, "string")("word").alias("term")
    )
    lookalikes = dict(
        matches.filter("word != term")
        .groupBy("term")
        .agg(collect_list("word"))
        .collect()
    )
    terms = {
        term: _build_discounted_term(term, weights[term], lookalikes.get(term, []))
        for term in sorted(weights)
    }
    return Lexicon(
        terms, frozenset(word for words in lookalikes.values() for word in words)
    )


def _build_discounted_term(term: str, weight: float, lookalikes: list[str]) -> Term:
    """Build a term with typo discounts. Lookalikes with a different first letter discount only first-letter typos."""
    same_initial_count = 1 + sum(word[0] == term[0] for word in lookalikes)
    first_letter_factor = (same_initial_count / (1 + len(lookalikes))) ** 2
    return Term(
        weight,
        Term().per_edit / same_initial_count**2,
        first_letter=first_letter_factor,
    )


def _fit_logistic(features: np.ndarray, targets: np.ndarray) -> tuple[float, ...]:
    """Fit MAP coefficients with damped Newton steps, using a Gaussian prior centered on the defaults."""
    prior = np.array(DEFAULT_COEFFICIENTS)
    coefficients = prior.copy()
    for _ in range(_NEWTON_STEPS):
        predicted = (1 + np.tanh(features @ coefficients / 2)) / 2
        gradient = features.T @ (targets - predicted) - _PRIOR_PRECISION * (
            coefficients - prior
        )
        neg_hessian = (
            features.T * predicted * (1 - predicted)
        ) @ features + _PRIOR_PRECISION * np.eye(len(prior))
        step = np.linalg.solve(neg_hessian, gradient)
        coefficients += step / max(1.0, np.abs(step).max())
    return tuple(coefficients.round(9).tolist())
