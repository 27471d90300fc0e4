"""Tests for quality metrics, rule accuracy estimation and filtering of low-quality documents."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, rand, when

from meterhouse.llm.quality import ABSTAIN, BAD, GOOD, fit_label_model, classify_quality
from meterhouse.llm.queries import quality_verdicts
from meterhouse.sources.datasets import read_input
from tests.comparison import assert_same_rows
from tests.llm.brute_force import compute_base_quality_metrics
from tests.llm.corpus import make_numbered_documents, prose

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def test_metrics_match_brute_force_on_edge_case_rows(awkward_docs, awkward_rows):
    classified_df = classify_quality(awkward_docs)
    assert_same_rows(
        classified_df.select(BASE_COLUMNS),
        [
            (doc_id, *compute_base_quality_metrics(text))
            for doc_id, text in awkward_rows
        ],
    )
    assert classified_df.filter("kept IS NULL OR kept = base_failed").isEmpty()


def test_repetition_metrics_handle_boundary_cases(spark):
    texts = [
        "a a a",
        "a a a a",
        "a b c x a b c",
        "a b\nc a b c d\n \n \na b\na b\r",
        "A b c a b c",
        "#*$%&|<>!",
    ]
    expected = [
        (doc_id, *compute_base_quality_metrics(text))
        for doc_id, text in enumerate(texts)
    ]
    assert_same_rows(
        classify_quality(make_numbered_documents(spark, texts)).select(BASE_COLUMNS),
        expected,
    )


def test_ngram_hash_collisions_are_not_counted_as_repeats(spark):
    ngram_hashes_df = spark.range(300_000).select(
        F.hash(*((col("id") + offset).cast("string") for offset in range(3)))
    )
    assert ngram_hashes_df.distinct().count() < 300_000
    assert (
        classify_quality(
            make_numbered_documents(spark, [" ".join(map(str, range(300_002)))])
        )
        .first()
        .n_repeat_words
        == 0
    )


def test_label_model_estimates_rule_accuracies_without_labels(spark):
    accuracies = [0.95, 0.9, 0.8, 0.7, 0.55]
    ground_truth_df = spark.range(0, 100_000, numPartitions=2).select(
        when(rand(0) < 0.7, GOOD).otherwise(BAD).alias("truth")
    )
    votes = (
        when(rand(1000 + 10 * rule_index) < 0.2, ABSTAIN)
        .when(rand(100 + 10 * rule_index) < accuracy, ground_truth_df.truth)
        .otherwise(-ground_truth_df.truth)
        for rule_index, accuracy in enumerate(accuracies)
    )
    model = fit_label_model(
        ground_truth_df.select(array(*votes).alias("votes")), len(accuracies)
    )
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert list(model.accuracies) == [
        pytest.approx((accuracy, accuracy), abs=0.02) for accuracy in accuracies
    ]


def test_rejects_low_quality_documents_but_tolerates_one_negative_vote(spark):
    # Synthetic low-quality documents.
    low_quality_texts = [prose(seed).replace(" ", "### ") for seed in range(8)]
    low_quality_texts += [prose(seed).upper().replace(" ", "!! ") for seed in range(8)]
    clean_texts = [prose(seed, 120 if seed % 4 else 115) for seed in range(60)]
    rows = sorted(
        classify_quality(
            make_numbered_documents(spark, [*clean_texts, *low_quality_texts])
        ).collect()
    )
    assert [row.kept for row in rows] == [True] * len(clean_texts) + [False] * len(
        low_quality_texts
    )
    assert rows[0].objections == "open_lines"


def test_keeps_all_documents_in_clean_corpus(spark):
    assert (
        classify_quality(
            make_numbered_documents(
                spark, (prose(seed, 60 + seed) for seed in range(100))
            )
        )
        .filter("NOT kept")
        .isEmpty()
    )


def test_sample_metrics_match_brute_force_and_predictions_match_labels(
    spark, sample_dir, sample_texts
):
    classified_df = quality_verdicts(spark, sample_dir)
    assert_same_rows(
        classified_df.select(BASE_COLUMNS),
        [
            (doc_id, *compute_base_quality_metrics(text))
            for doc_id, text in sample_texts.items()
        ],
    )
    labels_df = read_input(spark, sample_dir, "labels").selectExpr(
        "doc_id", "quality AS good"
    )
    labelled_df = classified_df.filter("NOT base_failed").join(labels_df, "doc_id")
    assert labelled_df.agg(expr("avg(int(kept = (good = 1)))")).first()[0] > 0.99
