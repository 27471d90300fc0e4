"""Tests that compare the generic operators with plain Python reference results on skewed data."""

import math
from itertools import accumulate
from random import Random

import pytest
from pyspark.sql.functions import col, expr

from meterhouse.operators.ancestry import trace_ancestry
from meterhouse.operators.compare import diff_rows
from meterhouse.operators.joins import lookup_join
from meterhouse.operators.ordering import (
    Ordering,
    lead_struct,
    group_size,
    last_non_null,
    lag_struct,
    running_sum,
)
from meterhouse.operators.percentiles import exact_percentiles
from meterhouse.operators.regression import fit_least_squares
from meterhouse.operators.trimming import trim_outliers
from meterhouse.sources.frames import create_small_df
from tests.comparison import assert_same_rows, collect_rows


def test_range_partitioned_windows_match_full_group_windows(cramped_spark):
    rng = Random(1)
    groups = {
        key: sorted(rng.sample(range(999), size))
        for key, size in (("hot", 60), (None, 9), ("quiet", 2))
    }
    df = create_small_df(
        cramped_spark,
        [(key, value) for key in groups for value in groups[key]],
        "key string, at bigint",
    )
    ordering = Ordering.measured(df, ["key"], "at")
    assert len(ordering.cuts) > 10

    df = ordering.add(
        df,
        earlier=lag_struct("at"),
        later=lead_struct("at"),
        total=running_sum(col("at")),
        last_ten=last_non_null(expr("if(at % 10 = 0, at, NULL)")),
        size=group_size(),
    )
    expected = [
        (key, *row)
        for key, values in groups.items()
        for row in zip(
            values,
            [None, *values[:-1]],
            [*values[1:], None],
            accumulate(values),
            [
                max(
                    (value for value in values if value <= current and value % 10 == 0),
                    default=None,
                )
                for current in values
            ],
            [len(values)] * len(values),
            strict=True,
        )
    ]
    assert_same_rows(
        df.select("key", "at", "earlier.at", "later.at", "total", "last_ten", "size"),
        expected,
    )


def test_trace_ancestry_handles_long_chains_and_cycles(spark):
    chain = [(node, node - 1 if node else None, 1, node == 25) for node in range(40)]
    cycle = [
        (100, 101, 1, False),
        (101, 102, 1, False),
        (102, 100, 1, False),
        (103, 100, 1, True),
    ]
    nodes_df = create_small_df(
        spark, chain + cycle, "node bigint, parent bigint, steps bigint, marked boolean"
    )
    expected = [(node, 0, node, node <= 25) for node in range(40)] + [
        (node, None, None, True) for node, *_ in cycle
    ]
    assert_same_rows(trace_ancestry(nodes_df), expected)


def test_percentiles_are_exact_for_ties_adjacent_floats_and_extreme_magnitudes(spark):
    rng = Random(2)
    groups = {
        "ties": [0.0] * 300 + [0.2] * 100,
        "neighbours": [1 + step * 2**-52 for step in range(101)],
        None: [rng.choice([-1, 1]) * 10.0 ** rng.randint(-300, 300) for _ in range(57)],
    }
    df = create_small_df(
        spark,
        [(key, value) for key in groups for value in groups[key]],
        "key string, amount double",
    )
    percentiles = [1, 50, 75, 76, 100]
    expected = [
        (
            key,
            len(amounts),
            *(
                sorted(amounts)[math.ceil(percentile * len(amounts) / 100) - 1]
                for percentile in percentiles
            ),
        )
        for key, amounts in groups.items()
    ]
    assert set(
        collect_rows(exact_percentiles(df, ["key"], "amount", percentiles))
    ) == set(expected)


def test_least_squares_recovers_exact_fit_and_returns_nulls_when_rank_deficient(spark):
    rng = Random(3)
    points = [(rng.uniform(0, 1000), rng.uniform(0, 1000)) for _ in range(50)]
    observations = [
        *(("perfect", x, y, 5 + 2 * x - 3 * y) for x, y in points),
        *(("collinear", x, 0.1 * x + 7, y) for x, y in points),
        *(("constant", x, 0.1, y) for x, y in points),
    ]
    df = create_small_df(
        spark, observations, "key string, x double, y double, z double"
    )
    assert_same_rows(
        fit_least_squares(df, ["key"], "z", ["x", "y"]),
        [
            ("perfect", 50, 5.0, 2.0, -3.0, 0.0),
            *((key, 50, *[None] * 4) for key in ("collinear", "constant")),
        ],
    )


def test_trim_outliers_keeps_boundary_values_and_stops_at_max_passes(spark):
    groups = {
        "on_limit": [1000.1] * 9 + [1007.3],
        "endless": [1.0] * 50 + [1e3, 1e6, 1e9],
    }
    df = create_small_df(
        spark,
        [(key, value) for key in groups for value in groups[key]],
        "key string, amount double",
    )
    trimmed_df = trim_outliers(df, ["key"], "amount", max_passes=2).select(
        "key", "kept_count", "passes", "high"
    )
    assert_same_rows(trimmed_df, [("on_limit", 10, 0, 1007.3), ("endless", 51, 2, 1e3)])


def test_diff_rows_counts_duplicates_and_matches_nulls_nans_and_signed_zeros(spark):
    left_df = create_small_df(
        spark, [(None,), (math.nan,), (0.0,), (1.0,), (1.0,)], "amount double"
    )
    right_df = create_small_df(
        spark, [(None,), (math.nan,), (-0.0,), (1.0,), (2.0,)], "amount double"
    )
    assert_same_rows(diff_rows(left_df, right_df), [(1.0, 2, 1), (2.0, 0, 1)])


@pytest.mark.parametrize(
    ("nulls_match", "name_of_null"), [(False, None), (True, "nowhere")]
)
def test_lookup_join_matches_int_and_bigint_keys(spark, nulls_match, name_of_null):
    df = create_small_df(spark, [(1,), (1,), (2,), (None,)], "zone bigint")
    lookup_df = create_small_df(
        spark, [(1, "Quay"), (None, "nowhere")], "zone int, name string"
    )
    expected = [(1, "Quay"), (1, "Quay"), (2, None), (None, name_of_null)]
    assert_same_rows(
        lookup_join(df, lookup_df, ["zone"], nulls_match=nulls_match), expected
    )
