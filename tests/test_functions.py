"""Tests for column expressions, focusing on cases where they differ from Spark's built-in equivalents."""

from datetime import date, datetime

import pytest
from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, repeat

from meterhouse.functions import measures, parsing, paths, wallclock
from tests.comparison import collect_rows


@pytest.fixture
def evaluate(spark):
    return lambda *columns: collect_rows(
        spark.range(0, 1, numPartitions=1).select(*columns)
    )[0]


def at(iso_timestamp: str) -> Column:
    return wallclock.timestamp_ntz_lit(datetime.fromisoformat(iso_timestamp))


@pytest.mark.parametrize(
    ("start", "end", "minutes"),
    [
        ("2025-01-06 10:00:59", "2025-01-06 10:01:01", 1),
        ("2025-01-06 10:00:01", "2025-01-06 10:00:59", 0),
        ("2025-01-31 23:59:59", "2025-02-01 00:00:00", 1),
        ("2025-03-09 01:50:00", "2025-03-09 02:10:00", 20),
        ("2024-11-03 00:30:00", "2024-11-03 02:30:00", 120),
        ("2025-01-06 10:01:00", "2025-01-06 10:00:59", -1),
    ],
)
def test_minutes_between_counts_wall_clock_minute_boundaries(
    evaluate, start, end, minutes
):
    assert evaluate(wallclock.minutes_between(at(start), at(end))) == (minutes,)


def test_preserves_hour_of_timestamp_in_dst_gap(evaluate):
    dst_gap_time = at("2025-03-09 02:30:00")
    assert evaluate(
        wallclock.hour_of(dst_gap_time), wallclock.hour_start(dst_gap_time)
    ) == (2, datetime(2025, 3, 9, 2))


@pytest.mark.parametrize(
    ("day", "name", "weekend"),
    [
        (3, "Friday", False),
        (4, "Saturday", True),
        (5, "Sunday", True),
        (6, "Monday", False),
    ],
)
def test_day_name_and_is_weekend(evaluate, day, name, weekend):
    date_col = lit(date(2025, 1, day))
    assert evaluate(wallclock.day_name(date_col), wallclock.is_weekend(date_col)) == (
        name,
        weekend,
    )


def test_safe_ratio_returns_null_for_non_positive_denominator(evaluate):
    assert evaluate(
        *(
            measures.safe_ratio(lit(3.0), lit(denominator))
            for denominator in (2.0, 0.0, -1.0)
        )
    ) == (1.5, None, None)


def test_trip_key_has_microsecond_precision(evaluate):
    first_key, second_key = (
        measures.trip_key(lit(1), at(f"2025-01-06 10:00:00.00000{micros}"))
        for micros in (0, 1)
    )
    assert evaluate(
        first_key != second_key, measures.trip_key(lit(None), at("2025-01-06"))
    ) == (True, None)


# The malformed strings are synthetic.
@pytest.mark.parametrize(
    ("type_name", "outcomes"),
    [
        (
            "bigint",
            {
                "007": 7,
                "-1": -1,
                "1.0": None,
                "+1": None,
                "1\n": None,
                "１": None,
                "1234567890": None,
            },
        ),
        (
            "double",
            {"2.50": 2.5, "3": 3.0, "NaN": None, "1e3": None, ".5": None, "1,5": None},
        ),
        (
            "timestamp_ntz",
            {
                "2024-02-29 00:00:00": datetime(2024, 2, 29),
                "2025-02-29 00:00:00": None,
                "2025": None,
            },
        ),
    ],
)
def test_parse_as_requires_full_format_match(evaluate, type_name, outcomes):
    assert evaluate(
        *(parsing.parse_as(lit(text), type_name) for text in outcomes)
    ) == tuple(outcomes.values())


def test_is_string_array_handles_large_registry(evaluate):
    entries = concat(lit("["), repeat(lit('"landing/a\\"b.parquet", '), 200_000))
    assert evaluate(
        *(
            parsing.is_string_array(concat(entries, lit(suffix)))
            for suffix in ('""]', "1]")
        )
    ) == (True, False)


def test_escaped_paths_do_not_collide(evaluate):
    names = evaluate(
        *(paths.escape_path(lit(path)) for path in ("a/b", "a-b", "a%2Fb"))
    )
    assert len(set(names)) == 3 and not any("/" in name for name in names)
