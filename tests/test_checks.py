"""Tests that each data quality check detects the invalid input it targets."""

import pytest

from meterhouse.quality import checks
from meterhouse.quality.checks import DataTest, DataTestsFailed
from meterhouse.sources.frames import create_small_df
from tests.comparison import assert_same_rows, collect_rows


@pytest.fixture
def orders(spark):
    return create_small_df(
        spark,
        [(1, 5.0), (1, -1.0), (2, None), (None, 0.0), (None, 900.0)],
        "id bigint, amount double",
    )


def test_failure_report_includes_all_test_results(orders):
    tests = [
        DataTest("orders", column, kind)
        for column in ("id", "amount")
        for kind in ("not_null", "unique")
    ]
    with pytest.raises(DataTestsFailed, match=r"unique on orders.id \(1\)") as exc_info:
        checks.enforce_tests({"orders": orders}, tests)
    assert_same_rows(
        exc_info.value.report.drop("model"),
        [
            ("id", "not_null", 5, 2, False),
            ("id", "unique", 5, 1, False),
            ("amount", "not_null", 5, 1, False),
            ("amount", "unique", 5, 0, True),
        ],
    )


def test_failing_rows_returns_nulls_and_duplicate_keys(orders):
    assert collect_rows(
        DataTest("orders", "amount", "not_null").failing_rows({"orders": orders})
    ) == [(2, None)]
    assert collect_rows(
        DataTest("orders", "id", "unique").failing_rows({"orders": orders})
    ) == [(1, 2)]


def test_rejects_unknown_test_kind():
    with pytest.raises(ValueError, match="Unknown kind"):
        DataTest("orders", "id", "positive")


def test_null_foreign_keys_are_not_orphans(spark, orders):
    assert collect_rows(checks.find_orphan_keys(orders, {"id": spark.range(2, 3)})) == [
        ("id", "1", 2)
    ]


def test_reports_row_once_per_violated_rule(orders):
    violations_df = checks.find_rule_violations(
        orders, {"not_negative": "amount >= 0", "plausible": "amount BETWEEN 0 AND 500"}
    )
    assert_same_rows(
        violations_df,
        [("not_negative", 1, -1.0), ("plausible", 1, -1.0), ("plausible", None, 900.0)],
    )
