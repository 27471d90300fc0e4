"""Data quality tests. Each test returns its failing rows and passes if there are none."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import ClassVar, Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    lit,
    map_from_arrays,
    struct,
    when,
)
from pyspark.sql.types import StructType

from meterhouse.operators.joins import lookup_join
from meterhouse.sources.frames import create_small_df, union_all

Models = Mapping[str, DataFrame]


@dataclass(frozen=True)
class DataTest:
    """Not-null or uniqueness test on a single column of a model."""

    model: str
    column: str
    kind: Literal["not_null", "unique"]

    def __post_init__(self):
        if self.kind not in ("not_null", "unique"):
            raise ValueError(f"Unknown kind of test {self.kind!r}")

    def failing_rows(self, models: Models) -> DataFrame:
        """Return the null rows for a not-null test, or the duplicate values for a uniqueness test."""
        df = models[self.model]
        return (
            null_rows(df, self.column)
            if self.kind == "not_null"
            else find_duplicate_keys(df, [self.column])
        )


@dataclass(frozen=True)
class RelationshipTest:
    """Referential integrity test: every non-null foreign key must exist in the ``parent`` model."""

    model: str
    column: str
    parent: str
    parent_column: str
    kind: ClassVar[str] = "relationship"

    def parent_keys(self, models: Models) -> DataFrame:
        """Return the distinct parent keys, aliased to the foreign key column name."""
        return (
            models[self.parent]
            .select(col(self.parent_column).alias(self.column))
            .distinct()
        )

    def failing_rows(self, models: Models) -> DataFrame:
        """Return the rows whose foreign key has no match in the parent."""
        child_df = models[self.model].filter(col(self.column).isNotNull())
        return lookup_join(
            child_df, self.parent_keys(models), [self.column], "left_anti"
        )


@dataclass(frozen=True)
class RuleTest:
    """Row-level test that fails where a SQL ``condition`` is false. ``column`` holds the rule name for reporting."""

    model: str
    column: str
    condition: str
    kind: ClassVar[str] = "rule"

    def failing_rows(self, models: Models) -> DataFrame:
        """Return the rows that violate the rule."""
        return models[self.model].filter(f"NOT ({self.condition})")


@dataclass(frozen=True)
class ContractTest:
    """Schema contract test: declared columns must exist with exact types, and required columns must have no nulls."""

    model: str
    columns: str
    column: ClassVar[None] = None
    kind: ClassVar[str] = "contract"

    def failing_rows(self, models: Models) -> DataFrame:
        """Return the ``contract_report`` rows for columns that violate the contract."""
        return contract_report(
            models[self.model], StructType.fromDDL(self.columns)
        ).filter("status <> 'ok'")


AnyTest = DataTest | RelationshipTest | RuleTest | ContractTest


class DataTestsFailed(RuntimeError):
    """Raised when at least one data test fails. ``report`` holds the results of all tests."""

    def __init__(self, message: str, report: DataFrame):
        super().__init__(message)
        self.report = report


def null_rows(df: DataFrame, column: str) -> DataFrame:
    """Return the rows where ``column`` is null."""
    return df.filter(col(column).isNull())


def null_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Run the not-null test on ``columns`` (default: all) in one pass. Use ``null_rows`` to get the failing rows."""
    failures = _null_counts(columns or df.columns)
    return (
        df.agg(count("*").alias("row_count"), failures.alias("nulls"))
        .select("row_count", explode("nulls").alias("column_name", "failures"))
        .selectExpr("column_name", "row_count", "failures", "failures = 0 AS passed")
    )


def find_duplicate_keys(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their row count in ``n_records``. Keys containing a null are ignored."""
    for column in key_columns:
        df = df.filter(col(column).isNotNull())
    return (
        df.groupBy(*key_columns)
        .agg(count("*").alias("n_records"))
        .filter("n_records > 1")
    )


def find_orphan_keys(df: DataFrame, parents: Mapping[str, DataFrame]) -> DataFrame:
    """Return unmatched non-null foreign keys as ``column_name``, ``missing_value`` and ``failing_rows``.

    ``parents`` maps each foreign key column to a single-column DataFrame of valid keys. The input is scanned once and
    aggregated by value, so only distinct values are joined.
    """
    columns = list(parents)
    column_name = coalesce(*(when(col(name).isNotNull(), name) for name in columns))
    value = coalesce(*(col(name).cast("string") for name in columns))
    key_counts = (
        df.groupingSets([[name] for name in columns], *columns)
        .agg(count("*").alias("failing_rows"))
        .select(
            column_name.alias("column_name"),
            value.alias("missing_value"),
            "failing_rows",
        )
        .filter("column_name IS NOT NULL")
    )
    parent_keys = union_all(
        keys.select(
            lit(name).alias("column_name"),
            keys[0].cast("string").alias("missing_value"),
        )
        for name, keys in parents.items()
    )
    return key_counts.join(parent_keys, ["column_name", "missing_value"], "left_anti")


def find_rule_violations(df: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Return one row per input row and violated ``rule``. Rules are named SQL conditions; a null result passes."""
    violation_flags = [expr(f"({condition}) IS FALSE") for condition in rules.values()]
    violated_rules = array(
        *(when(flag, name) for name, flag in zip(rules, violation_flags, strict=True))
    )
    failing_df = df.filter(
        " OR ".join(f"NOT ({condition})" for condition in rules.values())
    )
    return failing_df.select(explode(violated_rules).alias("rule"), "*").filter(
        "rule IS NOT NULL"
    )


def contract_report(df: DataFrame, contract: StructType) -> DataFrame:
    """Report each declared column's ``status``: missing, wrong_type, has_nulls (required columns only) or ok."""
    actual_types = dict(df.dtypes)
    column_checks = [
        struct(
            lit(field.name).alias("column_name"),
            lit(field.dataType.simpleString()).alias("expected_type"),
            lit(actual_types.get(field.name)).cast("string").alias("actual_type"),
            (
                _null_count(field.name)
                if field.name in actual_types
                else lit(None).cast("bigint")
            ).alias("null_count"),
            lit(not field.nullable).alias("required"),
        )
        for field in contract
    ]
    status = expr("""CASE WHEN actual_type IS NULL THEN 'missing'
                WHEN actual_type <> expected_type THEN 'wrong_type'
                WHEN required AND null_count > 0 THEN 'has_nulls'
                ELSE 'ok' END""")
    column_stats = df.agg(array(*column_checks).alias("declared")).select(
        inline("declared")
    )
    return column_stats.withColumn("status", status).drop("required")


def run_tests(models: Models, tests: Sequence[AnyTest]) -> DataFrame:
    """Return one row per test: ``model``, ``column_name``, ``test``, ``model_rows``, ``failures`` and ``passed``.

    All tests on a model share a single scan, except uniqueness tests.
    """
    reports = []
    for model in dict.fromkeys(test.model for test in tests):
        model_tests = [test for test in tests if test.model == model]
        if single_pass_tests := [test for test in model_tests if test.kind != "unique"]:
            reports.append(
                _format_test_report(
                    _failure_counts(models, model, single_pass_tests), model
                )
            )
        unique_columns = [test.column for test in model_tests if test.kind == "unique"]
        reports += [
            _format_test_report(_count_duplicates(models[model], column), model)
            for column in unique_columns
        ]
    return union_all(reports)


def enforce_tests(models: Models, tests: Sequence[AnyTest]) -> DataFrame:
    """Run the tests eagerly and return the report, or raise ``DataTestsFailed`` if any test fails."""
    lazy_report = run_tests(models, tests)
    results = lazy_report.collect()
    report = create_small_df(lazy_report.sparkSession, results, lazy_report.schema)
    if failed := [row for row in results if not row.passed]:
        details = ", ".join(
            f"{row.test} on {row.model}.{row.column_name or '*'} ({row.failures})"
            for row in failed
        )
        raise DataTestsFailed(f"Data tests failed: {details}", report)
    return report


def _null_count(column: str) -> Column:
    return count("*") - count(column)


def _null_counts(columns: Sequence[str]) -> Column:
    return map_from_arrays(lit(list(columns)), array(*map(_null_count, columns)))


def _failure_counts(models: Models, model: str, tests: Sequence[AnyTest]) -> DataFrame:
    df, result_structs = models[model], []
    for index, test in enumerate(tests):
        match test:
            case DataTest():
                failures = _null_count(test.column)
            case RuleTest():
                failures = count_if(~expr(test.condition))
            case ContractTest():
                failures = _count_contract_violations(
                    models[model], StructType.fromDDL(test.columns)
                )
            case RelationshipTest():
                match_column = f"_has_parent_{index}"
                df = lookup_join(
                    df,
                    test.parent_keys(models).withColumn(match_column, lit(True)),
                    [test.column],
                )
                failures = count(test.column) - count(match_column)
        labels = lit(test.column).cast("string").alias("column_name"), lit(
            test.kind
        ).alias("test")
        result_structs.append(struct(*labels, failures.alias("failures")))
    counts = df.agg(
        count("*").alias("row_count"), array(*result_structs).alias("outcomes")
    )
    return counts.select("row_count", inline("outcomes"))


def _count_contract_violations(df: DataFrame, contract: StructType) -> Column:
    matching_fields = [
        field
        for field in contract
        if (field.name, field.dataType.simpleString()) in df.dtypes
    ]
    null_violations = (
        (_null_count(field.name) > 0).cast("bigint")
        for field in matching_fields
        if not field.nullable
    )
    return sum(
        null_violations, lit(len(contract) - len(matching_fields)).cast("bigint")
    )


def _count_duplicates(df: DataFrame, column: str) -> DataFrame:
    return (
        df.groupBy(col(column).alias("value"))
        .agg(count("*").alias("copies"))
        .agg(
            lit(column).alias("column_name"),
            lit("unique").alias("test"),
            expr("coalesce(sum(copies), 0) AS row_count"),
            expr("count_if(value IS NOT NULL AND copies > 1) AS failures"),
        )
    )


def _format_test_report(counts: DataFrame, model: str) -> DataFrame:
    return counts.select(
        lit(model).alias("model"),
        "column_name",
        "test",
        col("row_count").alias("model_rows"),
        "failures",
        expr("failures = 0 AS passed"),
    )
