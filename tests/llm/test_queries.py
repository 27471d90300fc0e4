"""Tests for the named queries: SQL equivalence, JVM-only execution where guaranteed, and the CLI."""

import pytest
from pyspark.sql import DataFrameWriter

from meterhouse.llm import queries
from meterhouse.llm.__main__ import main
from meterhouse.sqltext import load_sql
from tests.comparison import assert_matches_sql


@pytest.mark.parametrize("query", [queries.url_verdicts, queries.benchmark_overlap])
def test_query_matches_reference_sql(spark, sample_dir, query):
    assert_matches_sql(
        query(spark, sample_dir), load_sql(f"llm.{query.__name__}"), sample_dir
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.document_shards,
        queries.url_verdicts,
        queries.quality_verdicts,
        queries.license_notices,
    ],
)
def test_physical_plans_have_no_python_operators_or_cross_joins(
    monkeypatch, capsys, spark, sample_dir, query
):
    original_write_parquet = DataFrameWriter.parquet

    def explain_and_write(writer, path):
        writer._df.explain()
        original_write_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    query(spark, sample_dir).explain()
    plans = capsys.readouterr().out
    assert plans.count("Physical Plan") > 1
    assert not any(
        operator in plans
        for operator in ("Python", "Arrow", "ExistingRDD", "Cartesian", "NestedLoop")
    )


def test_cli_runs_query(spark, sample_dir, sample_texts, folder):
    main(["credential_spans", "--data", sample_dir, "--output", str(folder)])
    assert spark.read.parquet(str(folder)).count() == len(sample_texts)
