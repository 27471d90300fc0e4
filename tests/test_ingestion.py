"""Tests for exactly-once batch ingestion, including recovery from failed runs."""

import shutil

import pytest
from pyspark.sql.types import StructType
from meterhouse.ingest.validation import load_text_batch
from meterhouse.sources.frames import create_small_df
from tests.builders import Crash, crash, list_parquet_files, values
from tests.comparison import collect_rows


def get_statuses(outcomes) -> list[str]:
    return [outcome.status for outcome in outcomes]


def test_quarantine_preserves_raw_text(spark, warehouse, table):
    # The malformed fare is synthetic.
    batch_df = create_small_df(
        spark, [(1, " 7.5 "), (2, " $7 ")], "line_id bigint, fare_amount string"
    )
    quarantine = warehouse.table("quarantine.text")
    load_text_batch(
        batch_df, "first", StructType.fromDDL("fare_amount double"), table, quarantine
    )
    assert collect_rows(table.read()) == [(1, 7.5)]
    assert collect_rows(quarantine.read()) == [
        (2, None, {"fare_amount": " $7 "}, "fare_amount")
    ]
    assert len(list_parquet_files(quarantine.location)) == 1


def test_loads_text_batch_exactly_once_after_crash_between_table_commits(
    monkeypatch, spark, warehouse, table
):
    batch_df = create_small_df(
        spark, [(1, "7.5"), (2, "seven")], "line_id bigint, fare_amount string"
    )
    schema = StructType.fromDDL("fare_amount double")
    quarantine = warehouse.table("quarantine.text")
    with monkeypatch.context() as patch, pytest.raises(Crash):
        patch.setattr(table, "append_segments", crash)
        load_text_batch(batch_df, "first", schema, table, quarantine)
    for _ in range(2):
        load_text_batch(batch_df, "first", schema, table, quarantine)
        assert (
            values(table.read(), "line_id"),
            values(quarantine.read(), "line_id"),
        ) == ([1], [2])
