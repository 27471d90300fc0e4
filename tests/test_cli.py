"""Tests for the CLI commands, in the order an operator would run them."""

import re

import pytest

from meterhouse.cli import main
from tests.builders import values


@pytest.fixture
def run(spark, capsys):
    def run_command(*args: object, status: int = 0) -> str:
        assert main(list(map(str, args))) == status
        return re.sub(r" +\|", "|", "".join(capsys.readouterr()))

    return run_command


def test_failed_job_prints_error_and_returns_exit_code_one(run, folder):
    assert "There is no table" in run("report", "--warehouse", folder, status=1)


def test_named_query_writes_parquet_output(spark, run, folder, datasets):
    run("query", "hourly_kpis", "--data", datasets["sample"], "--output", folder)
    assert values(spark.read.parquet(str(folder)), "pickup_hour") == list(range(24))
