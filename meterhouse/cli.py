"""Ingest monthly taxi trip deliveries, build and test the marts, generate reports, and run table maintenance."""

import argparse
import sys
from collections.abc import Callable, Iterable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from meterhouse.catalog.history import get_snapshot_history
from meterhouse.catalog.stored import build_commit_log
from meterhouse.ingest.acceptance import DeliveryChecks
from meterhouse.ingest.backfill import backfill
from meterhouse.ingest.deliveries import DeliverySource
from meterhouse.ingest.landing import LandingArea
from meterhouse.ingest.periods import Period
from meterhouse.ingest.raw import DeliveryFailed, Ingestion, Outcome, signal_by_file
from meterhouse.lifecycle.loads import reload_deliveries
from meterhouse.lifecycle.maintenance import MaintenancePolicy, maintain
from meterhouse.plans.marts import (
    STRICT_TESTS,
    ZONE_COLUMNS,
    build_marts,
    check_marts,
    refresh_marts,
)
from meterhouse.quality.checks import AnyTest, DataTestsFailed
from meterhouse.quality.monitors import measure_freshness
from meterhouse.query_index import discover_queries
from meterhouse.reports.editions import ingest_and_publish_reports
from meterhouse.reports.hourly import hourly_report
from meterhouse.session import get_session
from meterhouse.sources.datasets import TRIP_CONTRACT
from meterhouse.sources.frames import create_small_df
from meterhouse.sources.ledger import damaged_files
from meterhouse.sources.locations import Location
from meterhouse.sources.schemas import SchemaMismatch
from meterhouse.sources.snapshots import ConcurrentWrite, MovedTable, UnknownVersion
from meterhouse.sources.tables import MissingTable
from meterhouse.sources.warehouse import Warehouse, checked_table_name

Options = argparse.Namespace
Job = Callable[[SparkSession, Options], DataFrame]

# Errors whose message alone is actionable for an operator. All others propagate with a stack trace.
_EXPECTED_FAILURES = (
    ConcurrentWrite,
    DataTestsFailed,
    DeliveryFailed,
    MissingTable,
    MovedTable,
    SchemaMismatch,
    UnknownVersion,
)

_QUERIES = {
    name.rpartition(".")[2]: query for name, query in discover_queries().items()
}
_POLICY = MaintenancePolicy()
_MIB = 2**20


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status, which is 1 if the job failed."""
    options = _build_parser().parse_args(argv)
    try:
        result_df = options.job(get_session(options.master), options)
    except _EXPECTED_FAILURES as error:
        print(f"meterhouse: {error}", file=sys.stderr)
        return 1
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(options.rows, truncate=False)
    return 0


def _run_ingest(spark: SparkSession, options: Options) -> DataFrame:
    """Land and register the given months. A missing or unreadable delivery fails the run."""
    return _outcomes_to_df(
        spark, _build_ingestion(spark, options).run(options.source, options.months)
    )


def _run_reissue(spark: SparkSession, options: Options) -> DataFrame:
    """Land republished deliveries alongside the originals and overwrite their months in the raw table."""
    return _outcomes_to_df(
        spark,
        _build_ingestion(spark, options).run(
            options.source, options.months, reissue=True
        ),
    )


def _run_backfill(spark: SparkSession, options: Options) -> DataFrame:
    """Backfill a range of months, continuing if a month fails."""
    audit_table = _get_warehouse(spark, options).table("audit.backfills")
    return _outcomes_to_df(
        spark,
        backfill(
            _build_ingestion(spark, options),
            options.source,
            options.first,
            options.last,
            audit_table,
        ),
    )


def _run_replay(spark: SparkSession, options: Options) -> DataFrame:
    """Rebuild the raw table using only the landing area."""
    return _outcomes_to_df(spark, _build_ingestion(spark, options).replay())


def _run_reload(spark: SparkSession, options: Options) -> DataFrame:
    """Overwrite the raw table's rows for each load_month in the input, bypassing the landing area."""
    raw_table = _get_warehouse(spark, options).raw
    reload_deliveries(raw_table, spark.read.parquet(options.reissue))
    return raw_table.read_last_write().groupBy("load_month").count()


def _run_deliveries(spark: SparkSession, options: Options) -> DataFrame:
    """Show the size and freshness of each delivery in the raw table."""
    return measure_freshness(_build_ingestion(spark, options).read()).orderBy(
        "load_month"
    )


def _run_build(spark: SparkSession, options: Options) -> DataFrame:
    """Rebuild the staging, fact and calendar tables from the raw table and run their data tests."""
    zones_df = spark.read.parquet(options.zones) if options.zones else None
    return build_marts(
        _get_warehouse(spark, options), zones_df, STRICT_TESTS if options.zones else ()
    )


def _run_refresh(spark: SparkSession, options: Options) -> DataFrame:
    """Incrementally refresh the marts from the raw table and test the new rows."""
    warehouse = _get_warehouse(spark, options)
    return refresh_marts(warehouse, more_tests=_get_last_build_tests(warehouse))


def _run_test(spark: SparkSession, options: Options) -> DataFrame:
    """Run the data tests on the stored marts."""
    warehouse = _get_warehouse(spark, options)
    return check_marts(warehouse, _get_last_build_tests(warehouse))


def _run_report(spark: SparkSession, options: Options) -> DataFrame:
    """Show demand, revenue and tipping by hour of day, from the stored fact table."""
    return hourly_report(_get_warehouse(spark, options).fact.read())


def _run_publish(spark: SparkSession, options: Options) -> DataFrame:
    """Ingest the given months, update and test the marts, and publish editions of the hourly report."""
    report_table = ingest_and_publish_reports(
        _get_landing_area(spark, options),
        _get_warehouse(spark, options),
        options.source,
        options.months,
    )
    return report_table.read().orderBy(
        "through_month", "pickup_hour", ascending=[False, True]
    )


def _run_sql(spark: SparkSession, options: Options) -> DataFrame:
    """Run a Spark SQL statement against the stored tables, registered as views such as marts_fct_trips."""
    _get_warehouse(spark, options).register_views()
    return spark.sql(options.statement)


def _run_history(spark: SparkSession, options: Options) -> DataFrame:
    """List a table's versions with their file and row counts, newest first."""
    commit_log = build_commit_log([_get_warehouse(spark, options).table(options.table)])
    return (
        get_snapshot_history(commit_log)
        .drop("snapshot_id")
        .orderBy("version_no", ascending=False)
    )


def _run_verify(spark: SparkSession, options: Options) -> DataFrame:
    """List a table's files that have gone missing or been truncated since they were recorded."""
    return damaged_files(_get_warehouse(spark, options).table(options.table))


def _run_rollback(spark: SparkSession, options: Options) -> DataFrame:
    """Roll back a table to an earlier version."""
    snapshot = (
        _get_warehouse(spark, options).table(options.table).rollback(options.version)
    )
    return create_small_df(
        spark,
        [(snapshot.version, snapshot.parent)],
        "version_no bigint, restored_version bigint",
    )


def _run_maintain(spark: SparkSession, options: Options) -> DataFrame:
    """Compact a table, expire its old versions, and record the files eligible for deletion."""
    retention = timedelta(days=options.retention_days)
    min_orphan_age = timedelta(days=options.orphan_days)
    policy = MaintenancePolicy(options.target_mib * _MIB, retention, min_orphan_age)
    return maintain(
        _get_warehouse(spark, options).table(options.table), policy
    ).partitions.orderBy("partition")


def _run_query(spark: SparkSession, options: Options) -> DataFrame:
    """Run a named query on a dataset directory."""
    return _QUERIES[options.name](spark, options.data)


def _get_warehouse(spark: SparkSession, options: Options) -> Warehouse:
    return Warehouse(Location(spark, options.warehouse))


def _get_landing_area(spark: SparkSession, options: Options) -> LandingArea:
    return LandingArea(Location(spark, options.landing))


def _build_ingestion(spark: SparkSession, options: Options) -> Ingestion:
    warehouse = _get_warehouse(spark, options)
    checks = None
    if (max_age_hours := getattr(options, "max_age_hours", None)) is not None:
        results_table = warehouse.table("audit.delivery_checks")
        checks = DeliveryChecks(
            StructType.fromDDL(TRIP_CONTRACT),
            timedelta(hours=max_age_hours),
            results_table,
        )
    signal = signal_by_file(warehouse.raw.location / "signals")
    return Ingestion(
        _get_landing_area(spark, options),
        warehouse.raw,
        on_written=signal,
        checks=checks,
    )


def _get_last_build_tests(warehouse: Warehouse) -> Sequence[AnyTest]:
    has_zones = warehouse.fact.exists() and set(ZONE_COLUMNS) <= set(
        warehouse.fact.snapshot().schema.names
    )
    return STRICT_TESTS if has_zones else ()


def _outcomes_to_df(spark: SparkSession, outcomes: Iterable[Outcome]) -> DataFrame:
    rows = [
        (str(outcome.period), outcome.status, outcome.error) for outcome in outcomes
    ]
    return create_small_df(
        spark, rows, "load_month string, status string, error string"
    )


def _make_argument_type(parse: Callable[[str], object]) -> Callable[[str], object]:
    """Wrap ``parse`` as an argparse type that reports the ``ValueError`` message, which argparse would discard."""

    def convert(text: str) -> object:
        try:
            return parse(text)
        except ValueError as error:
            raise argparse.ArgumentTypeError(str(error)) from error

    return convert


_MONTH_ARG_TYPE = _make_argument_type(Period.parse)

_ARGUMENTS = {
    "--warehouse": {"required": True, "help": "the folder of the stored tables"},
    "--landing": {"required": True, "help": "the folder where deliveries are kept"},
    "--source": {
        "required": True,
        "type": _make_argument_type(DeliverySource),
        "help": "a path with {period} for YYYY-MM",
    },
    "--max-age-hours": {
        "type": float,
        "help": "refuse a delivery that is mistyped, empty, or staler than this",
    },
    "--zones": {
        "help": "the zone lookup as Parquet; adds its dimension and the contract, rule and relationship tests"
    },
    "months": {"nargs": "+", "type": _MONTH_ARG_TYPE, "metavar": "YYYY-MM"},
    "first": {"type": _MONTH_ARG_TYPE, "help": "the first month, as YYYY-MM"},
    "last": {"type": _MONTH_ARG_TYPE, "help": "the last month, as YYYY-MM"},
    "reissue": {
        "help": "a Parquet file or folder of whole deliveries, with their load_month"
    },
    "statement": {},
    "table": {
        "type": _make_argument_type(checked_table_name),
        "help": "a name such as marts.fct_trips",
    },
    "version": {"type": int},
    "--target-mib": {
        "type": int,
        "default": _POLICY.target_file_bytes // _MIB,
        "help": "the size to merge files to",
    },
    "--retention-days": {
        "type": float,
        "default": _POLICY.retention.days,
        "help": "how long versions stay readable",
    },
    "--orphan-days": {
        "type": float,
        "default": _POLICY.min_orphan_age.days,
        "help": "the least age of an orphan",
    },
    "name": {
        "choices": sorted(_QUERIES),
        "metavar": "name",
        "help": "one of %(choices)s",
    },
    "--data": {
        "required": True,
        "help": "a folder with a <table>.parquet for each input table",
    },
    "--master": {"help": "the Spark master, unless spark-submit names it"},
    "--output": {
        "help": "write the result as Parquet to this new folder instead of showing it"
    },
    "--rows": {"type": int, "default": 50, "help": "how many rows to show"},
}

_COMMANDS: dict[str, tuple[Job, list[str]]] = {
    "ingest": (
        _run_ingest,
        ["--warehouse", "--landing", "--source", "--max-age-hours", "months"],
    ),
    "reissue": (
        _run_reissue,
        ["--warehouse", "--landing", "--source", "--max-age-hours", "months"],
    ),
    "backfill": (
        _run_backfill,
        ["--warehouse", "--landing", "--source", "--max-age-hours", "first", "last"],
    ),
    "replay": (_run_replay, ["--warehouse", "--landing"]),
    "reload": (_run_reload, ["--warehouse", "reissue"]),
    "deliveries": (_run_deliveries, ["--warehouse", "--landing"]),
    "build": (_run_build, ["--warehouse", "--zones"]),
    "refresh": (_run_refresh, ["--warehouse"]),
    "test": (_run_test, ["--warehouse"]),
    "report": (_run_report, ["--warehouse"]),
    "publish": (_run_publish, ["--warehouse", "--landing", "--source", "months"]),
    "sql": (_run_sql, ["--warehouse", "statement"]),
    "history": (_run_history, ["--warehouse", "table"]),
    "verify": (_run_verify, ["--warehouse", "table"]),
    "rollback": (_run_rollback, ["--warehouse", "table", "version"]),
    "maintain": (
        _run_maintain,
        ["--warehouse", "table", "--target-mib", "--retention-days", "--orphan-days"],
    ),
    "query": (_run_query, ["name", "--data"]),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="meterhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (job, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for argument in (*arguments, "--master", "--output", "--rows"):
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser
