"""Build the staging, fact and calendar tables and run data tests on the stored output."""

import logging
import time
from collections.abc import Mapping, Sequence
from datetime import timedelta
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from meterhouse.plans.incremental import rebuild_table, refresh_table
from meterhouse.plans.models import (
    BY_PICKUP_MONTH,
    FACT_COLUMNS,
    repartition_by_month,
    calendar,
    enrich_trips,
    fact_rows,
    staged_trips,
)
from meterhouse.plans.zones import build_zone_dimension
from meterhouse.quality.checks import (
    AnyTest,
    ContractTest,
    DataTest,
    RelationshipTest,
    RuleTest,
    enforce_tests,
)
from meterhouse.sources.datasets import PICKUP, TRIP_CONTRACT
from meterhouse.sources.snapshots import ConcurrentWrite
from meterhouse.sources.tables import VersionedTable
from meterhouse.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

FACT_TESTS = (DataTest("fct_trips", PICKUP, "not_null"),)
TRIP_TESTS = (
    DataTest("stg_trips", PICKUP, "not_null"),
    DataTest("int_trips_enriched", PICKUP, "not_null"),
    DataTest("int_trips_enriched", "tip_pct", "not_null"),
    DataTest("int_trips_enriched", "fare_per_mile", "not_null"),
    *FACT_TESTS,
)
MART_TESTS = (
    *TRIP_TESTS,
    DataTest("dim_date", "date_key", "not_null"),
    DataTest("dim_date", "date_key", "unique"),
)

ZONE_COLUMNS = ("pu_location_id", "do_location_id")

# The cleaning rules do not guarantee these tests, so bad deliveries fail them. They require the zone dimension.
STRICT_TESTS = (
    ContractTest("fct_trips", TRIP_CONTRACT),
    RuleTest("stg_trips", "fare_not_negative", "fare_amount >= 0"),
    RelationshipTest("fct_trips", "pickup_date", "dim_date", "date_key"),
    *(
        RelationshipTest("fct_trips", column, "dim_zones", "location_id")
        for column in ZONE_COLUMNS
    ),
)

_PASSED_TESTS_TABLE = "audit.passed_tests"


def build_marts(
    warehouse: Warehouse,
    zones: DataFrame | None = None,
    more_tests: Sequence[AnyTest] = (),
    max_retries: int = 2,
    retry_delay: timedelta = timedelta(seconds=30),
) -> DataFrame:
    """Rebuild all stored models from the raw table, test them, and return the test report.

    If a ``zones`` lookup is given, also build the zone dimension and keep both zone IDs in the fact table. Build
    failures are retried. Data test failures raise ``DataTestsFailed`` without a retry.
    """
    for retries_left in range(max_retries, -1, -1):
        try:
            rebuild_table(warehouse.staging, warehouse.raw, staged_trips)
            rebuild_table(
                warehouse.fact,
                warehouse.staging,
                partial(fact_rows, also=ZONE_COLUMNS if zones else ()),
            )
            warehouse.calendar.replace(calendar(warehouse.spark))
            if zones:
                build_zone_dimension(warehouse.zones, zones)
            break
        except (PySparkException, Py4JJavaError, OSError, ConcurrentWrite) as error:
            if not retries_left:
                raise
            logger.warning(
                "The build failed and will be tried again in %s: %s", retry_delay, error
            )
            time.sleep(retry_delay.total_seconds())
    return check_marts(warehouse, more_tests)


def refresh_marts(
    warehouse: Warehouse,
    raw_version: int | None = None,
    more_tests: Sequence[AnyTest] = (),
) -> DataFrame:
    """Incrementally refresh the stored models from the raw table, test the new rows, and return the test report.

    The calendar does not depend on the trips, so it is reused if it has already passed its tests.
    """
    fact = warehouse.fact
    dim_date = warehouse.calendar
    stored_columns = fact.snapshot().schema.names if fact.exists() else []
    extra_columns = [name for name in stored_columns if name not in FACT_COLUMNS]
    refresh_table(warehouse.staging, warehouse.raw, staged_trips, raw_version)
    refresh_table(fact, warehouse.staging, partial(fact_rows, also=extra_columns))
    if (
        not dim_date.exists()
        or _tested_versions(warehouse).get(dim_date.name) != dim_date.snapshot().version
    ):
        dim_date.replace(calendar(warehouse.spark))
    return check_marts(warehouse, more_tests, skip_tested=True)


def check_marts(
    warehouse: Warehouse, more_tests: Sequence[AnyTest] = (), skip_tested: bool = False
) -> DataFrame:
    """Run the data tests on the stored models and return the report. Raises ``DataTestsFailed`` on failure.

    Successful runs are recorded in ``audit.passed_tests`` with the tested table versions. ``skip_tested`` skips trip
    segments already present in those versions, provided ``more_tests`` is unchanged and has only row-level tests.
    """
    tested = _tested_versions(warehouse)
    suite = list(map(repr, more_tests))
    can_skip = (
        skip_tested
        and tested.get("more_tests") == suite
        and all(test.kind != "unique" for test in more_tests)
    )
    tables = (warehouse.staging, warehouse.fact, warehouse.calendar)
    versions = {table.name: table.snapshot().version for table in tables}
    report = enforce_tests(
        read_stored_models(warehouse, tested if can_skip else None),
        [*MART_TESTS, *more_tests],
    )
    audit_table = warehouse.table(_PASSED_TESTS_TABLE).create(
        report.schema.toNullable()
    )
    audit_table.append(report.coalesce(1), progress={**versions, "more_tests": suite})
    return report


def read_stored_models(
    warehouse: Warehouse, since: Mapping[str, int] | None = None
) -> dict[str, DataFrame]:
    """Return the models by name for ``failing_rows``, limiting trips to those written after the ``since`` versions."""
    trips = (
        table.read_written_since((since or {}).get(table.name))
        for table in (warehouse.staging, warehouse.fact)
    )
    zones = {"dim_zones": warehouse.zones.read()} if warehouse.zones.exists() else {}
    return {**trip_models(*trips), "dim_date": warehouse.calendar.read(), **zones}


def write_facts(
    table: VersionedTable, trips: DataFrame, also: Sequence[str] = ()
) -> VersionedTable:
    """Overwrite ``table`` with the facts for ``trips`` plus the ``also`` columns, partitioned by pickup month."""
    return table.replace(fact_rows(repartition_by_month(trips), also), BY_PICKUP_MONTH)


def trip_models(staging: DataFrame, fact: DataFrame) -> dict[str, DataFrame]:
    """Return the trip models keyed by the names used in data tests. The enriched model is a view and is not stored."""
    return {
        "stg_trips": staging,
        "int_trips_enriched": enrich_trips(staging),
        "fct_trips": fact,
    }


def _tested_versions(warehouse: Warehouse) -> Mapping:
    audit_table = warehouse.table(_PASSED_TESTS_TABLE)
    return audit_table.snapshot().progress if audit_table.exists() else {}
