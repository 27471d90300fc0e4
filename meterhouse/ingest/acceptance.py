"""Acceptance checks that run on each delivery during ingestion, before anything is written to the raw table."""

from datetime import timedelta

from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from meterhouse.ingest.landing import read_delivery
from meterhouse.ingest.periods import Period
from meterhouse.quality.monitors import measure_freshness
from meterhouse.sources.datasets import DELIVERY
from meterhouse.sources.frames import create_small_df
from meterhouse.sources.locations import Location
from meterhouse.sources.tables import VersionedTable

ACCEPTED = "accepted"

RESULT_SCHEMA = f"folder string, {DELIVERY} string, status string, row_count bigint, age_seconds bigint"


class DeliveryChecks:
    """Checks for an ``Ingestion`` that accept a delivery or reject it as ``bad_schema``, ``empty`` or ``stale``.

    Args:
        expected_schema: The required columns and their exact types. Must include the pickup timestamp.
        max_age: The maximum gap between a delivery's latest pickup and the end of its month.
        results_table: The table that every check result is appended to.
    """

    def __init__(
        self,
        expected_schema: StructType,
        max_age: timedelta,
        results_table: VersionedTable,
    ):
        self._columns = expected_schema
        self._max_age = max_age
        self.results = results_table.create(StructType.fromDDL(RESULT_SCHEMA))

    def __call__(self, period: Period, delivery_dir: Location) -> str | None:
        """Validate a month's copied files, record the result, and return the rejection reason, if any."""
        status, row_count, age_seconds = self._judge(period, delivery_dir)
        result_df = create_small_df(
            delivery_dir.spark,
            [(str(delivery_dir), str(period), status, row_count, age_seconds)],
            RESULT_SCHEMA,
        )
        self.results.append(result_df)
        return (
            None
            if status == ACCEPTED
            else f"Refused as {status}; see {self.results.name}"
        )

    def _judge(
        self, period: Period, delivery_dir: Location
    ) -> tuple[str, int, int | None]:
        delivery_df = read_delivery(delivery_dir)
        if not {
            (field.name, field.dataType.simpleString()) for field in self._columns
        } <= set(delivery_df.dtypes):
            return "bad_schema", delivery_df.count(), None
        freshness_df = measure_freshness(
            delivery_df.withColumn(DELIVERY, lit(str(period))), self._max_age
        )
        for row_count, age_seconds, is_fresh in freshness_df.select(
            "row_count", "age_seconds", "is_fresh"
        ).collect():
            return ACCEPTED if is_fresh else "stale", row_count, age_seconds
        return "empty", 0, None
