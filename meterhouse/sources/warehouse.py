"""A directory of versioned tables, named ``<namespace>.<table>``."""

from __future__ import annotations

from pyspark.sql import SparkSession

from meterhouse.sources.locations import Location
from meterhouse.sources.scratch import RunFolder
from meterhouse.sources.tables import VersionedTable


def checked_table_name(name: str) -> str:
    """Validate and return ``name``. Raises ``ValueError`` unless it is two identifiers separated by a dot."""
    namespace, _, table = name.partition(".")
    if not (namespace.isidentifier() and table.isidentifier()):
        raise ValueError(f"Expected a name of the form namespace.table, not {name!r}")
    return name


class Warehouse:
    """A catalog that resolves tables by name. Each namespace is a directory, created with its first table."""

    def __init__(self, root: Location):
        self.spark = root.spark
        self.root = root
        self.raw = self.table("raw.trips")
        self.staging = self.table("staging.stg_trips")
        self.fact = self.table("marts.fct_trips")
        self.calendar = self.table("marts.dim_date")
        self.zones = self.table("marts.dim_zones")

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse that lasts for the lifetime of the Spark application."""
        return cls(RunFolder(spark) / "warehouse")

    def table(self, name: str) -> VersionedTable:
        """Return a handle to a table, which need not exist yet."""
        return VersionedTable(self.root / checked_table_name(name).replace(".", "/"))

    def table_names(self) -> list[str]:
        """List the qualified names of all existing tables."""
        names = [
            f"{namespace}.{table}"
            for namespace in filter(str.isidentifier, self.root.names())
            for table in filter(str.isidentifier, (self.root / namespace).names())
        ]
        return [name for name in names if self.table(name).exists()]

    def register_views(self) -> None:
        """Register the current version of each table as a temporary view named ``<namespace>_<table>``."""
        for name in self.table_names():
            self.table(name).read().createOrReplaceTempView(name.replace(".", "_"))
