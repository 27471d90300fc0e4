"""Size thresholds for operator fast paths. Larger inputs use a slower path that produces the same result."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class ConfigurableLimit:
    """A limit that can be overridden in the Spark session config."""

    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the session's configured limit, or the default if unset."""
        return int(spark.conf.get(self.setting, str(self.default)))


# Maximum rows per group that a window function may process in a single task.
MAX_GROUP_ROWS = ConfigurableLimit("spark.meterhouse.maxGroupRows", 100_000)

# Maximum number of keys or hashes to broadcast. Each takes about 100 bytes in a hash table.
MAX_BROADCAST_ROWS = ConfigurableLimit("spark.meterhouse.maxBroadcastRows", 2_000_000)
