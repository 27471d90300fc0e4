"""Row-level ratio and key expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit, when


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or null if the denominator is not positive."""
    return when(denominator > 0, numerator / denominator)


def is_finite(value: Column) -> Column:
    """Return false for NaN and +/-infinity. Spark orders NaN above infinity, so one comparison covers all three."""
    return F.abs(value) < float("inf")


def trip_key(medallion: Column, pickup: Column) -> Column:
    """Build a readable trip key, or null if either part is null. Both parts are kept in full to avoid collisions."""
    return concat(medallion.cast("string"), lit("@"), pickup.cast("string"))
