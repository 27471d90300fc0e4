"""Column expressions for parsing object paths of the form ``<bucket>/<table>/<subdir>/...``."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    get,
    left,
    length,
    lit,
    replace,
    size,
    split,
    substring,
    substring_index,
    when,
)


def extract_bucket(path: Column) -> Column:
    """Return the bucket name, which is the first path segment."""
    return substring_index(path, "/", 1)


def extract_table_name(path: Column) -> Column:
    """Return the second path segment, or null if the object is at the bucket root."""
    segments = split(path, "/", 3)
    return when(size(segments) == 3, segments[1])


def extract_table_subdir(path: Column) -> Column:
    """Return the third path segment, such as ``data`` or ``metadata``, or null if there is none."""
    return get(split(path, "/", 4), 2)


def extract_parent_dir(path: Column) -> Column:
    """Return the path without its last segment."""
    return left(path, length(path) - length(substring_index(path, "/", -1)) - 1)


def escape_path(path: Column) -> Column:
    """Percent-encode ``%`` and ``/`` to flatten a relative path into a collision-free name."""
    return replace(replace(path, lit("%"), lit("%25")), lit("/"), lit("%2F"))


def extract_partition_month(path: Column) -> Column:
    """Return ``YYYY-MM`` from the path's last ``year=YYYY/month=MM`` partition directories."""
    partition_suffix = substring_index(path, "/year=", -1)
    return concat_ws(
        "-",
        substring(partition_suffix, 1, 4),
        substring(partition_suffix, len("YYYY/month=") + 1, 2),
    )
