"""Landing zone files for all tables, and the registries that track which ones have been loaded.

``registries`` has a unique ``table_name`` and a ``body``. A body is unreadable unless it is a JSON array of strings.
An unreadable registry is reported and never treated as empty, since that would reload all of the table's files.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_except,
    array_min,
    bool_and,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    from_json,
    lit,
    regexp_extract,
    sequence,
)

from meterhouse.catalog.commits import TABLE, TABLE_FILE, CommitLog
from meterhouse.functions.parsing import is_string_array
from meterhouse.functions.paths import extract_table_name
from meterhouse.functions.wallclock import month_index
from meterhouse.ingest.periods import Period
from meterhouse.operators.joins import lookup_join
from meterhouse.sources.tables import VersionedTable

# There are no deliveries before this year, so partitions with an earlier year are invalid.
FIRST_DELIVERY_YEAR = 2009

_MONTH_PARTITION_PATTERN = r"\Alanding/[^/]+/year=([0-9]{4})/month=(0[1-9]|1[0-2])/"


def get_landed_files(objects: DataFrame) -> DataFrame:
    """Return the Parquet objects under ``landing/<table_name>/``, with ``table_name`` parsed from the path."""
    path = col("object_path")
    landed = objects.filter(path.startswith("landing/") & path.endswith(".parquet"))
    return landed.withColumn("table_name", extract_table_name(path)).filter(
        "table_name <> ''"
    )


def unreadable_registries(registries: DataFrame) -> DataFrame:
    """Return the registries whose body is not a JSON array of strings."""
    return registries.filter(~is_string_array(col("body")))


def get_registered_files(registries: DataFrame) -> DataFrame:
    """Explode readable registries into rows of ``table_name`` and ``file_path``. Duplicates are preserved."""
    readable = registries.filter(is_string_array(col("body")))
    return readable.select(
        *TABLE, explode(from_json("body", "array<string>")).alias("file_path")
    )


def find_unregistered_files(objects: DataFrame, registries: DataFrame) -> DataFrame:
    """Return unregistered landed files with status ``pending``, or ``blocked`` if their registry is unreadable."""
    registered = (
        get_registered_files(registries)
        .withColumnRenamed("file_path", "object_path")
        .distinct()
    )
    unregistered = get_landed_files(objects).join(
        registered, [*TABLE, "object_path"], "left_anti"
    )
    blocked = unreadable_registries(registries).selectExpr(
        *TABLE, "'blocked' AS status"
    )
    return unregistered.join(blocked, TABLE, "left").selectExpr(
        "object_path",
        *TABLE,
        "size_bytes",
        "modified_at",
        "coalesce(status, 'pending') AS status"
    )


def mark_all_loaded(
    objects: DataFrame,
    registries: DataFrame,
    target: VersionedTable,
    quarantine: VersionedTable,
) -> None:
    """Merge landed files into each registry and write it to ``target`` as a sorted JSON array with ``added_count``.

    Unreadable registries are written unchanged with a null count, and are also recorded in ``quarantine``.
    Each registry is a single value, so a table's distinct paths must fit in one task's memory.
    """
    unreadable = unreadable_registries(registries).select(*TABLE, "body")
    paths = _merge_landed_paths(get_registered_files(registries), objects)
    bodies = (
        paths.unionByName(registries.select(*TABLE), allowMissingColumns=True)
        .groupBy(*TABLE)
        .agg(
            expr("to_json(sort_array(collect_list(file_path))) AS body"),
            count_if("is_new").alias("added_count"),
        )
    )
    quarantined = quarantine.replace(unreadable).read()
    target.replace(
        bodies.join(quarantined, TABLE, "left_anti").unionByName(
            quarantined, allowMissingColumns=True
        )
    )


def update_registry_entries(
    objects: DataFrame,
    registries: DataFrame,
    target: VersionedTable,
    quarantine: VersionedTable,
) -> None:
    """Write one row per registered or landed path to ``target``, so there is no limit on paths per table.

    A path ``is_new`` unless it appears in its registry or was written by a previous run. Unreadable registries are
    recorded unchanged in ``quarantine``, and no entries are added for their tables.
    """
    blocked = (
        quarantine.replace(unreadable_registries(registries).select(*TABLE, "body"))
        .read()
        .select(*TABLE)
    )
    registered = get_registered_files(registries)
    paths = _merge_landed_paths(
        (
            registered.union(target.read().select(*TABLE_FILE))
            if target.exists()
            else registered
        ),
        objects,
    )
    flagged_paths = lookup_join(paths, blocked.withColumn("blocked", lit(True)), TABLE)
    target.replace(
        flagged_paths.filter("blocked IS NULL OR NOT is_new").drop("blocked")
    )


def find_registry_discrepancies(registries: DataFrame, log: CommitLog) -> DataFrame:
    """Return landed paths that are loaded but not registered, or vice versa, labeled by ``problem``.

    An unreadable registry produces a single row with a null path instead.
    """
    loaded = log.events().filter("is_add AND startswith(file_path, 'landing/')")
    unreadable = unreadable_registries(registries).selectExpr(
        *TABLE, "'unreadable' AS problem"
    )
    return (
        loaded.selectExpr(*TABLE_FILE, "true AS in_table")
        .unionByName(
            get_registered_files(registries).withColumn("in_table", lit(False))
        )
        .groupBy(*TABLE_FILE)
        .agg(
            expr("bool_or(in_table) AS in_table"),
            expr("bool_or(NOT in_table) AS in_registry"),
        )
        .filter("in_table <> in_registry")
        .selectExpr(
            *TABLE_FILE, "if(in_table, 'not_in_registry', 'not_in_table') AS problem"
        )
        .join(unreadable, TABLE, "left_anti")
        .unionByName(unreadable, allowMissingColumns=True)
    )


def find_duplicate_files(objects: DataFrame) -> DataFrame:
    """Return landed files whose ``etag`` and size match an earlier file in the same table, with the original's path."""
    content_key = [*TABLE, "etag", "size_bytes"]
    files = get_landed_files(objects).filter("etag IS NOT NULL")
    originals = (
        files.groupBy(*content_key)
        .agg(
            expr("min(struct(modified_at, object_path)).object_path AS original_path"),
            count("*").alias("copies"),
        )
        .filter("copies > 1")
    )
    duplicates = lookup_join(files, originals, content_key, "inner").filter(
        "object_path <> original_path"
    )
    return duplicates.select("object_path", *TABLE, "original_path", "size_bytes")


def find_missing_months(objects: DataFrame, end_period: Period) -> DataFrame:
    """Return each ``year`` and ``month`` with no landed files, from a table's earliest month through ``end_period``.

    Each table's months are collected into a set, whose size is bounded by the date range regardless of file count.
    """
    year, month = (
        regexp_extract("object_path", _MONTH_PARTITION_PATTERN, group).try_cast("int")
        for group in (1, 2)
    )
    first, last = (
        month_index(lit(y), lit(m)) for y, m in ((FIRST_DELIVERY_YEAR, 1), end_period)
    )
    return (
        get_landed_files(objects)
        .select(*TABLE, month_index(year, month).alias("covered"))
        .filter(col("covered").between(first, last))
        .groupBy(*TABLE)
        .agg(collect_set("covered").alias("covered"))
        .select(
            *TABLE,
            explode(
                array_except(sequence(array_min("covered"), last), "covered")
            ).alias("gap")
        )
        .selectExpr(*TABLE, "gap div 12 AS year", "pmod(gap, 12) + 1 AS month")
    )


def _merge_landed_paths(registered: DataFrame, objects: DataFrame) -> DataFrame:
    """Union and deduplicate each table's registered and landed paths, flagging unregistered ones as ``is_new``."""
    landed = get_landed_files(objects).selectExpr(
        *TABLE, "object_path AS file_path", "true AS is_new"
    )
    all_paths = landed.unionByName(registered.withColumn("is_new", lit(False)))
    return all_paths.groupBy(*TABLE_FILE).agg(bool_and("is_new").alias("is_new"))
