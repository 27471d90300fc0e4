"""Find the latest fully readable version of each table after files have been lost or truncated."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, max_by, zeroifnull

from meterhouse.catalog.commits import TABLE, TABLE_FILE, CommitLog
from meterhouse.operators.ordering import lag_struct, running_sum


def restore_points(log: CommitLog, objects: DataFrame) -> DataFrame:
    """Return each table's current version, damaged file count, and latest version with no damaged files, if any.

    A live file is damaged unless ``objects`` contains its path with the logged size. Damaged file and record counts
    are running sums of per-version deltas, which avoids enumerating each version's files.
    """
    object_sizes = objects.selectExpr("object_path AS file_path", "size_bytes")
    state = expr("""named_struct(
        'damaged', if(is_add AND NOT size_bytes <=> file_size, 1, 0), 'records', if(is_add, record_count, 0)
    )""")
    events = log.events().join(object_sizes, "file_path", "left")
    file_states = events.groupBy(*TABLE_FILE, "version_no").agg(
        max_by(state, "snapshot_id").alias("state")
    )
    metrics = ("damaged", "records")
    file_deltas = log.file_order.add(
        file_states, earlier=lag_struct("state")
    ).selectExpr(
        *TABLE,
        "version_no",
        *(
            f"state.{metric} - coalesce(earlier.state.{metric}, 0) AS {metric}_change"
            for metric in metrics
        ),
    )
    versions = file_deltas.unionByName(
        log.snapshots.select(*TABLE, "version_no"), allowMissingColumns=True
    )
    version_deltas = versions.groupBy(*TABLE, "version_no").agg(
        *(
            zeroifnull(F.sum(f"{metric}_change")).alias(f"{metric}_change")
            for metric in metrics
        )
    )
    totals = log.order.add(
        version_deltas,
        **{metric: running_sum(col(f"{metric}_change")) for metric in metrics},
    )
    return totals.groupBy(*TABLE).agg(
        expr("max(version_no) AS current_version"),
        expr("max_by(damaged, version_no) AS damaged_files"),
        expr("count_if(damaged > 0) AS broken_versions"),
        expr("max(version_no) FILTER (WHERE damaged = 0) AS restore_version"),
        expr("max_by(records, version_no) AS current_records"),
        expr(
            "max_by(records, version_no) FILTER (WHERE damaged = 0) AS restore_records"
        ),
    )
