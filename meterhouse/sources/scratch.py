"""Scratch space on shared storage, so that intermediate data survives executor loss."""

import tempfile
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from meterhouse.sources.file_tasks import is_subpath, remove_files
from meterhouse.sources.locations import Location, OwnedLocation

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_PREFIX = "meterhouse"


def get_checkpoint_dir(spark: SparkSession) -> Location:
    """Return the session's checkpoint directory. Falls back to the system temp directory only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir and not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors can reach"
        )
    return Location(spark, checkpoint_dir or tempfile.gettempdir())


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet under the checkpoint directory and read it back, so it is computed only once.

    This truncates lineage and gives Spark accurate size statistics for planning broadcast joins.
    """
    return LoopState().replace(df)


def create_scratch_dir(spark: SparkSession) -> OwnedLocation:
    """Create a directory under the checkpoint directory, deleted when its ``with`` block or the application exits."""
    return get_checkpoint_dir(spark).make_temporary_folder(_PREFIX)


class LoopState:
    """A materialized DataFrame that is replaced on each loop iteration. Only the latest is kept in storage."""

    def __init__(self):
        self._folder: OwnedLocation | None = None

    def replace(self, df: DataFrame) -> DataFrame:
        """Materialize and return ``df``. The previous state, which it may depend on, is deleted after the write."""
        spark = df.sparkSession
        previous_dir = self._folder
        self._folder = create_scratch_dir(spark)
        table_path = str(self._folder / "rows")
        df.write.parquet(table_path)
        if previous_dir:
            previous_dir.remove()
        return spark.read.schema(df.schema).parquet(table_path)


class RunFolder:
    """A scratch directory for one run's output, deleted when the Spark application exits.

    The run created everything in it, so this is the only place where the library may delete data files.
    """

    def __init__(self, spark: SparkSession):
        self.location = create_scratch_dir(spark)

    def __truediv__(self, name: str) -> Location:
        return self.location / name

    def holds(self, location: Location) -> bool:
        """Return whether ``location`` is under this directory."""
        return is_subpath(str(location), str(self.location))

    def remove(self, files_df: DataFrame) -> None:
        """Delete the files listed in ``object_path`` on the executors. Fails for any path outside this directory."""
        files_df.select("object_path").foreachPartition(
            partial(remove_files, str(self.location))
        )
