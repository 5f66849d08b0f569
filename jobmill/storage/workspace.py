"""Intermediate results in shared storage, where they survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from jobmill.storage.files import HadoopFileSystem

_SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory configured for intermediate data. Only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    folder = (
        spark.conf.get(_SHARED_FOLDER_SETTING, None)
        or sc.getCheckpointDir()
        or _create_local_folder(spark)
    )
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def _create_local_folder(spark: SparkSession) -> str:
    if spark.sparkContext.master.partition("[")[0] not in ("local", "local-cluster"):
        raise RuntimeError(
            f"Set {_SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    folder = tempfile.mkdtemp(prefix="jobmill-")
    fs, hadoop_path = HadoopFileSystem(spark).locate(folder)
    fs.deleteOnExit(hadoop_path)
    return folder


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame and truncate its lineage. Use a `Workspace` for data with plaintext identifiers."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


class Workspace:
    """A unique staging directory for the intermediate tables of one job.

    As a context manager, it is deleted on exit, whether the block succeeds or fails. Otherwise it lasts until the Spark
    application ends, which supports results that are read lazily.
    """

    def __init__(self, spark: SparkSession, parent: str | None = None):
        self.spark = spark
        self._parent = parent or get_shared_folder(spark)
        self._prefix = f"_jobmill-{spark.sparkContext.applicationId}-"
        self.path = f"{self._parent}/{self._prefix}{uuid.uuid4().hex}"
        self._system, self._location = HadoopFileSystem(spark).locate(self.path)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *exc_info) -> None:
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def foreign_folders(self) -> list[str]:
        """List sibling workspaces owned by other applications, which are either still running or were killed."""
        siblings = HadoopFileSystem(self.spark).matching(self._parent, "_jobmill-*")
        return [
            entry.path for entry in siblings if not entry.name.startswith(self._prefix)
        ]

    def stage(self, df: DataFrame) -> DataFrame:
        """Materialise a DataFrame as Parquet and read it back, so that later scans benefit from column pruning."""
        path = self / f"staged-{uuid.uuid4().hex}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)
