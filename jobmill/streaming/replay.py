"""Replay stored files through a streaming job in several micro-batches, for backfills or testing."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from jobmill.sources.csv_files import list_csv_files
from jobmill.storage.files import escape_glob, get_basename
from jobmill.storage.workspace import Workspace
from jobmill.streaming.feeds import arriving_csv_paths, arriving_parquet

NUM_BATCHES = 3

_MIN_ROWS_PER_TASK = 5000


@dataclass(frozen=True)
class Replay:
    """The names of the `files` to replay from a directory, and a function like those in `feeds` that streams them."""

    files: Sequence[str]
    open_stream: Callable[..., DataFrame]
    batches: int = NUM_BATCHES

    @classmethod
    def of_csv_files(cls, spark: SparkSession, folder: str) -> "Replay":
        file_names = [get_basename(path) for path in list_csv_files(spark, folder)]
        return cls(file_names, partial(arriving_csv_paths, spark, folder))

    @classmethod
    def of_table(
        cls,
        path: str,
        workspace: Workspace,
        without: Sequence[str] = (),
        batches: int = NUM_BATCHES,
    ) -> "Replay":
        """Create a replay of a whole Parquet table. It is read in place, unless it has too few files and must be split."""
        spark = workspace.spark
        df = spark.read.parquet(path).drop(*without)
        if len(files := df.inputFiles()) < batches:
            row_count = df.count()
            path = workspace / f"replayed-{get_basename(path)}"
            num_tasks = min(
                spark.sparkContext.defaultParallelism,
                1 + row_count // (batches * _MIN_ROWS_PER_TASK),
            )
            df.write.option(
                "maxRecordsPerFile", math.ceil(row_count / (batches * num_tasks))
            ).parquet(path)
            files = spark.read.schema(df.schema).parquet(path).inputFiles()
        file_names = sorted(unquote(get_basename(file)) for file in files)
        return cls(
            file_names, partial(arriving_parquet, spark, path, df.schema), batches
        )

    def run(
        self,
        start_job: Callable[[DataFrame], StreamingQuery],
        stop_after: int = 0,
        meanwhile: Callable[[], object] = lambda: None,
    ) -> None:
        """Run a job on all files. Optionally stop after `stop_after` single-file batches, call `meanwhile` and restart."""
        if initial_files := self.files[:stop_after]:
            glob_pattern = (
                "{"
                + ",".join(
                    escape_glob(name).replace(",", r"\,") for name in initial_files
                )
                + "}"
            )
            start_job(
                self.open_stream(files_per_batch=1, names=glob_pattern)
            ).awaitTermination()
            meanwhile()
        files_per_batch = math.ceil(
            (len(self.files) - len(initial_files)) / (self.batches - len(initial_files))
        )
        start_job(
            self.open_stream(files_per_batch=max(1, files_per_batch))
        ).awaitTermination()
