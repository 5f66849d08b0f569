"""A Parquet table with idempotent writes keyed by batch ID."""

import re
from collections.abc import Iterator
from itertools import islice

from pyspark.sql import DataFrame, SparkSession

from jobmill.storage.files import HadoopFileSystem
from jobmill.storage.sinks import write_table


class BatchTable:
    """A table with one `<path>/batch=<id>` folder per batch, visible only once its `_SUCCESS` marker exists.

    Read all batches if they are incremental, or only the latest if each is a full snapshot of a small table. If a
    `schema` is provided, a table with no batches reads as an empty DataFrame.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str | None = None):
        self.spark = spark
        self.path = path
        self._files = HadoopFileSystem(spark)
        self._schema = schema

    def has(self, batch_id: int) -> bool:
        return self._files.exists(f"{self._folder(batch_id)}/_SUCCESS")

    def numbers(self) -> list[int]:
        """Return the IDs of all committed batches in ascending order."""
        markers = self._files.matching(self.path, "batch=*/_SUCCESS")
        return sorted(
            int(re.search(r"(\d+)/_SUCCESS$", marker.path)[1]) for marker in markers
        )

    def write(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write a batch unless it is already committed, and return its stored rows."""
        self._schema = df.schema
        return (
            self.read(batch_id)
            if self.has(batch_id)
            else write_table(df, self._folder(batch_id))
        )

    def read(self, *batch_ids: int) -> DataFrame:
        """Read the given batches, or all committed batches by default."""
        folders = [self._folder(batch_id) for batch_id in batch_ids or self.numbers()]
        if not folders and not self._schema:
            raise FileNotFoundError(f"{self.path} holds no complete batch")
        reader = (
            self.spark.read.schema(self._schema) if self._schema else self.spark.read
        )
        return reader.parquet(*folders)

    def read_latest(self) -> DataFrame:
        return self.read(*islice(self._newest_first(), 1))

    def _newest_first(self) -> Iterator[int]:
        matches = (
            re.fullmatch(r"batch=(\d+)", entry.name)
            for entry in self._files.entries(self.path)
        )
        return filter(
            self.has,
            sorted((int(match[1]) for match in matches if match), reverse=True),
        )

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/batch={batch_id}"
