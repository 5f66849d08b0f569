"""A partitioned Parquet table with journalled commits that prevent lost or duplicated rows."""

import json
import math
import uuid
from collections import defaultdict
from collections.abc import Callable, Sequence
from typing import Self
from urllib.parse import unquote

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from jobmill.functions.identifiers import quoted
from jobmill.operators.relational import can_broadcast, with_join_hint
from jobmill.session import create_small_df
from jobmill.storage.files import (
    FILE_LISTING_SCHEMA,
    REPLACED_FOLDER,
    FileEntry,
    HadoopFileSystem,
    parallel_map,
    escape_glob,
    get_basename,
)
from jobmill.storage.sinks import repartition_for_write, parquet_writer, write_table

DEFAULT_FILE_BYTES = 256 * 2**20

# Estimated size of one join key (a salted label) in a join's hash table.
_KEY_BYTES = 256
# Relative path of a scanned row's source file: partition folder and file name.
_PART = "substring_index(_metadata.file_path, '/', -2) AS part"


class JournalledTable:
    """A single-writer Parquet table with table properties, partitioned as `<path>/<section>=<value>`.

    Spark's built-in append and overwrite can duplicate or lose rows if the driver fails. Each commit is therefore
    staged in a new folder under `<path>/_journal`. Once all its files are written, they are renamed into place and its
    property updates are applied. Every commit first calls `recover` to complete any interrupted one.
    Replaced files are moved to the backup folder `shelf`, by default under `_replaced` next to the table.
    """

    def __init__(
        self, spark: SparkSession, path: str, section: str, shelf: str | None = None
    ):
        self.spark = spark
        self.path = path
        self.section = section
        self._files = HadoopFileSystem(spark)
        self.shelf = (
            shelf
            or f"{self._files.parent(path)}/{REPLACED_FOLDER}/{get_basename(path)}"
        )
        self._schema_file = f"{path}/_schema.json"
        self._properties_file = f"{path}/_properties.json"
        self._journals = f"{path}/_journal"

    @staticmethod
    def at(
        spark: SparkSession, path: str, shelf: str | None = None
    ) -> "JournalledTable":
        """Open an existing, non-empty table, inferring the partition column from its folder names."""
        partition_columns = [
            entry.name.partition("=")[0]
            for entry in HadoopFileSystem(spark).matching(path, "*=*")
        ]
        if (
            not partition_columns
            or not (
                table := JournalledTable(spark, path, partition_columns[0], shelf)
            ).exists()
        ):
            raise FileNotFoundError(f"{path} holds no stored rows")
        return table

    def exists(self) -> bool:
        return self._files.exists(self._schema_file)

    def read(self) -> DataFrame:
        return self._scan(self.path)

    def properties(self) -> dict:
        """Return the current table properties, first recovering any interrupted commit."""
        self.recover()
        has_properties = self._files.exists(self._properties_file)
        return (
            json.loads(self._files.read_text(self._properties_file))
            if has_properties
            else {}
        )

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the committed `last_batch` property is at least `batch_id`."""
        return batch_id <= self.properties().get("last_batch", -1)

    def data_files(self) -> DataFrame:
        """List each data file's partition value (`section`), relative path (`part`) and size (`bytes`).

        Partitioned writes never create empty files, so a listing is sufficient and no file is opened.
        """
        self._require_finished()
        schema = StructType.fromDDL(FILE_LISTING_SCHEMA).add(
            self._schema()[self.section]
        )
        listing = self.spark.read.option("basePath", self.path).load(
            self.path, "binaryFile", schema
        )
        if not listing.inputFiles():
            return create_small_df(
                self.spark, [], "section string, part string, bytes bigint"
            )
        return listing.selectExpr(
            f"coalesce({quoted(self.section)}, '') AS section", _PART, "length AS bytes"
        )

    def create(
        self, rows: DataFrame, gathered: bool = False, **properties: object
    ) -> Self:
        """Create or overwrite the table. Set `gathered` to skip the shuffle for rows already clustered by partition."""
        write_table(
            rows if gathered else self._gathered(rows),
            self.path,
            [self.section],
            self.shelf,
        )
        self._files.publish_text(self._properties_file, json.dumps(properties))
        self._files.publish_text(self._schema_file, rows.schema.json())
        return self

    def append(
        self, rows: DataFrame, gathered: bool = False, **properties: object
    ) -> None:
        """Append rows as new files, creating the table if needed. Existing data files are not modified."""
        self._commit(rows if gathered else self._gathered(rows), properties=properties)

    def append_batch(
        self,
        rows: DataFrame,
        batch_id: int,
        gathered: bool = False,
        **properties: object,
    ) -> None:
        """Append a streaming micro-batch unless it is already committed. Batch IDs must be increasing."""
        if not self.has_batch(batch_id):
            self.append(rows, gathered, last_batch=batch_id, **properties)

    def replace_sections(self, gathered: DataFrame) -> None:
        """Overwrite the partitions present in `gathered` and adopt its schema. Expects rows clustered by partition."""
        self._commit(gathered, whole_sections=True)

    def upsert(
        self,
        updates: DataFrame,
        key: str,
        resolve: Callable[[DataFrame], DataFrame] | None = None,
        **properties: object,
    ) -> None:
        """Upsert `updates` by `key`, replacing all matching rows and rewriting only the files that contain them.

        If `resolve` is given and any keys match, it is applied to the union of the updates and the matching rows, and
        its result is written instead. `updates` is read several times, so it should be staged.
        """
        self.recover()
        key_bytes = updates.count() * _KEY_BYTES
        keys = with_join_hint(updates.select(key), key_bytes)
        if not self.exists():
            self.append(updates, **properties)
            return
        updates = updates.select(*self._schema().names)
        part_files = self._parts_holding(keys)
        if not part_files:
            self.append(updates, **properties)
            return
        existing_df = self._scan(self.path, part_files)
        if resolve:
            updates = resolve(
                existing_df.join(keys, key, "left_semi").unionByName(updates)
            )
        unmatched_df = existing_df.join(keys, key, "left_anti").select(
            *existing_df.columns
        )
        # A broadcast join preserves the file-based clustering of the unmatched rows, so they need no shuffle.
        if can_broadcast(key_bytes):
            self._commit(
                unmatched_df.unionByName(self._gathered(updates)),
                retired=part_files,
                properties=properties,
            )
        else:
            self._commit(
                self._gathered(unmatched_df.unionByName(updates)),
                retired=part_files,
                properties=properties,
            )

    def remove(self, keys: DataFrame) -> None:
        """Delete rows matching `keys` on all its columns, rewriting only affected files. `keys` should be staged."""
        self.recover()
        keys = with_join_hint(keys, keys.count() * _KEY_BYTES)
        if part_files := self._parts_holding(keys):
            existing_df = self._scan(self.path, part_files)
            unmatched_df = existing_df.join(keys, keys.columns, "left_anti").select(
                *existing_df.columns
            )
            self._commit(self._gathered(unmatched_df), retired=part_files)

    def compact(self, file_bytes: int = DEFAULT_FILE_BYTES) -> None:
        """Compact small files into files of about `file_bytes`, in each partition that has more than one.

        A file is small if it is under half of `file_bytes`. The old files are moved to the backup folder only after
        the new ones have been read back and verified by checksum.
        """
        self.recover()
        small_files = defaultdict(list)
        for file in self.data_files().filter(F.col("bytes") < file_bytes / 2).collect():
            small_files[file.section].append(file)
        part_files, task_ranges, num_tasks = [], [], 0
        for partition, files in small_files.items():
            if len(files) > 1:
                part_files += [unquote(file.part) for file in files]
                task_ranges.append(
                    (
                        partition,
                        num_tasks,
                        math.ceil(sum(file.bytes for file in files) / file_bytes),
                    )
                )
                num_tasks += task_ranges[-1][-1]
        if not part_files:
            return
        existing_df = self._scan(
            self.path,
            part_files,
            extra=["xxhash64(_metadata.file_name, _metadata.row_index) AS _lot"],
        )
        task_ranges_df = create_small_df(
            self.spark,
            task_ranges,
            f"{self.section} string, _first_task int, _tasks int",
        )
        joined_df = existing_df.join(F.broadcast(task_ranges_df), self.section)
        compacted_df = joined_df.repartitionById(
            num_tasks, F.expr("_first_task + int(pmod(_lot, _tasks))")
        )
        self._commit(
            compacted_df.select(*self._schema().names),
            retired=part_files,
            checksum=_compute_checksum(existing_df.drop("_lot")),
        )

    def recover(self) -> None:
        """Roll forward any fully staged commit and move leftover journals to the backup folder."""
        for journal in self._files.entries(self._journals):
            if self._is_pending(journal):
                self._swap_in(journal.path)
            self._files.set_aside(journal.path, f"{self.shelf}/_journal")

    def _gathered(self, rows: DataFrame) -> DataFrame:
        return repartition_for_write(rows, self.section)

    def _schema(self) -> StructType:
        return StructType.fromJson(json.loads(self._files.read_text(self._schema_file)))

    def _require_finished(self) -> None:
        if any(map(self._is_pending, self._files.entries(self._journals))):
            raise RuntimeError(
                f"A change to {self.path} is unfinished; run its job again or call recover()"
            )

    def _scan(
        self, folder: str, part_files: Sequence[str] = (), extra: Sequence[str] = ()
    ) -> DataFrame:
        """Read all files under a folder, or only `part_files`, preserving partition values exactly as written."""
        self._require_finished()
        schema = self._schema()
        paths = [escape_glob(f"{folder}/{part_file}") for part_file in part_files] or [
            folder
        ]
        df = self.spark.read.schema(schema).option("basePath", folder).parquet(*paths)
        selected_df = df.select(*schema.names, *map(F.expr, extra))
        return selected_df.withColumn(self.section, F.coalesce(self.section, F.lit("")))

    def _parts_holding(self, keys: DataFrame) -> list[str]:
        matched_df = self._scan(self.path, extra=[_PART]).join(
            keys, keys.columns, "left_semi"
        )
        return [
            unquote(row.part) for row in matched_df.select("part").distinct().collect()
        ]

    def _commit(
        self,
        gathered: DataFrame,
        retired: Sequence[str] = (),
        whole_sections: bool = False,
        properties: dict | None = None,
        checksum: Row | None = None,
    ) -> None:
        manifest = {
            "schema": gathered.schema.json(),
            "properties": self.properties() | (properties or {}),
            "retired": retired,
            "whole_sections": whole_sections,
        }
        journal = f"{self._journals}/{uuid.uuid4().hex}"
        parquet_writer(gathered).partitionBy(self.section).save(f"{journal}/sections")
        if (
            checksum
            and _compute_checksum(self._scan(f"{journal}/sections")) != checksum
        ):
            raise RuntimeError(
                f"The rewritten files of {self.path} differ from the old ones, which stay in place"
            )
        self._files.publish_text(f"{journal}/pending.json", json.dumps(manifest))
        self._swap_in(journal)
        fs, hadoop_path = self._files.locate(journal)
        fs.delete(hadoop_path, True)

    def _is_pending(self, journal: FileEntry) -> bool:
        return self._files.exists(f"{journal.path}/pending.json")

    def _swap_in(self, journal: str) -> None:
        """Apply a staged commit. Every step is idempotent: only files not yet moved remain in the journal."""
        fs = self._files
        manifest = json.loads(fs.read_text(f"{journal}/pending.json"))

        def commit_partition(section: FileEntry) -> None:
            if manifest["whole_sections"]:
                fs.set_aside(f"{self.path}/{section.name}", self.shelf)
            fs.merge_folder(section.path, f"{self.path}/{section.name}")

        def move_to_backup(part_file: str) -> None:
            fs.set_aside(
                f"{self.path}/{part_file}",
                f"{self.shelf}/{part_file.partition('/')[0]}",
            )

        parallel_map(
            commit_partition,
            [
                entry
                for entry in fs.entries(f"{journal}/sections")
                if not entry.is_hidden
            ],
        )
        parallel_map(move_to_backup, manifest["retired"])
        fs.write_text(self._properties_file, json.dumps(manifest["properties"]))
        fs.write_text(self._schema_file, manifest["schema"])
        fs.rename(f"{journal}/pending.json", f"{journal}/applied.json")


def _compute_checksum(rows: DataFrame) -> Row:
    """Compute an order-independent checksum: the row count and the sum of the row hashes."""
    row_hash = F.xxhash64(
        *(expr for name in rows.columns for expr in (F.isnull(name), name))
    )
    return rows.select(F.count("*"), F.sum(row_hash.cast("decimal(28)"))).first()
