"""Restore the original files from an archive table with a `file_name` column."""

import shutil
from collections import defaultdict
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame

from jobmill.operators.relational import with_columns
from jobmill.session import create_small_df
from jobmill.storage.files import FileEntry, HadoopFileSystem, parallel_map
from jobmill.storage.sinks import repartition_for_write, parquet_writer
from jobmill.storage.workspace import Workspace

# About 100 MB of job records.
LINES_PER_CHUNK = 250_000


def unpack_text_files(
    lines: DataFrame,
    workspace: Workspace,
    name: str,
    piece_lines: int = LINES_PER_CHUNK,
) -> str:
    """Write `line_text` in `line_no` order to one file per `file_name`, in a new workspace folder.

    Lines are sorted and written in parallel, in chunks of `piece_lines`. Executors then concatenate multi-chunk files.
    """
    spark = workspace.spark
    fs = HadoopFileSystem(workspace.spark)
    folder = workspace / name
    chunk_folder = workspace / f"{name}-pieces"
    chunked_df = with_columns(
        lines,
        piece=f"format_string('%s.%012d', file_name, (line_no - 1) DIV {piece_lines})",
    )
    sorted_df = chunked_df.repartition("piece").sortWithinPartitions("piece", "line_no")
    sorted_df.select("piece", "line_text").write.option(
        "maxRecordsPerFile", 0
    ).partitionBy("piece").text(chunk_folder)

    fs.make_folder(folder)
    partitions = _list_partitions(fs, chunk_folder)
    chunks_by_file = defaultdict(list)
    part_files = parallel_map(
        lambda partition: fs.matching(partition[1].path, "part-*"), partitions
    )
    for (chunk_name, _), (part_file,) in zip(partitions, part_files):
        chunks_by_file[f"{folder}/{chunk_name.rpartition('.')[0]}"].append(
            part_file.path
        )
    parallel_map(
        lambda move: fs.rename(*move),
        [
            (chunks[0], path)
            for path, chunks in chunks_by_file.items()
            if len(chunks) == 1
        ],
    )
    if multi_chunk_files := [
        (fs.qualified(path), chunks)
        for path, chunks in chunks_by_file.items()
        if len(chunks) > 1
    ]:
        tasks = create_small_df(
            spark, multi_chunk_files, "path string, pieces array<string>"
        ).repartition(len(multi_chunk_files))
        tasks.mapInArrow(_concatenate_chunks, tasks.schema).write.format("noop").mode(
            "append"
        ).save()
    return folder


def unpack_parquet_files(df: DataFrame, workspace: Workspace, name: str) -> str:
    """Write one Parquet table per `file_name`, under that name, in a new workspace folder."""
    folder = workspace / name
    parquet_writer(repartition_for_write(df, "file_name")).partitionBy(
        "file_name"
    ).save(folder)
    fs = HadoopFileSystem(workspace.spark)
    moves = [
        (partition.path, f"{folder}/{file_name}")
        for file_name, partition in _list_partitions(fs, folder)
    ]
    parallel_map(lambda move: fs.rename(*move), moves)
    return folder


def _concatenate_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate the files in each row's `pieces` into its `path`. Idempotent, so task retries are safe."""

    def resolve_path(path: str) -> tuple[FileSystem, str]:
        return FileSystem.from_uri(quote(path, safe=":/@"))

    for batch in batches:
        for row in batch.to_pylist():
            fs, target = resolve_path(row["path"])
            with fs.open_output_stream(target, compression=None) as output_stream:
                for chunk_path in row["pieces"]:
                    with fs.open_input_stream(
                        resolve_path(chunk_path)[1], compression=None
                    ) as input_stream:
                        shutil.copyfileobj(input_stream, output_stream)
        yield batch


def _list_partitions(fs: HadoopFileSystem, folder: str) -> list[tuple[str, FileEntry]]:
    """List a table's partitions as (value, entry) pairs, validating that each value is a plain file name."""
    entries = [entry for entry in fs.entries(folder) if not entry.is_hidden]
    partitions = [(unquote(entry.name.partition("=")[2]), entry) for entry in entries]
    for file_name, _ in partitions:
        if "/" in file_name or file_name in (".", ".."):
            raise ValueError(f"{file_name!r} is no plain file name")
    return partitions
