"""Text embeddings for jobs. Many jobs share a text, so each distinct text is encoded once and joined back."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, FloatType, StructField, StructType

from jobmill.functions.identifiers import job_text
from jobmill.operators.ordering import with_range_index
from jobmill.operators.relational import (
    aggregate,
    can_broadcast,
    lookup_join,
    with_join_hint,
    with_columns,
    with_columns_no_pushdown,
)
from jobmill.schema import EMBED_TEXT_COLUMNS, VECTOR_SIZE
from jobmill.storage.workspace import Workspace

# Maps a batch of texts to one vector per text. It is pickled and run on the executors.
Encoder = Callable[[list[str]], ArrayLike]

DEFAULT_BATCH_SIZE = 8192

# The lower bound amortizes task startup; the upper bound limits the work repeated when a task is retried.
FEWEST_TEXTS_PER_TASK = 1024
MOST_TEXTS_PER_TASK = 65_536

# Approximate cap on the jobs sorted per task. The task also holds their distinct vectors: 200 MB if all are unique.
MAX_JOBS_PER_RANGE = 128_000

# Minimum number of range partitions when the vectors are too large to broadcast, regardless of the job count.
MIN_RANGES = 16


def with_embed_text(
    jobs: DataFrame, text_cols: Sequence[str] = EMBED_TEXT_COLUMNS
) -> DataFrame:
    """Add `embed_text`, the encoder input for each job."""
    return with_columns(jobs, embed_text=job_text(text_cols))


def require_batch_size(batch_size: int) -> None:
    if batch_size < 1:
        raise ValueError(f"The batch size must be positive, not {batch_size}")


def encode(
    texts: DataFrame,
    encoder: Encoder,
    workspace: Workspace,
    batch_size: int = DEFAULT_BATCH_SIZE,
) -> DataFrame:
    """Add the `embedding` of each row's `embed_text`, encoding up to `batch_size` texts at a time.

    Texts are small but expensive to encode, and adaptive query execution would size partitions by bytes. The input is
    therefore staged and repartitioned based on its row count.
    """
    require_batch_size(batch_size)

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch(batch_size, batches):
            vectors = encoder(batch.column("embed_text").to_pylist())
            yield batch.append_column(
                "embedding", _to_arrow_vectors(vectors, batch.num_rows)
            )

    texts = workspace.stage(texts)
    text_count = texts.count()
    cores = workspace.spark.sparkContext.defaultParallelism
    num_partitions = max(
        1,
        min(cores, text_count // FEWEST_TEXTS_PER_TASK),
        math.ceil(text_count / MOST_TEXTS_PER_TASK),
    )
    output_schema = StructType(
        [*texts.schema, StructField("embedding", ArrayType(FloatType()))]
    )
    return texts.repartition(num_partitions).mapInArrow(encode_batches, output_schema)


def _rebatch(
    batch_size: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        while buffer.num_rows >= batch_size:
            yield buffer.slice(0, batch_size)
            buffer = buffer.slice(batch_size)
    if buffer is not None and buffer.num_rows:
        yield buffer


def _to_arrow_vectors(vectors: ArrayLike, text_count: int) -> pa.ListArray:
    matrix = np.asarray(vectors, dtype=np.float32)
    if matrix.shape != (text_count, VECTOR_SIZE):
        raise ValueError(
            f"The encoder must give {VECTOR_SIZE} values for each of {text_count} texts, not {matrix.shape}"
        )
    return pa.ListArray.from_arrays(
        np.arange(text_count + 1, dtype=np.int32) * VECTOR_SIZE, matrix.ravel()
    )


class VectorTable:
    """A materialized lookup table with one `embedding` per `embed_text`, and its measured size for join planning.

    Spark greatly underestimates the size: it uses the compressed file size and assumes one element per array.
    """

    def __init__(self, vectors: DataFrame):
        stats = aggregate(
            vectors,
            [],
            texts="count(*)",
            text_bytes="coalesce(sum(octet_length(embed_text)), 0)",
        ).first()
        self.texts = stats.texts
        self.bytes = stats.text_bytes + stats.texts * VECTOR_SIZE * 4
        self._vectors = vectors.select("embed_text", "embedding")

    @classmethod
    def for_jobs(
        cls,
        jobs: DataFrame,
        encoder: Encoder,
        workspace: Workspace,
        batch_size: int = DEFAULT_BATCH_SIZE,
    ) -> "VectorTable":
        """Encode the jobs' distinct texts and stage the result, so downstream failures do not trigger re-encoding."""
        return cls(
            workspace.stage(
                encode(
                    jobs.select("embed_text").distinct(), encoder, workspace, batch_size
                )
            )
        )

    def attach_to(
        self,
        jobs: DataFrame,
        arranged: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Add each job's `embedding`, or null if its `embed_text` has no match, and repartition using `arranged`.

        Vectors small enough to broadcast are joined after that shuffle, which keeps the shuffled rows much narrower.
        """
        vectors = with_join_hint(self._vectors, self.bytes)
        if can_broadcast(self.bytes):
            return lookup_join(arranged(jobs), vectors, ["embed_text"])
        return arranged(lookup_join(jobs, vectors, ["embed_text"]))

    def attach_in_order(
        self,
        jobs: DataFrame,
        order_cols: Sequence[str],
        workspace: Workspace,
        job_count: int | None = None,
    ) -> DataFrame:
        """Add each job's `embedding`, with the result range-partitioned and sorted by the unique key `order_cols`.

        No shuffle or sort carries a vector per job, and larger inputs get more partitions rather than larger ones.
        A small vector table is broadcast to the sorted jobs; otherwise each vector is sent once to every range that
        needs it. `jobs` is read several times and should be materialized. Passing `job_count` saves one scan.
        """

        def sort_partitions(df: DataFrame) -> DataFrame:
            # The optimizer eliminates a sort that feeds a join; `with_columns_no_pushdown` acts as a barrier.
            return with_columns_no_pushdown(
                df.sortWithinPartitions(*order_cols), embed_text=job_text()
            )

        job_count = jobs.count() if job_count is None else job_count
        num_ranges, cores = (
            math.ceil(job_count / MAX_JOBS_PER_RANGE),
            workspace.spark.sparkContext.defaultParallelism,
        )
        vectors = with_join_hint(self._vectors, self.bytes)
        if can_broadcast(self.bytes):
            num_partitions = max(num_ranges, cores)
            partitioned = (
                jobs.repartitionByRange(num_partitions, *order_cols)
                if num_ranges > 1
                else jobs.repartitionByRange(*order_cols)
            )
            return lookup_join(sort_partitions(partitioned), vectors, ["embed_text"])

        # Compute range boundaries from only the sort keys and texts, so full rows are read and shuffled just once.
        sort_key = f"struct({', '.join(order_cols)})"
        num_partitions = max(num_ranges, cores, MIN_RANGES)
        projected = (
            with_embed_text(jobs)
            .select(*order_cols, "embed_text")
            .repartitionByRange(num_partitions, *order_cols)
        )
        projected = with_columns(projected, _part="spark_partition_id()")
        partition_texts = workspace.stage(
            aggregate(projected, ["_part", "embed_text"], first=f"min({sort_key})")
        )
        lower_bounds = workspace.stage(
            aggregate(partition_texts, ["_part"], start="min(first)")
        )
        num_ranges = max(1, lower_bounds.count())
        range_jobs = with_range_index(jobs, sort_key, lower_bounds, num_ranges)
        range_texts = with_range_index(
            partition_texts, "first", lower_bounds, num_ranges
        ).select("_range", "embed_text")
        range_vectors = lookup_join(range_texts, vectors, ["embed_text"])
        range_jobs, range_vectors = (
            df.repartitionById(num_ranges, "_range")
            for df in (range_jobs, range_vectors)
        )
        return sort_partitions(range_jobs).join(
            range_vectors.hint("shuffle_hash"), ["_range", "embed_text"], "left"
        )


def with_label_vectors(
    labelled_jobs: DataFrame,
    encoder: Encoder,
    workspace: Workspace,
    batch_size: int = DEFAULT_BATCH_SIZE,
    arranged: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Add `label_text` and its `embedding_anon` to pseudonymized jobs. The vectors reveal no more than the labels."""
    texts = with_embed_text(labelled_jobs).withColumnRenamed(
        "embedding", "_clear_embedding"
    )
    encoded = VectorTable.for_jobs(texts, encoder, workspace, batch_size).attach_to(
        texts, arranged
    )
    renamed = encoded.withColumnsRenamed(
        {"embed_text": "label_text", "embedding": "embedding_anon"}
    )
    return renamed.withColumnRenamed("_clear_embedding", "embedding")
