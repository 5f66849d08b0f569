"""Separate rows from their feature vectors (points), which are shared by many jobs and much wider than a job row."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from jobmill.functions.identifiers import hash_vector
from jobmill.operators.relational import with_columns
from jobmill.storage.workspace import Workspace

# Above this limit a task clears its set of seen keys, so some points may be written more than once.
_MOST_REMEMBERED_KEYS = 250_000


def with_point_key(rows: DataFrame, point: str) -> DataFrame:
    """Add a `key` column containing the hash of the SQL array expression `point`."""
    return with_columns(rows, key=hash_vector(point))


def distinct_points(rows: DataFrame, point: str, *extra_columns: str) -> DataFrame:
    """Return the distinct combinations of `point` and `extra_columns`, with each point's `key`.

    Grouping by the point itself keeps only distinct points in memory. Deduplicating by key would sort all rows.
    """
    return with_point_key(
        rows.selectExpr(f"{point} AS point", *extra_columns).distinct(), "point"
    )


def split_rows_and_points(
    rows: DataFrame, point: str, points: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return the rows with their `key`, and their distinct points.

    If `points` is provided, it must cover all rows, and `rows` must already have the `key` column.
    """
    return (
        (with_point_key(rows, point), distinct_points(rows, point))
        if points is None
        else (rows, points)
    )


def materialize_rows_and_points(
    rows: DataFrame, point: str, columns: Sequence[str], workspace: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Like `split_rows_and_points`, but keep only `key` and `columns` in the rows, and scan the vectors only once.

    Each task writes a point only with the first row that references it.
    """

    def mask_duplicate_points(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        seen_keys = set()
        for batch in batches:
            if len(seen_keys) > _MOST_REMEMBERED_KEYS:
                seen_keys.clear()
            is_duplicate = np.zeros(batch.num_rows, bool)
            for row_idx, key in enumerate(
                zip(*(field.to_numpy().tolist() for field in batch["key"].flatten()))
            ):
                is_duplicate[row_idx] = key in seen_keys
                seen_keys.add(key)
            points = batch["point"].take(
                pa.array(np.arange(batch.num_rows), mask=is_duplicate)
            )
            yield batch.drop_columns("point").append_column(
                "point", points
            ).append_column("repeats", pa.array(is_duplicate))

    keyed_rows = with_point_key(rows, point).selectExpr(
        "key", *columns, f"{point} AS point"
    )
    schema = keyed_rows.schema.toNullable().add("repeats", "boolean")
    staged = workspace.stage(keyed_rows.mapInArrow(mask_duplicate_points, schema))
    return staged.select("key", *columns), distinct_points(
        staged.filter("NOT repeats"), "point"
    )


def join_points(keyed_rows: DataFrame, points: DataFrame) -> DataFrame:
    """Join each row to its `point` on `key`.

    Uses a sort-merge join because Spark estimates an array's size as one element and could wrongly choose to broadcast.
    """
    return keyed_rows.join(points.hint("merge"), "key")
