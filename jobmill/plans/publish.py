"""Build the published dataset from a raw job dump."""

import logging
import os
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from jobmill.operators.changes import union_by_name
from jobmill.operators.cleaning import clean
from jobmill.operators.encoding import (
    DEFAULT_BATCH_SIZE,
    Encoder,
    VectorTable,
    require_batch_size,
    with_embed_text,
)
from jobmill.operators.features import with_features
from jobmill.operators.keyed_labels import (
    build_keyed_maps,
    generate_salt,
    pseudonymize,
    require_no_collision,
    require_salt,
)
from jobmill.operators.relational import with_columns
from jobmill.operators.splits import (
    DEFAULT_TRAIN_RATIO,
    find_split_points,
    validate_train_ratio,
    assign_split,
)
from jobmill.schema import PUBLISHED_COLUMN_NAMES, RELEASE_COLUMNS
from jobmill.session import run_concurrently
from jobmill.sources.dumps import read_dump
from jobmill.sources.releases import with_internal_column_names
from jobmill.storage.files import HadoopFileSystem
from jobmill.storage.sinks import require_replaceable, write_table
from jobmill.storage.workspace import Workspace

TRAIN_RATIO_ENV_VAR = "JOBMILL_TRAIN_RATIO"
SALT_ENV_VAR = "JOBMILL_SALT"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PublishResult:
    """Output and statistics of a publish run. The salt is excluded from the repr."""

    rows: int
    train_rows: int
    threshold: str
    identifiers: dict[str, int]
    texts: int
    dataset: DataFrame = field(repr=False)
    salt: str = field(repr=False)


def publish_dataset(
    spark: SparkSession,
    source: str,
    output: str,
    encoder: Encoder,
    *,
    source_format: str | None = None,
    multiline: bool = False,
    train_ratio: float | None = None,
    salt: str | None = None,
    batch_size: int = DEFAULT_BATCH_SIZE,
    staging: str | None = None,
) -> PublishResult:
    """Clean a dump, add features, embeddings and a temporal split, pseudonymize it and write it in arrival order.

    `train_ratio` and `salt` default to the environment variables JOBMILL_TRAIN_RATIO and JOBMILL_SALT, falling back to
    0.8 and a random salt, which is returned in the result. The source is read once. The cleaned rows, which still
    contain plaintext identifiers, are staged in a new folder under `staging` (by default the cluster's checkpoint
    directory) until the run ends. A rerun overwrites the output.
    """
    train_ratio = (
        float(os.environ.get(TRAIN_RATIO_ENV_VAR, DEFAULT_TRAIN_RATIO))
        if train_ratio is None
        else train_ratio
    )
    salt = (os.environ.get(SALT_ENV_VAR) or generate_salt()) if salt is None else salt
    validate_train_ratio(train_ratio)
    require_salt(salt)
    require_batch_size(batch_size)
    require_replaceable(spark, output)
    raw_df = read_dump(spark, source, source_format, multiline)

    with Workspace(spark, staging) as workspace:
        HadoopFileSystem(spark).require_apart(source, output, workspace.path)
        for folder in workspace.foreign_folders():
            log.warning(
                "%s may hold clear identifiers; destroy it if its application has ended",
                folder,
            )
        log.info("Cleaning %s", source)
        cleaned_df = workspace.stage(
            with_columns(clean(raw_df), _row="monotonically_increasing_id()")
        )
        log.info("Finding the split, checking the labels and encoding the texts")
        (split_point,), identifier_counts, vectors = run_concurrently(
            spark,
            lambda: find_split_points(cleaned_df, [train_ratio]),
            lambda: require_no_collision(build_keyed_maps(cleaned_df, salt)),
            lambda: VectorTable.for_jobs(
                with_embed_text(cleaned_df), encoder, workspace, batch_size
            ),
        )
        log.info("Writing %d jobs in arrival order", split_point.total_rows)
        published_df = write_table(
            build_published_rows(
                cleaned_df,
                vectors,
                salt,
                split_point.threshold,
                workspace,
                split_point.total_rows,
            ),
            output,
        )

    result = PublishResult(
        split_point.total_rows,
        split_point.train_rows,
        split_point.threshold,
        identifier_counts,
        vectors.texts,
        with_internal_column_names(published_df),
        salt,
    )
    log.info("Wrote %s to %s", result, output)
    return result


def build_published_rows(
    cleaned_df: DataFrame,
    vectors: VectorTable,
    salt: str,
    threshold: str,
    workspace: Workspace,
    row_count: int | None = None,
) -> DataFrame:
    """Convert cleaned jobs to the published schema, in arrival order. Rows are counted unless `row_count` is given.

    The unique `_row` column is a tiebreaker that lets the sort spread jobs from the same second across partitions.
    Labels and features double the row size, so they are added after the shuffle.
    """
    pseudonymized_df = pseudonymize(
        with_features(
            vectors.attach_in_order(cleaned_df, ["adt", "_row"], workspace, row_count)
        ),
        salt,
    )
    split_df = pseudonymized_df.withColumn("split", assign_split(threshold))
    return split_df.select(*RELEASE_COLUMNS, "split").withColumnsRenamed(
        PUBLISHED_COLUMN_NAMES
    )


def combine_datasets(
    spark: SparkSession, paths_by_run: Mapping[str, str], output: str
) -> DataFrame:
    """Union the datasets of runs that used the same salt, tagging each row with its `run`. Duplicates are kept.

    Rows from a previously combined dataset keep their existing `run` values.
    """
    HadoopFileSystem(spark).require_apart(*paths_by_run.values(), output)
    datasets = {run: spark.read.parquet(path) for run, path in paths_by_run.items()}
    return with_internal_column_names(
        write_table(union_by_name(datasets, "run"), output)
    )
