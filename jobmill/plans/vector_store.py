"""Persistent cache of text embeddings, so that later runs do not re-encode the same texts."""

from typing import Self

from pyspark.sql import DataFrame, SparkSession

from jobmill.operators.encoding import (
    DEFAULT_BATCH_SIZE,
    Encoder,
    encode,
    with_embed_text,
)
from jobmill.operators.relational import anti_join_stored
from jobmill.schema import OVERALL
from jobmill.session import create_small_df
from jobmill.storage.journalled_table import JournalledTable
from jobmill.storage.workspace import Workspace

_SCHEMA = "embed_text string, embedding array<float>"


class VectorStore:
    """A `table` with one `embedding` per `embed_text`. The texts contain plaintext identifiers, so keep it private."""

    def __init__(self, spark: SparkSession, path: str, shelf: str | None = None):
        self.spark = spark
        self.path = path
        self.table = JournalledTable(spark, path, "section", shelf)

    def create(self, vectors_df: DataFrame) -> Self:
        """Create the store from the given embeddings, replacing any existing contents."""
        self.table.create(_with_single_partition(vectors_df), gathered=True)
        return self

    def read(self) -> DataFrame:
        return (
            self.table.read().drop("section")
            if self.table.exists()
            else create_small_df(self.spark, [], _SCHEMA)
        )

    def add_missing(
        self, jobs_df: DataFrame, encoder: Encoder, batch_size: int = DEFAULT_BATCH_SIZE
    ) -> None:
        """Encode and append the texts of cleaned jobs that are not yet in the store.

        The append is atomic. Missing texts are found by an anti join against the store, so reruns add no duplicates.
        """
        self.table.recover()
        missing_df = anti_join_stored(
            self.read(),
            with_embed_text(jobs_df).select("embed_text").distinct(),
            ["embed_text"],
        )
        with Workspace(self.spark) as workspace:
            self.table.append(
                _with_single_partition(
                    encode(missing_df, encoder, workspace, batch_size)
                ),
                gathered=True,
            )


def _with_single_partition(vectors_df: DataFrame) -> DataFrame:
    return vectors_df.selectExpr("embed_text", "embedding", f"'{OVERALL}' AS section")
