"""Token totals by source, language and tokenizer version, maintained incrementally from signed deltas.

A delta is an `ENTRY_SCHEMA` row: a positive count for an insert, a negated one for a delete, and one of each for an
update. Totals are additive, so the cost of applying a batch depends only on the batch, not on the corpus size.
"""

from collections.abc import Iterator, Sequence
from urllib.parse import quote, unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmill.llm.support.batches import SLICE_BYTES, broadcast_model, iter_text_slices
from jobmill.llm.support.frames import text_or_empty
from jobmill.llm.support.tokenizer import Tokenizer, count_tokens_per_text
from jobmill.operators.relational import aggregate, semi_join_stored, with_columns
from jobmill.storage.files import HadoopFileSystem, get_basename
from jobmill.storage.sinks import write_table
from jobmill.storage.workspace import Workspace

ROLLUP_KEYS = ("source", "lang", "tokenizer")
TOTALS_SCHEMA = (
    "source string, lang string, tokenizer string, documents long, tokens long"
)
ENTRY_SCHEMA = f"doc_id long, {TOTALS_SCHEMA}"


def count_tokens(documents: DataFrame, tokenizers: Sequence[Tokenizer]) -> DataFrame:
    """Count tokens per input row and tokenizer, returning `ENTRY_SCHEMA` rows that also serve as insert deltas.

    Texts are counted in full, and null or empty texts have zero tokens. Rows are not deduplicated, and a null ID,
    source or language is treated as a regular value. Other columns are ignored. Empty input produces empty output.
    """
    broadcast_tokenizers = broadcast_model(documents.sparkSession, list(tokenizers))

    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches, 4 * SLICE_BYTES):
            keys = {name: batch[name] for name in ("doc_id", "source", "lang")}
            for tokenizer, token_counts in zip(
                broadcast_tokenizers.value,
                count_tokens_per_text(batch["text"], broadcast_tokenizers.value),
            ):
                version = pa.repeat(tokenizer.version, len(batch))
                counts = {
                    "tokenizer": version,
                    "documents": np.ones_like(token_counts),
                    "tokens": token_counts,
                }
                yield pa.record_batch(keys | counts)

    texts = documents.select(
        F.col("doc_id").cast("long"), "source", "lang", text_or_empty().alias("text")
    )
    return texts.mapInArrow(count_partition_tokens, ENTRY_SCHEMA)


def build_delete_deltas(counts: DataFrame) -> DataFrame:
    """Negate `counts` to produce delete deltas."""
    return with_columns(counts, documents="-documents", tokens="-tokens")


def build_update_deltas(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return deltas that replace `before` with `after`. The source, language or tokenizer may also change."""
    return build_delete_deltas(before).unionByName(after)


class TokenLedger:
    """A directory-based commit log. Each commit stores one batch's entries and the cumulative totals.

    Commits are atomic: each is written to a staging directory and published with a single rename. The commit name
    includes the batch ID, which makes redelivery idempotent. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._files = HadoopFileSystem(spark)

    def batch_ids(self) -> list[str]:
        """Return the committed batch IDs, oldest first."""
        return [
            unquote(get_basename(commit).partition("-")[2])
            for commit in self._commits()
        ]

    def totals(self) -> DataFrame:
        """Return the current totals as `TOTALS_SCHEMA` rows, omitting groups whose documents were all deleted."""
        return self._read(self._commits()[-1:], "totals", TOTALS_SCHEMA)

    def counts_of(self, doc_ids: DataFrame) -> DataFrame:
        """Look up the current counts for the given `doc_id`s, for change feeds that have no before image.

        Scans the narrow entries table of every commit, but reads no text. Unknown IDs return no rows.
        """
        return _aggregate_deltas(
            semi_join_stored(
                doc_ids,
                self._read(self._commits(), "entries", ENTRY_SCHEMA),
                ["doc_id"],
            ),
            ["doc_id", *ROLLUP_KEYS],
        )

    def commit(self, deltas: DataFrame, batch_id: str | int) -> bool:
        """Apply a batch unless its ID is already committed, and return whether it was applied.

        Compatible with `foreachBatch`. Empty batches are allowed. The whole batch is rejected if it would subtract
        more than a group's total.
        """
        committed_ids = self.batch_ids()
        if str(batch_id) in committed_ids:
            return False
        with Workspace(self.spark, self.path) as staging:
            entries = write_table(
                deltas.select("doc_id", *ROLLUP_KEYS, "documents", "tokens"),
                staging / "commit/entries",
            )
            totals = _aggregate_deltas(
                self.totals().unionByName(entries.drop("doc_id")), ROLLUP_KEYS
            )
            totals = write_table(totals, staging / "commit/totals")
            if invalid_total := totals.filter("documents <= 0 OR tokens < 0").first():
                raise ValueError(
                    f"Batch {batch_id} takes out counts that were never put in, leaving {invalid_total}"
                )
            self._files.rename(
                staging / "commit",
                f"{self.path}/{len(committed_ids):010d}-{quote(str(batch_id), safe='')}",
            )
        return True

    def _commits(self) -> list[str]:
        return [
            entry.path
            for entry in self._files.entries(self.path)
            if not entry.is_hidden
        ]

    def _read(self, commits: list[str], table: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *(f"{commit}/{table}" for commit in commits)
        )


def _aggregate_deltas(deltas: DataFrame, keys: Sequence[str]) -> DataFrame:
    net_counts = aggregate(
        deltas,
        keys,
        documents="coalesce(sum(documents), 0)",
        tokens="coalesce(sum(tokens), 0)",
    )
    return net_counts.filter("documents != 0 OR tokens != 0")
