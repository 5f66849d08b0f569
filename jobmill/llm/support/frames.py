"""Small DataFrame helpers that run entirely in the JVM."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from jobmill.operators.relational import lookup_join, with_join_hint
from jobmill.storage.workspace import Workspace

# Estimated size of a row with a few numeric columns in a broadcast hash table.
NARROW_ROW_BYTES = 160


def create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from literal rows, such as settings or model parameters."""
    struct_type = StructType.fromDDL(schema)
    rows_json = json.dumps([dict(zip(struct_type.names, row)) for row in rows])
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(rows_json), ArrayType(struct_type)))
    )


def text_or_empty() -> Column:
    return F.coalesce("text", F.lit(""))


def text_key() -> Column:
    """Return a hash of the text, used with `doc_id` to distinguish rows with null or duplicate ids."""
    return F.xxhash64(text_or_empty())


def uniform(*keys: Column | str) -> Column:
    """Hash the keys to a pseudo-random number in [0, 1), so that task retries are deterministic."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / float(2**53)


def join_by_document(
    documents: DataFrame,
    lookup_df: DataFrame,
    how: str,
    lookup_bytes: int | None = None,
) -> DataFrame:
    """Join documents to a materialised `lookup_df` on `doc_id` (null-safe) and `text_key`.

    The texts are shuffled only if `lookup_df` is too large to broadcast. If `lookup_bytes` is omitted, it is estimated
    from the row count, assuming narrow rows.
    """
    lookup_bytes = (
        lookup_df.count() * NARROW_ROW_BYTES if lookup_bytes is None else lookup_bytes
    )
    left = documents.alias("document")
    right = with_join_hint(lookup_df, lookup_bytes).alias("fact")
    join_condition = F.expr(
        "document.doc_id <=> fact.doc_id AND xxhash64(coalesce(document.text, '')) = fact.text_key"
    )
    lookup_columns = (
        []
        if how in ("semi", "anti")
        else [name for name in lookup_df.columns if name not in ("doc_id", "text_key")]
    )
    return left.join(right, join_condition, how).select(
        "document.*", *(f"fact.{name}" for name in lookup_columns)
    )


def with_running_totals(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    measure: str,
    workspace: Workspace,
) -> DataFrame:
    """Add `rows_before` and `sum_before`: the count and `measure` sum of the group's preceding rows in `order`.

    Rows are range-partitioned and summed in parallel, so groups can be arbitrarily large. The group-level window only
    processes one summary row per partition. At most one group continues into each partition, so at most one offset
    per partition is broadcast. `rows` should be materialised because range partitioning samples it.
    """
    partitioned_df = rows.repartitionByRange(*group, *order).withColumn(
        "_range", F.spark_partition_id()
    )
    partitioned_df = workspace.stage(partitioned_df)

    partition_keys = [*group, "_range"]
    partition_totals = partitioned_df.groupBy(*partition_keys).agg(
        F.count("*").alias("_rows"), F.sum(measure).alias("_sum")
    )
    offsets = partition_totals.withColumns(
        {name: _sum_before(name, group, ["_range"]) for name in ("_rows", "_sum")}
    )
    local_totals = totals_of_small_groups(
        partitioned_df, partition_keys, order, measure
    )
    return lookup_join(
        local_totals, F.broadcast(offsets.filter("_rows > 0")), partition_keys
    ).selectExpr(
        *rows.columns,
        "rows_before + coalesce(_rows, 0) AS rows_before",
        "sum_before + coalesce(_sum, 0) AS sum_before",
    )


def totals_of_small_groups(
    rows: DataFrame, group: Sequence[str], order: Sequence[str], measure: str
) -> DataFrame:
    """Add the same columns as `with_running_totals` in a single shuffle. Each group must fit in one task."""
    measures = {"rows_before": F.lit(1), "sum_before": measure}
    return rows.withColumns(
        {name: _sum_before(value, group, order) for name, value in measures.items()}
    )


def _sum_before(
    value: Column | str, group: Sequence[str], order: Sequence[str]
) -> Column:
    preceding_window = (
        Window.partitionBy(*group or [F.lit(0)])
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum(value).over(preceding_window), F.lit(0))
