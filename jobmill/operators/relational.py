"""Join, projection and aggregation helpers shared by several operators."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobmill.schema import OVERALL

BROADCAST_BYTES = 64 * 2**20


def with_columns(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns given as SQL expressions."""
    return rows.withColumns(
        {name: F.expr(expression) for name, expression in expressions.items()}
    )


def with_columns_no_pushdown(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Add expensive columns while blocking predicate pushdown on them.

    The optimizer inlines a projected expression into every predicate that uses it. It does not inline through a
    generator, so wrapping the expressions in one evaluates each only once per row.
    """
    fields = ", ".join(
        f"{expression} AS {name}" for name, expression in expressions.items()
    )
    return rows.selectExpr("*", f"inline(array(struct({fields})))")


def aggregate(rows: DataFrame, keys: Sequence[str], /, **agg_exprs: str) -> DataFrame:
    """Group by `keys` and compute aggregates given as SQL expressions."""
    return rows.groupBy(*keys).agg(
        *(F.expr(f"{expression} AS {name}") for name, expression in agg_exprs.items())
    )


def can_broadcast(size_bytes: int) -> bool:
    return size_bytes <= BROADCAST_BYTES


def with_join_hint(df: DataFrame, size_bytes: int) -> DataFrame:
    """Hint a broadcast join if the measured size is within the threshold, and a sort-merge join otherwise."""
    return df.hint("broadcast" if can_broadcast(size_bytes) else "merge")


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `rows` to `lookup_df`, which has one row per key, using null-safe equality.

    Adaptive query execution splits a skewed key across tasks only if both sides are shuffled for the join itself,
    which is not the case when one side was just aggregated by that key. Null-safe equality requires its own
    partitioning, so skew handling applies however the inputs were produced.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    return rows.join(lookup_df.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def semi_join_stored(
    batch: DataFrame, stored: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the stored rows whose keys occur in `batch`. `stored` is not shuffled if the batch can be broadcast."""
    return lookup_join(stored, batch.select(*keys).distinct(), keys, "left_semi")


def anti_join_stored(
    stored: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of `batch` whose keys are missing from a much larger stored table.

    A plain anti join would shuffle every stored key and send all rows with a skewed key to a single task.
    """
    return lookup_join(
        batch,
        semi_join_stored(batch, stored.select(*keys), keys).distinct(),
        keys,
        "left_anti",
    )


def build_range_filter(batch: DataFrame, column: str, num_ranges: int = 32) -> Column:
    """Build a predicate of about `num_ranges` ranges that tightly cover all values of a batch's integer column.

    Unlike a join, it is pushed down to the scan, which uses min/max statistics to skip pages that cannot match.
    """
    low, high = batch.select(F.min(column), F.max(column)).first()
    if low is None:
        return F.lit(False)
    bounds = batch.groupBy(
        F.expr(f"{column} div {(high - low) // num_ranges + 1}")
    ).agg(F.min(column), F.max(column))
    return reduce(
        or_,
        (F.col(column).between(lower, upper) for _, lower, upper in bounds.collect()),
    )


def with_overall_rows(rows: DataFrame, month: str = "ym") -> DataFrame:
    """Duplicate each row under the month 'all', so one aggregation computes both monthly and overall results."""
    return with_columns(rows, **{month: f"explode(array({month}, '{OVERALL}'))"})


def sum_by_month(counts: DataFrame, month: str = "ym") -> DataFrame:
    """Sum all other columns per month. The month 'all' is always present, with zeros if no input row has it."""
    measure_cols = [name for name in counts.columns if name != month]
    overall_placeholder = counts.sparkSession.sql(f"SELECT '{OVERALL}' AS {month}")
    padded = counts.unionByName(overall_placeholder, allowMissingColumns=True)
    return aggregate(
        padded, [month], **{name: f"coalesce(sum({name}), 0)" for name in measure_cols}
    )
