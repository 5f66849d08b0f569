"""Apply pseudonym mapping tables of (`feature`, `clear_value`, `label`) to jobs.

The job ID map has one row per job, so maps are never collected to the driver or explicitly broadcast.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobmill.operators.relational import lookup_join, with_columns
from jobmill.operators.shares import with_partition_range
from jobmill.schema import IDENTIFIERS

MAP_KEY = ("feature", "clear_value")


def original_column_name(feature: str) -> str:
    """Return the name of the column that holds a feature's original value after labelling."""
    return f"{feature}_or"


ORIGINAL_COLUMNS = tuple(original_column_name(feature) for feature in IDENTIFIERS)


def unpivot_identifiers(
    jobs: DataFrame, keep: Sequence[str | Column] = (), value: str = "clear_value"
) -> DataFrame:
    """Unpivot to one row per job and identifier, with the `keep` columns, `feature` and its value. Nulls are kept."""
    return jobs.unpivot(list(keep), list(IDENTIFIERS), "feature", value)


def translate(
    jobs: DataFrame,
    maps: DataFrame,
    source: str,
    target: str,
    features: Sequence[str] = IDENTIFIERS,
) -> DataFrame:
    """Replace each feature with `target` from `maps`, matching on `feature` and `source`, or null if unmatched.

    The original values are kept in the columns named by `original_column_name`.
    """
    translated = with_columns(
        jobs, **{original_column_name(feature): feature for feature in features}
    )
    output_cols = translated.columns
    for feature in features:
        lookup = maps.filter(f"feature = '{feature}'")
        lookup = lookup.selectExpr(
            f"{source} AS {original_column_name(feature)}", f"{target} AS {feature}"
        )
        translated = lookup_join(
            translated.drop(feature), lookup, [original_column_name(feature)]
        )
    return translated.select(*output_cols)


def translate_in_one_shuffle(
    jobs: DataFrame,
    maps: DataFrame,
    source: str,
    target: str,
    partition_cols: Sequence[str] = (),
) -> DataFrame:
    """Like `translate`, but for rows too wide to shuffle once per feature.

    Only the identifiers are joined to `maps`. Matching entries are replicated to the partitions that need them, and
    each job is shuffled once, leaving the result clustered for a write partitioned by `partition_cols`.
    `jobs` is read several times and should be materialized.
    """
    with_ranges, num_partitions = with_partition_range(
        jobs, partition_cols, IDENTIFIERS
    )
    # Without aliases, Spark treats the first join's unpivot as a different plan from the later ones and runs it twice.
    range_cols = [F.col(name).alias(name) for name in ("_first_task", "_tasks")]
    lookup_keys = unpivot_identifiers(with_ranges, range_cols, "_value").distinct()
    lookup = maps.selectExpr("feature", f"{source} AS _value", f"{target} AS _found")
    replicated_lookup = lookup_join(
        lookup_keys, lookup, ["feature", "_value"], "inner"
    ).selectExpr(
        "explode(sequence(_first_task, _first_task + _tasks - 1)) AS _needed_in",
        "struct(feature, _value) AS _entry",
        "_found",
    )
    replicated_lookup = replicated_lookup.repartitionById(
        num_partitions, "_needed_in"
    ).hint("shuffle_hash")

    with_partition_id = with_ranges.select(
        *jobs.columns, F.expr("_first_task + spark_partition_id() % _tasks AS _task")
    )
    translated = with_partition_id.repartitionById(num_partitions, "_task").drop(
        *ORIGINAL_COLUMNS
    )
    for feature in IDENTIFIERS:
        # Put the feature in the join key instead of a filter, so all joins reuse one shuffle of the lookup table.
        join_condition = F.expr(
            f"_task = _needed_in AND struct('{feature}' AS feature, {feature} AS _value) = _entry"
        )
        joined = translated.join(replicated_lookup, join_condition, "left").drop(
            "_needed_in", "_entry"
        )
        translated = joined.withColumnRenamed(
            feature, original_column_name(feature)
        ).withColumnRenamed("_found", feature)
    return translated.select(*dict.fromkeys([*jobs.columns, *ORIGINAL_COLUMNS]))


def apply_maps(
    jobs: DataFrame, maps: DataFrame, features: Sequence[str] = IDENTIFIERS
) -> DataFrame:
    """Label jobs from stored maps, keeping the cleartext values in the columns named by `original_column_name`.

    Unknown values get no label, and nulls are preserved even if the maps have a label for null.
    """
    return translate(
        jobs, maps.filter("clear_value IS NOT NULL"), "clear_value", "label", features
    )
