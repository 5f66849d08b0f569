"""Salted pseudonyms: a label depends only on salt, feature and value, so it is stable across runs without a map."""

import hashlib
import secrets
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from jobmill.operators.label_maps import (
    ORIGINAL_COLUMNS,
    unpivot_identifiers,
    translate_in_one_shuffle,
)
from jobmill.operators.relational import aggregate, with_columns
from jobmill.schema import IDENTIFIERS
from jobmill.session import create_small_df

LABEL_DIGITS = 64

# HMAC-SHA256 as in RFC 2104: the hash's block size and the inner and outer padding bytes.
_BLOCK_BYTES = 64
_INNER_PAD, _OUTER_PAD = 0x36, 0x5C

_SALT_CHECK_ITERATIONS = 20_000


class LabelCollisionError(RuntimeError):
    """Raised when two different identifiers map to the same label."""


def generate_salt() -> str:
    """Generate a random salt. Keep it secret, and reuse it in later runs that must produce the same labels."""
    return secrets.token_hex(32)


def require_salt(salt: str) -> None:
    if not salt:
        raise ValueError("The salt must not be empty")


def salt_check(salt: str) -> str:
    """Return a salt fingerprint to store with labelled data. It reveals no more about the salt than a label does."""
    require_salt(salt)
    return hashlib.pbkdf2_hmac(
        "sha256", salt.encode(), b"salt check", _SALT_CHECK_ITERATIONS
    ).hex()


def _build_hmac_pads(spark: SparkSession, salt: str) -> DataFrame:
    require_salt(salt)
    key = salt.encode()
    key = (hashlib.sha256(key).digest() if len(key) > _BLOCK_BYTES else key).ljust(
        _BLOCK_BYTES, b"\0"
    )
    pads = bytes(byte ^ pad for pad in (_INNER_PAD, _OUTER_PAD) for byte in key)
    return create_small_df(spark, [(pads,)], "pads binary")


def _label(feature: str, value: str) -> str:
    inner_hash = f"sha2(concat(substring(_pads, 1, {_BLOCK_BYTES}), binary(concat({feature}, ':', {value}))), 256)"
    return f"concat({feature}, '_', sha2(concat(substring(_pads, {_BLOCK_BYTES + 1}), unhex({inner_hash})), 256))"


def _with_labels(rows: DataFrame, salt: str, **labels: str) -> DataFrame:
    # Pass the key as a scalar subquery. A literal would leak into query plans and event logs.
    with_pads = rows.withColumn(
        "_pads", _build_hmac_pads(rows.sparkSession, salt).scalar()
    )
    return with_columns(with_pads, **labels).drop("_pads")


def pseudonymize(jobs: DataFrame, salt: str) -> DataFrame:
    """Replace each identifier with '<feature>_' plus the HMAC-SHA256 of '<feature>:<value>'. Nulls are preserved.

    The hash runs in the JVM, row by row, so this needs neither a join nor a shuffle.
    """
    return _with_labels(
        jobs,
        salt,
        **{feature: _label(f"'{feature}'", feature) for feature in IDENTIFIERS},
    )


def with_keyed_label(df: DataFrame, salt: str, output_col: str = "label") -> DataFrame:
    """Add the salted label for each (`feature`, `clear_value`) row."""
    return _with_labels(df, salt, **{output_col: _label("feature", "clear_value")})


def build_keyed_maps(jobs: DataFrame, salt: str) -> DataFrame:
    """Build the mapping table equivalent to `pseudonymize`, with one row per feature and distinct non-null value."""
    return with_keyed_label(
        unpivot_identifiers(jobs).filter("clear_value IS NOT NULL").distinct(), salt
    )


def pack_labels(df: DataFrame, *labels: str) -> DataFrame:
    """Convert salted label columns to binary digests, halving their shuffle size."""
    return with_columns(
        df, **{name: f"unhex(substring_index({name}, '_', -1))" for name in labels}
    )


def unpack_labels(df: DataFrame, *labels: str) -> DataFrame:
    """Reverse `pack_labels`, restoring the prefix from each row's `feature`."""
    return with_columns(
        df, **{name: f"concat(feature, '_', lower(hex({name})))" for name in labels}
    )


def build_collision_report(
    maps: DataFrame, lengths: Sequence[int] = (LABEL_DIGITS,)
) -> DataFrame:
    """Count distinct values and labels per feature and label length (in hex digits), and flag whether they match."""
    lengths_expr = f"explode(array({', '.join(map(str, lengths))})) AS hex_digits"
    truncated = maps.selectExpr("feature", "label", lengths_expr)
    truncated = with_columns(
        truncated, label="unhex(substring(label, length(feature) + 2, hex_digits))"
    )
    label_counts = aggregate(
        truncated, ["feature", "hex_digits", "label"], sharing="count(*)"
    ).drop("label")
    features = maps.sparkSession.sql(f"SELECT explode(array{IDENTIFIERS}) AS feature")
    return aggregate(
        label_counts.union(features.selectExpr("feature", lengths_expr, "0")),
        ["feature", "hex_digits"],
        value_count="sum(sharing)",
        label_count="count_if(sharing > 0)",
        passed="max(sharing) <= 1",
    )


def require_no_collision(maps: DataFrame) -> dict[str, int]:
    """Return the distinct value count per feature, or raise `LabelCollisionError` if any labels collide."""
    report = sorted(
        build_collision_report(maps).collect(),
        key=lambda row: IDENTIFIERS.index(row.feature),
    )
    failed = (row for row in report if not row.passed)
    errors = [
        f"{row.feature} has {row.value_count} values but {row.label_count} labels"
        for row in failed
    ]
    if errors:
        raise LabelCollisionError("; ".join(errors))
    return {row.feature: row.value_count for row in report}


def convert_numbered_labels(
    release: DataFrame,
    numbered_maps: DataFrame,
    salt: str,
    partition_cols: Sequence[str] = (),
) -> DataFrame:
    """Convert a stored release's numbered labels to salted labels, using the cleartext values in its maps.

    Unmapped labels become null and are counted in the row's `unresolved` column. The rows are shuffled once, which
    also clusters them for a write partitioned by `partition_cols`.
    """
    # The struct distinguishes a label that maps to null from an unmapped label.
    resolved = translate_in_one_shuffle(
        release, numbered_maps, "label", "struct(clear_value)", partition_cols
    )
    unresolved_expr = " + ".join(f"int({feature} IS NULL)" for feature in IDENTIFIERS)
    cleartext_exprs = {feature: f"{feature}.clear_value" for feature in IDENTIFIERS}
    return pseudonymize(
        with_columns(
            resolved.drop(*ORIGINAL_COLUMNS),
            **cleartext_exprs,
            unresolved=unresolved_expr,
        ),
        salt,
    )
