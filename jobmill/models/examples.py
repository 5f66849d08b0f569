"""Build training and test examples, with features and targets, from a release."""

import logging
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame

from jobmill.functions.identifiers import label_number
from jobmill.functions.numbers import floor_to_multiple, truncate
from jobmill.functions.workload import per_node, duration_minutes
from jobmill.operators.relational import aggregate, with_columns
from jobmill.sources.releases import FILE_MONTH

# Months held out for testing by default.
TEST_MONTHS = (
    "23_06",
    "23_07",
    "23_08",
    "23_09",
    "23_10",
    "23_11",
    "23_12",
    "24_01",
    "24_02",
    "24_03",
    "24_04",
)

# Maps each label number column to the label column it is derived from.
LABEL_NUMBERS = {"jnam_no": "jnam", "usr_no": "usr", "env_no": "jobenv_req"}
HAS_LABEL_NUMBERS = " AND ".join(f"{name} IS NOT NULL" for name in LABEL_NUMBERS)

# Supported feature encodings, each defined by a SQL expression that returns a numeric array.
ENCODINGS = {
    "int_anon": "array(jnam_no, usr_no, env_no)",
    "sb": "embedding",
    "sb_anon": "embedding_anon",
}

# Prediction targets. Each classification target maps to its (negative, positive) classes.
CLASSIFICATION_TARGETS = {
    "exit_state": ("completed", "failed"),
    "pclass": ("memory-bound", "compute-bound"),
}
REGRESSION_TARGETS = ("watts", "minutes")
TARGETS = (*CLASSIFICATION_TARGETS, *REGRESSION_TARGETS)
HAS_TARGETS = "watts IS NOT NULL AND minutes IS NOT NULL"

IS_TRAIN, IS_TEST = "NOT held_out", "held_out"

log = logging.getLogger(__name__)


def require_encodings(jobs: DataFrame, encodings: Sequence[str]) -> None:
    """Raise ValueError if an encoding is unknown or `jobs` is missing a column it requires."""
    for name in encodings:
        if name not in ENCODINGS:
            raise ValueError(
                f"Unknown encoding {name!r}; choose among {', '.join(ENCODINGS)}"
            )
        required_columns = (
            LABEL_NUMBERS.values() if name == "int_anon" else [ENCODINGS[name]]
        )
        if missing_columns := [
            column for column in required_columns if column not in jobs.columns
        ]:
            raise ValueError(
                f"The encoding {name} needs the column {', '.join(missing_columns)}"
            )


def choose_encodings(
    release: DataFrame, requested: Sequence[str] | None = None
) -> list[str]:
    """Validate and return the requested encodings, defaulting to all encodings the release supports."""
    require_encodings(release, requested or ())
    supported = [name for name, expr in ENCODINGS.items() if expr in release.columns]
    if (
        not with_label_numbers(release).filter(HAS_LABEL_NUMBERS).isEmpty()
        or release.isEmpty()
    ):
        supported.insert(0, "int_anon")
    elif "int_anon" in (requested or ()) or not supported:
        raise ValueError("The encoding int_anon needs numbered labels")
    if not requested and len(supported) < len(ENCODINGS):
        log.warning(
            "The release does not allow the encodings %s",
            ", ".join(sorted(ENCODINGS.keys() - supported)),
        )
    return list(requested or supported)


def file_month_predicate(months: Sequence[str]) -> str:
    """Build a SQL predicate matching files from the given months, in a form that allows Parquet predicate pushdown."""
    if invalid_months := [
        month for month in months if not re.fullmatch(r"\d\d_\d\d", month)
    ]:
        raise ValueError(
            f"Months are written YY_MM, unlike {', '.join(invalid_months)}"
        )
    return (
        " OR ".join(f"startswith(file_name, '{month}')" for month in months) or "false"
    )


def with_label_numbers(jobs: DataFrame) -> DataFrame:
    """Add the numeric part of each job's name, user and environment labels, or null if a label has none."""
    return with_columns(
        jobs, **{name: label_number(feature) for name, feature in LABEL_NUMBERS.items()}
    )


def with_targets(jobs: DataFrame) -> DataFrame:
    """Add the integer targets `watts` (per node) and `minutes`, null where undefined (e.g. a job with no nodes)."""
    return with_columns(
        jobs, watts=truncate(per_node("avgpcon")), minutes=duration_minutes()
    )


def build_examples(
    release: DataFrame,
    test_months: Sequence[str] = TEST_MONTHS,
    encodings: Sequence[str] = tuple(ENCODINGS),
) -> DataFrame:
    """Add label numbers, targets, `file_month` and the train/test split to a release.

    Rows in the test months are flagged `held_out`, and `split` holds the matching split name. Rows with a missing
    target are dropped, as are rows with a missing label number if one of the `encodings` requires it.
    """
    examples = with_columns(
        with_targets(with_label_numbers(release)),
        file_month=FILE_MONTH,
        held_out=file_month_predicate(test_months),
        split=f"if({file_month_predicate(test_months)}, 'test', 'train')",
    )
    return examples.filter(
        f"{HAS_LABEL_NUMBERS} AND {HAS_TARGETS}"
        if "int_anon" in encodings
        else HAS_TARGETS
    )


def compute_target_drift(examples: DataFrame) -> DataFrame:
    """Compute each target's train and test distributions and the total variation distance between them."""
    buckets = examples.selectExpr(
        "held_out",
        *CLASSIFICATION_TARGETS,
        f"string({floor_to_multiple('watts', 10)}) AS watts",
        f"string({floor_to_multiple('minutes', 60)}) AS minutes",
    )
    counts = aggregate(
        buckets.unpivot("held_out", list(TARGETS), "target", "bucket"),
        ["target", "bucket"],
        train_rows=f"count_if({IS_TRAIN})",
        test_rows=f"count_if({IS_TEST})",
    )
    shares = with_columns(
        counts,
        train_share="try_divide(train_rows, sum(train_rows) OVER (PARTITION BY target))",
        test_share="try_divide(test_rows, sum(test_rows) OVER (PARTITION BY target))",
    )
    target_drift = with_columns(
        shares,
        drift="sum(abs(train_share - test_share)) OVER (PARTITION BY target) / 2",
    )
    return target_drift.filter("drift IS NOT NULL")


def count_unseen_values(examples: DataFrame) -> DataFrame:
    """Count rows per test month with a user, name or identity unseen in training, or a job ID leaked from training."""
    keys = examples.selectExpr(
        f"if({IS_TEST}, file_month, NULL) AS file_month",
        """stack(4, 'user', array(usr), 'name', array(jnam), 'triple', array(usr, jnam, jobenv_req), 'jid', array(jid))
           AS (kind, value)""",
    )
    # Each value has one row for the training set and one per test month, so window partitions stay small.
    value_counts = with_columns(
        aggregate(keys, ["kind", "value", "file_month"], jobs="count(*)"),
        trained="bool_or(file_month IS NULL) OVER (PARTITION BY kind, value)",
    )
    return aggregate(
        value_counts.filter("file_month IS NOT NULL"),
        ["file_month"],
        test_rows="sum(if(kind = 'jid', jobs, 0))",
        unseen_user="sum(if(kind = 'user' AND NOT trained, jobs, 0))",
        unseen_name="sum(if(kind = 'name' AND NOT trained, jobs, 0))",
        unseen_triple="sum(if(kind = 'triple' AND NOT trained, jobs, 0))",
        leaked_jid="sum(if(kind = 'jid' AND trained, jobs, 0))",
    )
