"""Job log schema: column order, cleaning roles and descriptions."""

from collections.abc import Sequence
from enum import StrEnum


class ColumnRole(StrEnum):
    """A column's validation rule. Cleaning drops a job if a required time, integer or float is invalid."""

    IDENTIFIER = "identifier"
    TIME = "time"
    INTEGER = "integer"
    FLOAT = "float"
    OPTIONAL_TIME = "optional time"
    OPTIONAL_FLOAT = "optional float"


# Job accounting fields, in the column order of the scheduler dump.
_JOB_FIELDS = (
    ("jid", ColumnRole.IDENTIFIER, "Job id"),
    ("usr", ColumnRole.IDENTIFIER, "Submitting user"),
    ("jnam", ColumnRole.IDENTIFIER, "Job name"),
    ("cnumr", ColumnRole.INTEGER, "Cores asked for"),
    ("cnumat", ColumnRole.INTEGER, "Cores allocated"),
    ("cnumut", ColumnRole.INTEGER, "Cores used"),
    ("nnumr", ColumnRole.INTEGER, "Nodes asked for"),
    ("adt", ColumnRole.TIME, "When the job arrived"),
    ("qdt", ColumnRole.OPTIONAL_TIME, "When it was queued"),
    ("schedsdt", ColumnRole.OPTIONAL_TIME, "When it was scheduled"),
    ("deldt", ColumnRole.OPTIONAL_TIME, "When it was deleted"),
    ("ec", ColumnRole.INTEGER, "Exit code"),
    ("elpl", ColumnRole.FLOAT, "Time limit in seconds"),
    ("elp", ColumnRole.FLOAT, "Elapsed seconds"),
    ("sdt", ColumnRole.TIME, "When it started"),
    ("edt", ColumnRole.TIME, "When it ended"),
    ("nnuma", ColumnRole.INTEGER, "Nodes allocated"),
    ("idle_time_ave", ColumnRole.FLOAT, "Mean idle seconds"),
    ("nnumu", ColumnRole.INTEGER, "Nodes used"),
    ("perf1", ColumnRole.FLOAT, "Processor cycles"),
    ("perf2", ColumnRole.FLOAT, "Fixed-width floating-point operations"),
    ("perf3", ColumnRole.FLOAT, "Scalable floating-point operations"),
    ("perf4", ColumnRole.FLOAT, "Memory reads"),
    ("perf5", ColumnRole.FLOAT, "Memory writes"),
    ("perf6", ColumnRole.FLOAT, "Cycles asleep"),
    ("mszl", ColumnRole.FLOAT, "Memory limit in bytes"),
    ("pri", ColumnRole.INTEGER, "Queue priority"),
    ("econ", ColumnRole.FLOAT, "Energy in watt hours"),
    ("avgpcon", ColumnRole.FLOAT, "Mean watts, summed over the job's nodes"),
    ("minpcon", ColumnRole.FLOAT, "Lowest watts, summed over the job's nodes"),
    ("maxpcon", ColumnRole.FLOAT, "Highest watts, summed over the job's nodes"),
    ("msza", ColumnRole.INTEGER, "Bytes of memory allocated"),
    ("mmszu", ColumnRole.FLOAT, "Bytes of memory used"),
    ("uctmut", ColumnRole.OPTIONAL_FLOAT, "CPU seconds in user mode"),
    ("sctmut", ColumnRole.OPTIONAL_FLOAT, "CPU seconds in system mode"),
    ("usctmut", ColumnRole.OPTIONAL_FLOAT, "CPU seconds in all"),
    ("jobenv_req", ColumnRole.IDENTIFIER, "Environment asked for"),
    ("freq_req", ColumnRole.INTEGER, "Clock rate asked for, in MHz"),
    ("freq_alloc", ColumnRole.INTEGER, "Clock rate allocated, in MHz"),
)

COLUMN_ROLES = {name: role for name, role, _ in _JOB_FIELDS}
JOB_COLUMNS = tuple(COLUMN_ROLES)


def get_columns_by_role(*roles: ColumnRole) -> tuple[str, ...]:
    """Return the job columns with any of the given roles, in dump order."""
    return tuple(name for name, role in COLUMN_ROLES.items() if role in roles)


IDENTIFIERS = get_columns_by_role(ColumnRole.IDENTIFIER)
NUMERIC_COLUMNS = get_columns_by_role(
    ColumnRole.INTEGER, ColumnRole.FLOAT, ColumnRole.OPTIONAL_FLOAT
)

# Alternative column names used in dumps, and dump columns that can always be dropped.
COLUMN_ALIASES = {
    "jobenv_req": "cr_jobenv_req",
    "freq_req": "cr_freq_req",
    "freq_alloc": "cr_freq_alloc",
}
JUNK_COLUMNS = ("ermsg", "fjprofiler", "elpl_1", "elpl.1")

# The identifiers concatenated into a job's embedding text, and the embedding dimension.
EMBED_TEXT_COLUMNS = ("usr", "jnam", "jobenv_req")
VECTOR_SIZE = 384

# Releases store the elapsed time as `duration`. Published files rename `exit_state` to `exit state`.
RELEASE_COLUMNS = (
    *(name for name in JOB_COLUMNS if name != "elp"),
    *("flops", "mbwidth", "opint", "pclass", "embedding", "exit_state", "duration"),
)
PUBLISHED_COLUMN_NAMES = {"exit_state": "exit state"}

# Sentinel value for rows aggregated across all months or all buckets.
OVERALL = "all"

DESCRIPTIONS = {name: description for name, _, description in _JOB_FIELDS} | {
    "flops": "Floating-point operations per active second",
    "mbwidth": "Bytes of memory traffic per active second",
    "opint": "Floating-point operations per byte of memory traffic",
    "pclass": "compute-bound or memory-bound, by the roofline model",
    "embedding": "Vector of the clear user, job name and environment",
    "embedding_anon": "Vector of the labelled user, job name and environment",
    "exit_state": "completed for exit code 0, else failed",
    "duration": "Elapsed seconds",
    "split": "train or test, by arrival time",
    "ym": "Month, as YY_MM",
    "file_name": "File that the job came from",
    "line_no": "Line of that file",
    "row_id": "Record number in the release",
}


def resolve_columns(
    available: Sequence[str],
    required: Sequence[str] = JOB_COLUMNS,
    source: str = "Input",
) -> dict[str, str]:
    """Map each required job column to its name in `available`, falling back to its alias if the name is missing."""
    resolved = {
        name: name if name in available else COLUMN_ALIASES.get(name)
        for name in required
    }
    missing = [name for name in required if resolved[name] not in available]
    if missing:
        raise ValueError(f"{source} lacks required columns: {', '.join(missing)}")
    return resolved
