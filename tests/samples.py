"""Helpers for building small job logs in tests. All users, job names and salts are synthetic."""

import json
import uuid
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from jobmill.schema import JOB_COLUMNS, NUMERIC_COLUMNS, VECTOR_SIZE

SALT = "made-up-salt"
HEADER = ",".join(JOB_COLUMNS)

_DEFAULT_JOB = (
    dict.fromkeys(JOB_COLUMNS)
    | dict.fromkeys(NUMERIC_COLUMNS, "1")
    | {
        "jid": "1",
        "usr": "ann",
        "jnam": "solve",
        "jobenv_req": "plain",
        "adt": "2021-03-01 10:00:00",
        "sdt": "2021-03-01 10:05:00",
        "edt": "2021-03-01 10:15:00",
        "ec": "0",
        "elp": "600",
        "minpcon": "50",
        "avgpcon": "100",
        "maxpcon": "150",
    }
)

_DEFAULT_RELEASED_JOB = {
    "file_name": "21_03.parquet",
    "jid": "jid_0",
    "usr": "usr_0",
    "jnam": "jnam_0",
    "jobenv_req": "jobenv_req_0",
    "adt": "2021-03-01 10:00:00",
    "sdt": "2021-03-01 10:05:00",
    "edt": "2021-03-01 10:15:00",
    "ec": 0,
    "nnuma": 1,
    "minpcon": 50.0,
    "avgpcon": 100.0,
    "maxpcon": 150.0,
    "pclass": "memory-bound",
    "exit_state": "completed",
    "duration": 600.0,
}


class SimulatedFailure(Exception):
    """Raised by tests to abort a job mid-run."""


def stop(*arguments, **options):
    raise SimulatedFailure


def make_raw_jobs(*overrides: dict) -> pa.Table:
    """Build an all-string raw job table with one row per dict of overrides to the default job."""
    schema = pa.schema([(name, pa.string()) for name in JOB_COLUMNS])
    return pa.Table.from_pylist(
        [_DEFAULT_JOB | override for override in overrides], schema
    )


def make_export_records(*overrides: dict) -> pa.Table:
    """Build a raw job table with export metadata. Each override requires `rec_no`; `exported_at` is optional."""
    export_times = [
        override.get("exported_at", datetime(2021, 3, 2, tzinfo=UTC))
        for override in overrides
    ]
    record_numbers = pa.array(
        [override["rec_no"] for override in overrides], pa.int64()
    )
    timestamps = pa.array(export_times, pa.timestamp("us", "UTC"))
    return (
        make_raw_jobs(*overrides)
        .append_column("rec_no", record_numbers)
        .append_column("exported_at", timestamps)
    )


def make_released_jobs(*overrides: dict) -> pa.Table:
    """Build a released job table with numbered pseudonyms. `row_id` defaults to the zero-based row index."""
    rows = [
        {"row_id": row_id} | _DEFAULT_RELEASED_JOB | override
        for row_id, override in enumerate(overrides)
    ]
    table = pa.Table.from_pylist(rows)
    types = (
        pa.list_(pa.float32()) if pa.types.is_list(dtype) else dtype
        for dtype in table.schema.types
    )
    return table.cast(pa.schema(zip(table.column_names, types)))


def make_padded_vector(*values: float) -> np.ndarray:
    """Build a job vector by right-padding `values` with zeros to `VECTOR_SIZE`."""
    return np.pad(np.array(values, dtype=np.float32), (0, VECTOR_SIZE - len(values)))


def make_csv_line(**overrides: str) -> str:
    """Format the default job as a CSV line. Overrides are inserted verbatim, including any quotes."""
    return ",".join(value or "" for value in (_DEFAULT_JOB | overrides).values())


def write_lines(path: Path, lines: Iterable[str], line_ending: str = "\n") -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + line_ending for line in lines).encode())
    return str(path)


def write_parquet(path: Path, table: pa.Table) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, path)
    return str(path)


def data_files(directory: str | Path) -> list[Path]:
    """Return a table's Parquet part files, sorted by path."""
    return sorted(Path(directory).rglob("part-*.parquet"))


def read_all_parquet_text(directory: str | Path) -> str:
    """Read all Parquet part files under a directory, including hidden paths, into a single string."""
    return " ".join(
        str(pq.ParquetFile(path).read().to_pydict()) for path in data_files(directory)
    )
