"""File discovery, header parsing and line splitting for CSV job logs."""

import csv
from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession

from jobmill.schema import resolve_columns
from jobmill.storage.files import HadoopFileSystem, parallel_map, escape_glob


def line_fields_sql(quoted_empty: str) -> str:
    """Return SQL that splits the CSV line in `value` into an array of fields.

    Unquoted empty fields become null and quoted ones become `quoted_empty`. Unlike `from_csv`, this exposes the field
    count and accepts lines of any width and with any character. The quote-aware regex only runs on lines with a quote.
    """
    return f"""transform(
        if(contains(value, '"'), regexp_extract_all(value || ',', '((?:"[^"]*")++|[^,]*),'), split(value, ',')),
        field -> CASE WHEN field = '' THEN NULL
                      WHEN field NOT LIKE '"%"' THEN field
                      WHEN field = '""' THEN {quoted_empty}
                      ELSE replace(substring(field, 2, length(field) - 2), '""', '"') END)"""


@dataclass(frozen=True)
class CsvLayout:
    """A group of CSV files that share the same header."""

    header: tuple[str, ...]
    paths: list[str]

    def places(self, job_columns: Sequence[str] | None = None) -> dict[str, int]:
        """Map each given job column, or by default each header column, to its zero-based field index."""
        index_by_name = {name: index for index, name in enumerate(self.header)}
        if job_columns is None:
            return index_by_name
        return {
            name: index_by_name[source]
            for name, source in resolve_columns(
                self.header, job_columns, self.paths[0]
            ).items()
        }


def list_csv_files(spark: SparkSession, path: str) -> list[str]:
    """List the non-empty, non-hidden .csv files directly in a folder, or just `path` if it is a file."""
    fs = HadoopFileSystem(spark)
    if not fs.exists(path):
        raise FileNotFoundError(f"{path} does not exist")
    if not fs.is_folder(path):
        return [fs.qualified(path)]
    visible_files = [
        entry
        for entry in fs.entries(path)
        if not entry.is_folder and not entry.is_hidden
    ]
    return [
        entry.path
        for entry in visible_files
        if entry.bytes and entry.name.lower().endswith(".csv")
    ]


def group_by_header(spark: SparkSession, paths: Sequence[str]) -> list[CsvLayout]:
    """Group files by header, reading only the first line of each.

    Spark applies one schema by position to all files in a scan, which would silently misalign columns when an export
    reorders them. Each layout is therefore scanned separately. Empty files are skipped.
    """
    paths_by_header = defaultdict(list)
    for path, header in zip(
        paths, parallel_map(HadoopFileSystem(spark).first_line, paths)
    ):
        if header is not None:
            paths_by_header[header].append(escape_glob(path))
    if not paths_by_header:
        raise FileNotFoundError("Found no CSV file with a header")
    return [
        CsvLayout(_parse_header(header), group)
        for header, group in paths_by_header.items()
    ]


def _parse_header(header_line: str) -> tuple[str, ...]:
    """Parse a header into column names, suffixing duplicates: a second `elpl` becomes `elpl.1`."""
    seen, names = Counter(), []
    for name in next(csv.reader([header_line])):
        name = name or "unnamed"
        names.append(f"{name}.{seen[name]}" if seen[name] else name)
        seen[name] += 1
    return tuple(names)
