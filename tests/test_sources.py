"""Tests for reading dumps, exports and releases. The malformed lines are synthetic test data."""

import math
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pytest

from jobmill.queries import sql_fragments as sql
from jobmill.queries.intake import conform_dumps
from jobmill.schema import JOB_COLUMNS
from jobmill.sources.dumps import (
    cast_columns_to_string,
    conform_schema,
    resolve_dump_format,
    read_dump,
)
from jobmill.sources.exports import (
    filter_accepted_records,
    infer_types,
    build_line_ledger,
    read_export_lines,
)
from jobmill.sources.releases import read_monthly_files, read_monthly_release
from jobmill.sources.unpack import unpack_text_files
from tests.comparison import assert_same_rows, collect_rows, run_sql, collect_values
from tests.samples import (
    HEADER,
    make_csv_line,
    make_raw_jobs,
    make_released_jobs,
    write_lines,
    write_parquet,
)


@pytest.mark.parametrize(
    ("path", "given", "expected"),
    [
        ("a.CSV", None, "csv"),
        ("a.Pq", None, "parquet"),
        ("b/a.parquet", None, "parquet"),
        ("a.pq", "csv", "csv"),
    ],
)
def test_format_is_inferred_from_extension_unless_specified(path, given, expected):
    assert resolve_dump_format(path, given) == expected


@pytest.mark.parametrize(
    ("path", "given"), [("a.txt", None), ("a", None), ("a.csv", "json")]
)
def test_unsupported_formats_are_rejected(path, given):
    with pytest.raises(ValueError, match="choose csv or parquet"):
        resolve_dump_format(path, given)


def test_error_lists_all_missing_columns(spark, tmp_path):
    incomplete_jobs = make_raw_jobs({}).drop_columns(["usr", "econ"])
    header = ",".join(incomplete_jobs.column_names)
    for path in (
        write_parquet(tmp_path / "a.pq", incomplete_jobs),
        write_lines(tmp_path / "a.csv", [header]),
    ):
        with pytest.raises(ValueError, match="lacks required columns: usr, econ$"):
            read_dump(spark, path)


def test_prefixed_column_is_used_only_when_unprefixed_column_is_missing(spark):
    raw_jobs = make_raw_jobs({"freq_req": None, "freq_alloc": "2000"}).rename_columns(
        {"freq_alloc": "cr_freq_alloc"}
    )
    jobs_df = conform_schema(
        spark.createDataFrame(
            raw_jobs.append_column("cr_freq_req", [["9"]]).append_column(
                "ermsg", [["oops"]]
            )
        )
    )
    assert jobs_df.columns == list(JOB_COLUMNS)
    assert collect_rows(jobs_df, "freq_req", "freq_alloc") == [(None, "2000")]


def test_cast_to_string_is_lossless(spark):
    readings = [0.1 + 0.2, 1e300, 5e-324, -0.0, math.inf, math.nan]
    typed_columns = {
        "econ": readings,
        "msza": [2**62 + 1] * 6,
        "jid": [7] * 6,
        "adt": [datetime(2021, 3, 1, tzinfo=UTC)] * 6,
    }
    raw_jobs = pa.table(
        make_raw_jobs(*[{"qdt": "", "schedsdt": "", "deldt": ""}] * 6).to_pydict()
        | typed_columns
    )
    rows = cast_columns_to_string(
        conform_schema(spark.createDataFrame(raw_jobs))
    ).collect()
    assert repr([float(row.econ) for row in rows]) == repr(readings)
    assert (rows[0].msza, rows[0].jid, rows[0].adt) == (
        str(2**62 + 1),
        "7",
        "2021-03-01 00:00:00",
    )


def test_conformed_dumps_match_source_tables(spark, data_dir):
    conformed = conform_dumps(spark, data_dir).toArrow()

    def build_subquery(name: str) -> str:
        return f"(SELECT {sql.JOB_COLUMNS_SQL} FROM together WHERE source_table = '{name}')"

    for actual_sql, expected_sql in [
        (build_subquery("job_dump"), sql.DUMP),
        (sql.kept(build_subquery("job_delta")), sql.VALID_DELTA),
    ]:
        expected = run_sql(
            f"SELECT {sql.JOB_COLUMNS_SQL} FROM {expected_sql}", data_dir
        )
        assert_same_rows(
            run_sql(f"FROM {actual_sql}", data_dir, together=conformed), expected
        )
    assert (
        conformed.num_rows
        == run_sql(
            "SELECT 1 FROM job_dump UNION ALL SELECT 1 FROM job_delta", data_dir
        ).num_rows
    )


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_csv_dump_preserves_records_verbatim(spark, tmp_path, ending):
    lines = [
        "\ufeff" + HEADER,
        make_csv_line(jid="1", usr="", jnam='""'),
        make_csv_line(jid="2", usr="NA", jnam='"a, ""b"" c\\"'),
        "",
        make_csv_line(jid="3", usr=" padded ", jnam="#計算") + ",extra" * 30_000,
        "4,short",
        "  ",
    ]
    jobs_df = read_dump(spark, write_lines(tmp_path / "dump[1].csv", lines, ending))
    assert collect_rows(jobs_df, "jid", "usr", "jnam", "freq_alloc") == [
        ("  ", None, None, None),
        ("1", None, "", "1"),
        ("2", "NA", 'a, "b" c\\', "1"),
        ("3", " padded ", "#計算", "1"),
        ("4", "short", None, None),
    ]


@pytest.mark.parametrize("split_bytes", ["300", "128m"])
def test_only_the_first_line_of_each_file_is_a_header(
    spark, tmp_path, configure, split_bytes
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": split_bytes,
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    for i in range(20):
        write_lines(tmp_path / f"{i}.csv", [HEADER, make_csv_line(), HEADER])
    assert (
        collect_values(read_dump(spark, str(tmp_path), "csv"), "jid")
        == ["1"] * 20 + ["jid"] * 20
    )


def test_csv_dump_allows_any_number_of_extra_fields(spark, tmp_path):
    path = write_lines(tmp_path / "dump.csv", [HEADER, make_csv_line() + "," * 2**21])
    assert collect_values(read_dump(spark, path), "usr") == ["ann"]


def test_multiline_option_reads_embedded_newlines(spark, tmp_path):
    path = write_lines(
        tmp_path / "dump.csv", [HEADER, make_csv_line(jnam='"two\nlines"')]
    )
    assert collect_values(read_dump(spark, path, multiline=True), "jnam") == [
        "two\nlines"
    ]


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    write_lines(tmp_path / "a.csv", [HEADER, make_csv_line(jid="1")])
    write_lines(
        tmp_path / "b.CSV",
        [",".join(line.split(",")[::-1]) for line in (HEADER, make_csv_line(jid="2"))],
    )
    write_lines(tmp_path / "empty.csv", [])
    write_lines(tmp_path / "notes.txt", ["not a dump"])
    assert collect_rows(read_dump(spark, str(tmp_path), "csv"), "jid", "usr") == [
        ("1", "ann"),
        ("2", "ann"),
    ]


def test_export_ledger_accounts_for_every_line(workspace, tmp_path):
    data_lines = [
        make_csv_line(),
        make_csv_line() + ",",
        "," * 30_000,
        "",
        "9",
        make_csv_line(usr='""', jnam='"a,b,""c"",d"'),
    ]
    write_lines(tmp_path / "data_2021_03_01.csv", [HEADER, *data_lines])
    write_lines(tmp_path / "data_2021_04_01.csv", [HEADER])
    write_lines(tmp_path / "data_2021_05_01.csv.bak", [HEADER, make_csv_line()])
    assert collect_rows(
        build_line_ledger(read_export_lines(str(tmp_path), workspace))
    ) == [
        ("data_2021_03_01.csv", "21_03", 3, 2, 1, 1, 2),
        ("data_2021_04_01.csv", "21_04", 0, 0, 0, 0, 0),
    ]


def test_export_fields_preserve_special_characters(workspace, tmp_path):
    raw_to_parsed = {
        '"a, ""b"""': 'a, "b"',
        '""""': '"',
        '""': None,
        "\uffff\x00\u2028\\": "\uffff\x00\u2028\\",
        " NA": " NA",
    }
    write_lines(
        tmp_path / "data_2021_03_01.csv",
        [HEADER, *(make_csv_line(jnam=raw_name) for raw_name in raw_to_parsed)],
    )
    records_df = filter_accepted_records(read_export_lines(str(tmp_path), workspace))
    expected = [
        (line_no, name, "1")
        for line_no, name in enumerate(raw_to_parsed.values(), start=2)
    ]
    assert collect_rows(records_df, "line_no", "jnam", "freq_alloc") == expected


def test_line_numbers_are_preserved_across_input_splits(workspace, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "4096"})
    write_lines(
        tmp_path / "data_2021_03_01.csv",
        [HEADER, *(make_csv_line(jid=str(line_no)) for line_no in range(2, 300))],
    )
    records_df = filter_accepted_records(
        read_export_lines(str(tmp_path), workspace, ["jid"])
    )
    assert collect_rows(records_df, "line_no", "jid") == [
        (line_no, str(line_no)) for line_no in range(2, 300)
    ]


def test_single_incompatible_value_widens_inferred_type(workspace, tmp_path):
    lines = [
        "whole,wide,real,text,unused,whole",
        '+1,1,1,1,"",1',
        f"-2,{2**63},nan,1 ,,2",
    ]
    write_lines(tmp_path / "data_2021_03_01.csv", lines)
    types_df = infer_types(read_export_lines(str(tmp_path), workspace))
    assert dict(collect_rows(types_df, "column_name", "inferred_type")) == {
        "whole": "bigint",
        "whole.1": "bigint",
        "wide": "double",
        "real": "double",
        "text": "string",
        "unused": "empty",
    }


def test_unpack_merges_chunks_into_single_file(spark, workspace):
    lines = [
        HEADER,
        *(make_csv_line(jid=str(line_no)) for line_no in range(2, 25)),
        HEADER,
    ]
    lines_table = pa.table(
        {
            "file_name": ["data_2021_03_01.csv"] * 25,
            "line_no": range(1, 26),
            "line_text": lines,
        }
    )
    output_dir = unpack_text_files(
        spark.createDataFrame(lines_table).repartition(3),
        workspace,
        "exports",
        piece_lines=2,
    )
    assert [
        path.read_text().splitlines() for path in Path(output_dir).glob("*.csv")
    ] == [lines]

    job_ids = [line.split(",")[0] for line in lines[1:]]
    records_df = filter_accepted_records(
        read_export_lines(output_dir, workspace, ["jid"])
    )
    expected = [
        ("data_2021_03_01.csv", line_no, job_id)
        for line_no, job_id in enumerate(job_ids, start=2)
    ]
    assert collect_rows(records_df, "file_name", "line_no", "jid") == expected
    assert collect_values(
        read_dump(spark, f"{output_dir}/data_2021_03_01.csv"), "jid"
    ) == sorted(job_ids)


def test_unpack_rejects_path_traversal(spark, workspace):
    lines_df = spark.createDataFrame(
        pa.table({"file_name": ["../a.csv"], "line_no": [1], "line_text": ["x"]})
    )
    with pytest.raises(ValueError, match="no plain file name"):
        unpack_text_files(lines_df, workspace, "exports")


def test_monthly_readers_accept_files_and_directories(spark, tmp_path):
    monthly_jobs = (
        make_released_jobs({})
        .drop_columns(["file_name", "row_id"])
        .rename_columns({"exit_state": "exit state"})
    )
    release_dir = tmp_path / "with space"
    write_parquet(release_dir / "21_03.parquet", monthly_jobs)
    write_parquet(release_dir / "21_04.parquet" / "part-0.parquet", monthly_jobs)
    write_lines(release_dir / "README.md", ["no month"])
    expected = [("21_03.parquet", "completed"), ("21_04.parquet", "completed")]
    assert (
        collect_rows(
            read_monthly_files(spark, str(release_dir)), "file_name", "exit_state"
        )
        == expected
    )
    release_df = read_monthly_release(spark, str(release_dir))
    assert (
        collect_rows(release_df.filter("row_id IS NOT NULL"), "file_name", "exit_state")
        == expected
    )
