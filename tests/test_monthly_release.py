"""Tests for the monthly release, with and without interruptions."""

import pytest
from jobmill.plans.monthly_release import MonthlyRelease
from tests.samples import make_csv_line, data_files, stop

EXPORTS = {
    "data_2021_03_01.csv": [
        make_csv_line(usr="person-gone", sdt=""),
        make_csv_line(usr="person-a"),
        make_csv_line(usr=""),
    ],
    "data_2021_03_02.csv": [
        make_csv_line(usr="person-long") + ",extra",
        make_csv_line(usr="person-a", ec="1"),
    ],
    "data_2021_04_01.csv": [make_csv_line(usr="person-b")],
    "data_2021_05_01.csv": [],
}


def test_rejects_private_dir_inside_release_dir(spark, tmp_path):
    with pytest.raises(ValueError, match="must lie outside"):
        MonthlyRelease(spark, str(tmp_path), str(tmp_path / "private"))
