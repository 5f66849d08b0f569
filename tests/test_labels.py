"""Tests for salted and numbered pseudonyms. All salts and identifiers are synthetic."""

import hmac

import pyarrow as pa
import pytest

from jobmill.operators import keyed_labels
from jobmill.operators.distributions import with_arrival_month
from jobmill.operators.keyed_labels import (
    LabelCollisionError,
    build_collision_report,
    build_keyed_maps,
    pseudonymize,
)
from jobmill.operators.label_maps import apply_maps
from jobmill.operators.numbered_labels import assign_numbered_labels
from jobmill.plans import labels
from jobmill.plans.label_store import LabelStore
from jobmill.schema import IDENTIFIERS
from jobmill.session import create_small_df
from jobmill.storage.monthly_table import MonthlyTable
from tests.comparison import assert_same_rows, collect_rows, collect_values
from tests.samples import (
    SALT,
    read_all_parquet_text,
    make_export_records,
    make_raw_jobs,
    make_released_jobs,
)

USERS = ["ann", "Ann", "ann ", "", "é", "e\u0301", "a'b\\", "x" * 2000]


def expected_label(feature: str, value: str, salt: str = SALT) -> str:
    return f"{feature}_{hmac.digest(salt.encode(), f'{feature}:{value}'.encode(), 'sha256').hex()}"


def make_numbered_maps(spark, entries: dict[str, str | None]):
    rows = [
        (label, label.rpartition("_")[0], value) for label, value in entries.items()
    ]
    return create_small_df(
        spark, rows, "label string, feature string, clear_value string"
    )


@pytest.fixture
def jobs(spark):
    return spark.createDataFrame(
        make_raw_jobs(*({"usr": user, "jid": None} for user in [*USERS, None]))
    )


@pytest.mark.parametrize("salt", [SALT, "k" * 64, "k" * 65, "塩'\"\\" * 30])
def test_labels_are_the_hmac_of_feature_and_value(jobs, salt):
    expected = [None, *sorted(expected_label("usr", user, salt) for user in USERS)]
    assert collect_values(pseudonymize(jobs, salt), "usr") == expected


def test_rejects_empty_salt(jobs):
    with pytest.raises(ValueError, match="must not be empty"):
        pseudonymize(jobs, "")


def test_query_plans_do_not_leak_salt(jobs, capsys):
    labelled_df = pseudonymize(jobs, SALT)
    labelled_df.collect()
    labelled_df.explain(extended=True)
    plans = capsys.readouterr().out.lower()
    hex_keys = [
        bytes(byte ^ pad for byte in SALT.encode()).hex() for pad in (0, 0x36, 0x5C)
    ]
    assert not [secret for secret in (SALT, *hex_keys) if secret in plans]


def test_collision_report_counts_truncated_labels_exactly(jobs):
    report = build_collision_report(build_keyed_maps(jobs, SALT), (1, 64)).filter(
        "feature IN ('jid', 'usr')"
    )
    prefix_count = len({expected_label("usr", user)[4] for user in USERS})
    assert collect_rows(report) == [
        ("jid", 1, 0, 0, True),
        ("jid", 64, 0, 0, True),
        ("usr", 1, 8, prefix_count, prefix_count == 8),
        ("usr", 64, 8, 8, True),
    ]


def test_maps_are_not_written_on_collision(jobs, tmp_path, monkeypatch):
    monkeypatch.setattr(
        keyed_labels, "_label", lambda feature, value: f"concat({feature}, '_same')"
    )
    with pytest.raises(LabelCollisionError, match="usr has 8 values but 1 labels"):
        labels.write_salted_label_maps(jobs, SALT, str(tmp_path / "maps"))
    assert not (tmp_path / "maps").exists()


def test_labels_are_numbered_in_first_seen_order_across_partitions(
    spark, workspace, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    values = [None if i % 50 == 7 else str(i * i % 211) for i in range(600)]
    records = pa.table({"place": range(600)} | dict.fromkeys(IDENTIFIERS, values))
    maps = assign_numbered_labels(
        spark.createDataFrame(records).repartition(5), ["place"], workspace
    )
    numbered_values = list(enumerate(dict.fromkeys(values)))
    assert dict(collect_rows(maps, "label", "clear_value")) == {
        f"{feature}_{number}": value
        for feature in IDENTIFIERS
        for number, value in numbered_values
    }


def test_extend_continues_from_max_label_and_is_idempotent(spark, workspace):
    store = LabelStore(spark, workspace / "maps").create(
        make_numbered_maps(spark, {"usr_9": "ann", "usr_10": None})
    )
    input_rows = [(5, "bob"), (2, ""), (1, None), (3, "ann"), (4, "bob"), (4, "bob")]
    records = spark.createDataFrame(
        make_export_records(
            *({"rec_no": rec_no, "usr": user} for rec_no, user in input_rows)
        )
    )
    added_df = store.extend(records, workspace).added.filter(
        "feature IN ('jid', 'usr')"
    )
    assert collect_rows(added_df) == [
        ("jid_0", "jid", "1", 1),
        ("usr_11", "usr", "", 2),
        ("usr_12", "usr", "bob", 4),
    ]
    assert store.extend(records, workspace).added.isEmpty()
    assert store.read().count() == 7


def test_apply_maps_returns_null_for_unmatched_values(spark, jobs):
    labelled_df = apply_maps(
        jobs,
        make_numbered_maps(spark, {"usr_0": "ann", "usr_1": None, "jnam_0": "Ann"}),
        ["usr"],
    )
    assert dict(collect_rows(labelled_df, "usr_or", "usr")) == dict.fromkeys(
        [*USERS, None]
    ) | {"ann": "usr_0"}


def test_null_identifier_maps_to_single_label(spark, jobs, workspace):
    maps = make_numbered_maps(spark, {"usr_0": "ann", "usr_1": None, "usr_2": None})
    input_rows = (
        {"rec_no": rec_no, "usr": user}
        for rec_no, user in enumerate([None, "ann", "Ann"])
    )
    records = spark.createDataFrame(make_export_records(*input_rows))
    labelled_df = (
        LabelStore(spark, workspace / "maps")
        .create(maps)
        .extend(records, workspace)
        .labelled
    )
    assert collect_rows(labelled_df, "usr", "usr_or") == [
        ("usr_0", "ann"),
        ("usr_1", None),
        ("usr_3", "Ann"),
    ]


def test_migration_distinguishes_unmapped_labels_from_labels_mapped_to_null(
    spark, tmp_path
):
    maps = make_numbered_maps(spark, {"usr_0": "annabel", "jnam_0": None})
    migrated = labels.migrate_release(
        spark.createDataFrame(make_released_jobs({})), maps, SALT, str(tmp_path / "new")
    )
    expected = (None, expected_label("usr", "annabel"), None, None, 2, "21_03", 600.0)
    assert collect_rows(
        migrated.read(), *IDENTIFIERS, "unresolved", "ym", "duration"
    ) == [expected]
    assert "annabel" not in read_all_parquet_text(tmp_path)


def test_rotation_matches_pseudonymizing_with_new_salt(spark, jobs, tmp_path):
    dataset = MonthlyTable(spark, str(tmp_path / "jobs")).create(
        with_arrival_month(pseudonymize(jobs, SALT))
    )
    maps = labels.write_salted_label_maps(jobs, SALT, str(tmp_path / "maps"))
    output_paths = str(tmp_path / "rotated"), str(tmp_path / "private")
    for invalid_salt in ("", SALT):
        with pytest.raises(ValueError, match="salt"):
            labels.rotate_salt(dataset, maps, invalid_salt, *output_paths)

    rotated, _ = labels.rotate_salt(dataset, maps, "another", *output_paths)
    assert_same_rows(rotated.read(), with_arrival_month(pseudonymize(jobs, "another")))
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "private" / "maps")),
        build_keyed_maps(jobs, "another"),
    )

    with pytest.raises(Exception, match="The maps lack a usr label"):
        labels.rotate_salt(
            dataset, maps.filter("clear_value <> 'ann'"), "a third", *output_paths
        )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "private" / "maps")),
        build_keyed_maps(jobs, "another"),
    )


@pytest.mark.parametrize("users", [[], [None, None], [None, "", "", "ann", "ann"]])
def test_rotation_preserves_null_empty_and_duplicate_identifiers(
    spark, tmp_path, users
):
    rows = make_raw_jobs(*({"jid": user, "usr": user, "jnam": None} for user in users))
    jobs = with_arrival_month(spark.createDataFrame(rows))
    dataset = MonthlyTable(spark, str(tmp_path / "jobs")).create(
        pseudonymize(jobs, SALT)
    )
    maps = labels.write_salted_label_maps(jobs, SALT, str(tmp_path / "maps"))
    rotated, label_pairs = labels.rotate_salt(
        dataset, maps, "another", str(tmp_path / "rotated"), str(tmp_path / "private")
    )
    assert_same_rows(rotated.read(), pseudonymize(jobs, "another"))
    assert collect_values(label_pairs, "new_label") == collect_values(
        build_keyed_maps(jobs, "another"), "label"
    )


def test_rotation_writes_nothing_on_unchanged_label_or_collision(
    spark, jobs, tmp_path, monkeypatch
):
    dataset = MonthlyTable(spark, str(tmp_path / "jobs")).create(
        with_arrival_month(pseudonymize(jobs, SALT))
    )
    maps = labels.write_salted_label_maps(jobs, SALT, str(tmp_path / "maps"))
    output_paths = str(tmp_path / "new" / "rotated"), str(tmp_path / "new" / "private")
    mixed_salt_maps = maps.union(
        build_keyed_maps(jobs, "another").filter("clear_value = 'ann'")
    )
    with pytest.raises(ValueError, match="salt"):
        labels.rotate_salt(dataset, mixed_salt_maps, "another", *output_paths)
    monkeypatch.setattr(
        keyed_labels, "_label", lambda feature, value: f"concat({feature}, '_00')"
    )
    with pytest.raises(LabelCollisionError):
        labels.rotate_salt(dataset, maps, "another", *output_paths)
    assert not (tmp_path / "new").exists()
