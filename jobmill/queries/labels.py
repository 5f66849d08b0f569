"""Queries for salted and sequential pseudonyms."""

from pyspark.sql import DataFrame, SparkSession

from jobmill.operators.distributions import with_arrival_month
from jobmill.operators.keyed_labels import (
    build_collision_report,
    build_keyed_maps,
    pack_labels,
    pseudonymize,
    unpack_labels,
)
from jobmill.operators.label_maps import (
    ORIGINAL_COLUMNS,
    apply_maps,
    unpivot_identifiers,
)
from jobmill.operators.relational import aggregate
from jobmill.plans import labels
from jobmill.plans.label_store import FILE_AND_LINE_ORDER, LabelStore
from jobmill.queries import sql_fragments as sql
from jobmill.queries.tables import (
    EXAMPLE_SALT,
    NEXT_EXAMPLE_SALT,
    read_archive,
    read_cleaned_jobs,
    unpack_csv_exports,
    read_table,
)
from jobmill.schema import IDENTIFIERS
from jobmill.session import run_concurrently
from jobmill.sources.dumps import conform_schema
from jobmill.sources.exports import filter_accepted_records, read_export_lines
from jobmill.storage.monthly_table import MonthlyTable, by_month
from jobmill.storage.workspace import Workspace


def keyed_pseudonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid job's four identifiers as salted labels, along with its arrival time."""
    return pseudonymize(read_cleaned_jobs(spark, data_dir), EXAMPLE_SALT).select(
        *IDENTIFIERS, "adt"
    )


KEYED_PSEUDONYMS_SQL = (
    f"SELECT jid, usr, jnam, jobenv_req, adt FROM {sql.labelled(sql.VALID_DUMP)}"
)


def keyed_label_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the maps from the valid jobs' identifiers to their salted labels."""
    return labels.write_salted_label_maps(
        read_cleaned_jobs(spark, data_dir), EXAMPLE_SALT, Workspace(spark) / "maps"
    )


_VALUES = f"""(SELECT feature, clear_value, count(*) AS jobs FROM {sql.unpivot_identifiers_sql(sql.VALID_DUMP)}
    WHERE clear_value IS NOT NULL GROUP BY ALL)"""

KEYED_LABEL_MAPS_SQL = f"SELECT feature, clear_value, {sql.salted_label_sql('feature', 'clear_value')} AS label FROM {_VALUES}"


def label_collision_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check salted labels for hash collisions, at full length and truncated to 4, 8 or 16 hex digits."""
    return build_collision_report(
        build_keyed_maps(read_cleaned_jobs(spark, data_dir), EXAMPLE_SALT),
        (4, 8, 16, 64),
    )


LABEL_COLLISION_CHECK_SQL = f"""
    SELECT feature, hex_digits, count(label) AS value_count,
        count(DISTINCT left(right(label, 64), hex_digits)) AS label_count, value_count = label_count AS passed
    FROM (SELECT feature, unnest([4, 8, 16, 64]) AS hex_digits FROM unnest({list(IDENTIFIERS)}) AS features(feature))
    LEFT JOIN ({KEYED_LABEL_MAPS_SQL}) USING (feature)
    GROUP BY feature, hex_digits"""


def sequential_label_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign sequential labels to the CSV exports' identifiers in order of first appearance, and write the maps."""
    workspace = Workspace(spark)
    lines_df = read_export_lines(
        unpack_csv_exports(data_dir, workspace), workspace, IDENTIFIERS
    )
    store = LabelStore(spark, workspace / "maps")
    store.extend(filter_accepted_records(lines_df), workspace, FILE_AND_LINE_ORDER)
    return store.read()


SEQUENTIAL_LABEL_MAPS_SQL = f"""
    SELECT feature || '_' || (row_number() OVER (PARTITION BY feature ORDER BY file_name, line_no) - 1) AS label,
        feature, clear_value, file_name AS first_file, line_no AS first_line
    FROM (FROM {sql.unpivot_identifiers_sql(sql.EXPORT_RECORDS)}
        QUALIFY row_number() OVER (PARTITION BY feature, clear_value ORDER BY file_name, line_no) = 1)"""


def extend_label_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend the stored sequential label maps from the incremental export and return the new entries."""
    workspace = Workspace(spark)
    store = LabelStore(spark, workspace / "maps").create(
        read_table(spark, data_dir, "label_map")
    )
    return store.extend(
        conform_schema(read_table(spark, data_dir, "job_delta"), keep=["rec_no"]),
        workspace,
    ).added


EXTEND_LABEL_MAPS_SQL = f"""
    WITH unseen AS (
        SELECT feature, clear_value, min(rec_no) AS first_rec_no FROM {sql.unpivot_identifiers_sql("job_delta")} AS seen
        WHERE NOT EXISTS (
            FROM label_map WHERE feature = seen.feature AND clear_value IS NOT DISTINCT FROM seen.clear_value)
        GROUP BY ALL),
    stored AS (SELECT feature, max(string_split(label, '_')[-1]::HUGEINT) AS highest FROM label_map GROUP BY ALL)
    SELECT feature || '_' || (coalesce(highest, -1) + row_number() OVER (PARTITION BY feature ORDER BY first_rec_no))
        AS label, feature, clear_value, first_rec_no
    FROM unseen LEFT JOIN stored USING (feature)"""


def apply_stored_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dump row's plaintext identifiers along with their labels from the stored maps."""
    dump_df = conform_schema(read_table(spark, data_dir, "job_dump"))
    return apply_maps(dump_df, read_table(spark, data_dir, "label_map")).select(
        *ORIGINAL_COLUMNS, *IDENTIFIERS
    )


APPLY_STORED_LABELS_SQL = f"SELECT {', '.join(ORIGINAL_COLUMNS + IDENTIFIERS)} FROM {sql.apply_label_maps_sql(sql.DUMP, 'label_map', '=')}"


def migrate_archive_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the archive from sequential to salted labels so that it can be combined with new runs."""
    maps_df = read_table(spark, data_dir, "label_map")
    migrated_table = labels.migrate_release(
        read_archive(spark, data_dir),
        maps_df,
        EXAMPLE_SALT,
        Workspace(spark) / "release",
    )
    return migrated_table.read().select("row_id", *IDENTIFIERS, "unresolved")


MIGRATE_ARCHIVE_LABELS_SQL = f"""
    SELECT row_id, {", ".join(f"max(salted) FILTER (feature = '{name}') AS {name}" for name in IDENTIFIERS)},
        (4 - count(label))::INTEGER AS unresolved
    FROM (
        SELECT row_id, used.feature, label, {sql.salted_label_sql("used.feature", "label_map.clear_value")} AS salted
        FROM {sql.unpivot_identifiers_sql("job_archive")} AS used LEFT JOIN label_map ON label = used.clear_value)
    GROUP BY row_id"""


def rotate_salt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the valid jobs with one salt, rotate to a new salt, and return the old-to-new labels with job counts."""
    workspace = Workspace(spark)
    jobs_df = read_cleaned_jobs(spark, data_dir)
    pseudonymized_df = pseudonymize(by_month(with_arrival_month(jobs_df)), EXAMPLE_SALT)
    jobs_table, maps_df = run_concurrently(
        spark,
        lambda: MonthlyTable(spark, workspace / "jobs").create(
            pseudonymized_df, gathered=True
        ),
        lambda: labels.write_salted_label_maps(
            jobs_df, EXAMPLE_SALT, workspace / "maps"
        ),
    )
    rotated_table, old_to_new_df = labels.rotate_salt(
        jobs_table,
        maps_df,
        NEXT_EXAMPLE_SALT,
        workspace / "rotated",
        workspace / "private",
    )
    new_labels_df = pack_labels(
        unpivot_identifiers(rotated_table.read(), value="new_label"), "new_label"
    )
    label_counts_df = aggregate(
        new_labels_df, ["feature", "new_label"], jobs="count(*)"
    )
    joined_df = pack_labels(old_to_new_df, "old_label", "new_label").join(
        label_counts_df, ["feature", "new_label"]
    )
    return unpack_labels(joined_df, "old_label", "new_label").select(
        "feature", "old_label", "new_label", "jobs"
    )


ROTATE_SALT_SQL = f"""
    SELECT feature, {sql.salted_label_sql("feature", "clear_value")} AS old_label,
        {sql.salted_label_sql("feature", "clear_value", NEXT_EXAMPLE_SALT)} AS new_label, jobs
    FROM {_VALUES}"""
