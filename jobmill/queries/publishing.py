"""Queries that publish a dataset from a single dump or monthly CSV exports, and compute temporal splits."""

from bisect import bisect_right
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession

from jobmill.models.encoders import stand_in_encoder
from jobmill.models.examples import ENCODINGS
from jobmill.operators.changes import compare_users_across_runs
from jobmill.operators.relational import with_columns
from jobmill.operators.splits import (
    DEFAULT_TRAIN_RATIO,
    NoJobsError,
    find_split_points,
    with_temporal_split,
)
from jobmill.plans.experiments import run_baselines, score_dataset
from jobmill.plans.monthly_release import MonthlyRelease
from jobmill.plans.publish import combine_datasets, publish_dataset
from jobmill.plans.reports import report_on_dataset
from jobmill.queries import sql_fragments as sql
from jobmill.queries.labels import SEQUENTIAL_LABEL_MAPS_SQL
from jobmill.queries.tables import (
    EXAMPLE_SALT,
    read_archive,
    read_cleaned_jobs,
    unpack_csv_exports,
    table_path,
)
from jobmill.session import run_concurrently, create_small_df
from jobmill.sources.releases import (
    read_monthly_release,
    with_written_order,
    write_in_arrival_order,
)
from jobmill.storage.files import HadoopFileSystem, parallel_map
from jobmill.storage.workspace import Workspace


def _publish(
    spark: SparkSession, source: str, output: str, train_ratio: float, **options
) -> DataFrame:
    options |= {"train_ratio": train_ratio, "salt": EXAMPLE_SALT}
    return publish_dataset(spark, source, output, stand_in_encoder, **options).dataset


def generate_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the cleaned dump in arrival order, with features, salted labels, embeddings and an 80% train split."""
    return _publish(
        spark, table_path(data_dir, "job_dump"), Workspace(spark) / "dataset", 0.8
    )


GENERATE_DATASET_SQL = sql.published_dataset_sql(sql.VALID_DUMP, 0.8)


def generate_dataset_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all CSV exports together as one dump."""
    workspace = Workspace(spark)
    return _publish(
        spark,
        unpack_csv_exports(data_dir, workspace),
        workspace / "dataset",
        0.8,
        source_format="csv",
    )


GENERATE_DATASET_CSV_SQL = sql.published_dataset_sql(sql.kept(sql.DUMP_RECORDS), 0.8)


def generate_dataset_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the typed export with a 90% train split."""
    return _publish(
        spark, table_path(data_dir, "job_delta"), Workspace(spark) / "dataset", 0.9
    )


GENERATE_DATASET_TYPED_SQL = sql.published_dataset_sql(sql.VALID_DELTA, 0.9)


def publish_and_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the dump, write the workload report from the published files, and return its ten distributions."""
    workspace = Workspace(spark)
    _publish(spark, table_path(data_dir, "job_dump"), workspace / "dataset", 0.8)
    return report_on_dataset(spark, workspace / "dataset", workspace / "report")


PUBLISH_AND_REPORT_SQL = sql.workload_counts_sql(
    sql.derive_features_sql(sql.VALID_DUMP)
)


def combine_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the dump and delta export separately with the same salt, union them and compare users across runs."""
    workspace = Workspace(spark)
    run_paths = {"dump": workspace / "dump", "delta": workspace / "delta"}
    run_concurrently(
        spark,
        lambda: _publish(
            spark, table_path(data_dir, "job_dump"), run_paths["dump"], 0.8
        ),
        lambda: _publish(
            spark, table_path(data_dir, "job_delta"), run_paths["delta"], 0.9
        ),
    )
    return compare_users_across_runs(
        combine_datasets(spark, run_paths, workspace / "combined"), *run_paths
    )


COMBINE_RUNS_SQL = f"""
    WITH dump AS (SELECT usr, jid, adt FROM {sql.labelled(sql.VALID_DUMP)}),
        delta AS (SELECT usr, jid, adt FROM {sql.labelled(sql.VALID_DELTA)})
    SELECT usr, count(*) FILTER (run = 1) AS dump_jobs, count(*) FILTER (run = 2) AS delta_jobs,
        count(DISTINCT jid) AS jids,
        (SELECT count(DISTINCT jid) FROM dump JOIN delta USING (usr, jid) WHERE dump.usr = runs.usr) AS shared_jids,
        min(adt) AS first_adt, max(adt) AS last_adt
    FROM (SELECT *, 1 AS run FROM dump UNION ALL SELECT *, 2 FROM delta) AS runs
    WHERE usr IS NOT NULL GROUP BY usr"""


def _create_monthly_release(workspace: Workspace) -> MonthlyRelease:
    return MonthlyRelease(workspace.spark, workspace / "release", workspace / "private")


def monthly_clean_anonymize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly data after the clean stage, with sequential labels alongside the plaintext identifiers."""
    workspace = Workspace(spark)
    release = _create_monthly_release(workspace)
    release.run(
        unpack_csv_exports(data_dir, workspace), stand_in_encoder, last_stage="clean"
    )
    return release.months.read()


MONTHLY_CLEAN_ANONYMIZE_SQL = f"""
    WITH maps AS MATERIALIZED ({SEQUENTIAL_LABEL_MAPS_SQL})
    SELECT * FROM {sql.apply_label_maps_sql(sql.kept(sql.EXPORT_RECORDS), "maps", "IS NOT DISTINCT FROM")}"""


def monthly_derive_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly data after the derive stage, with features and embeddings but no plaintext identifiers."""
    workspace = Workspace(spark)
    release = _create_monthly_release(workspace)
    exports_dir = unpack_csv_exports(data_dir, workspace)
    for stage in ("clean", "derive"):
        release.run(exports_dir, stand_in_encoder, last_stage=stage)
    return release.months.read()


MONTHLY_DERIVE_FEATURES_SQL = f"""
    SELECT file_name, line_no, ym, {sql.RELEASE_COLUMNS_SQL}
    FROM (SELECT *, {sql.stub_embedding_sql(sql.text("_or"))} AS embedding
        FROM {sql.derive_features_sql(f"({MONTHLY_CLEAN_ANONYMIZE_SQL})")})"""


def monthly_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monthly release through the clean stage, resume it in a second run, and return its manifest."""
    workspace = Workspace(spark)
    exports_dir = unpack_csv_exports(data_dir, workspace)
    _create_monthly_release(workspace).run(
        exports_dir, stand_in_encoder, last_stage="clean"
    )
    resumed_release = _create_monthly_release(workspace)
    resumed_release.run(exports_dir, stand_in_encoder)
    return resumed_release.manifest()


MONTHLY_RELEASE_SQL = f"""
    SELECT ym, count(DISTINCT file_name) AS files, count(is_record) AS records, count(usr) AS jobs,
        count(DISTINCT usr) AS users, count(*) FILTER (exit_state = 'failed') AS failed,
        count(*) FILTER (pclass = 'compute-bound') AS compute_bound
    FROM (
        SELECT file_name FROM csv_lines
        UNION ALL BY NAME SELECT file_name, true AS is_record FROM {sql.EXPORT_RECORDS}
        UNION ALL BY NAME SELECT file_name, usr, exit_state, pclass FROM ({MONTHLY_DERIVE_FEATURES_SQL})
    ), unnest([file_name[8:12], 'all']) AS months(ym)
    GROUP BY ym"""


# Exclusive upper bounds on export file names for each delivery batch except the last.
_DELIVERY_ENDS = ("data_2023_06", "data_2024_04")
_DELIVERY = " + ".join(
    ["1", *(f"(file_name >= '{boundary}')::INTEGER" for boundary in _DELIVERY_ENDS)]
)


def extend_monthly_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly release incrementally from three export batches, publishing each before the next arrives."""
    workspace = Workspace(spark)
    fs = HadoopFileSystem(spark)
    release = _create_monthly_release(workspace)
    landing_dir = workspace / "inbox"
    fs.make_folder(landing_dir)
    export_files = fs.entries(unpack_csv_exports(data_dir, workspace))
    for _, batch in groupby(
        export_files, key=lambda export: bisect_right(_DELIVERY_ENDS, export.name)
    ):
        parallel_map(
            lambda export: fs.rename(export.path, f"{landing_dir}/{export.name}"), batch
        )
        release.run(landing_dir, stand_in_encoder)
    return with_columns(release.months.read(), delivery=_DELIVERY)


EXTEND_MONTHLY_RELEASE_SQL = (
    f"SELECT *, {_DELIVERY} AS delivery FROM ({MONTHLY_DERIVE_FEATURES_SQL})"
)


def monthly_release_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly release with label embeddings included, and evaluate the baseline on all three encodings."""
    workspace = Workspace(spark)
    release = _create_monthly_release(workspace)
    release.run(
        unpack_csv_exports(data_dir, workspace), stand_in_encoder, label_vectors=True
    )
    release_df = read_monthly_release(spark, release.months.path)
    return run_baselines(
        release_df, workspace / "results", encodings=list(ENCODINGS)
    ).scores


MONTHLY_RELEASE_BASELINES_SQL = f"""
    WITH months AS (
        SELECT * REPLACE (ym AS file_name), row_number() OVER (ORDER BY derived.file_name, line_no) AS row_id,
            {sql.stub_embedding_sql(sql.text())} AS embedding_anon
        FROM ({MONTHLY_DERIVE_FEATURES_SQL}) AS derived),
    usable AS MATERIALIZED {sql.examples_sql("months")}
    {sql.baseline_scores_sql("usable", sql.FEATURES_BY_ENCODING)}"""


def score_published_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the dump and evaluate the k-NN baseline on the published train/test split."""
    workspace = Workspace(spark)
    published_df = _publish(
        spark, table_path(data_dir, "job_dump"), workspace / "dataset", 0.8
    )
    return score_dataset(published_df, workspace / "results").scores.drop("encoding")


SCORE_PUBLISHED_SPLIT_SQL = f"""
    WITH dataset AS MATERIALIZED (
        SELECT *, split AS file_month, {sql.WATTS} AS watts, {sql.MINUTES} AS minutes FROM ({GENERATE_DATASET_SQL})),
    usable AS MATERIALIZED (
        SELECT *, row_number() OVER (ORDER BY adt, exit_state, pclass, watts, minutes) AS row_id
        FROM dataset WHERE watts IS NOT NULL AND minutes IS NOT NULL)
    SELECT * EXCLUDE (encoding), (SELECT count(*) FROM dataset) - train_rows - test_rows AS skipped_rows
    FROM ({sql.baseline_scores_sql("usable", {"sb": "embedding"})})"""


def sort_release_by_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the archive sorted by arrival time to enable data skipping, and return each row's output position."""
    sorted_df = write_in_arrival_order(
        read_archive(spark, data_dir), Workspace(spark) / "release"
    )
    return with_written_order(sorted_df).select("row_id", "adt", "written_no")


SORT_RELEASE_BY_ARRIVAL_SQL = """
    SELECT row_id, adt, row_number() OVER (ORDER BY adt, row_id) AS written_no FROM job_archive"""


def split_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact arrival-time thresholds that split the cleaned jobs at five train ratios."""
    train_percents = (50, 70, 80, 90, 95)
    with Workspace(spark) as workspace:
        arrivals_df = workspace.stage(read_cleaned_jobs(spark, data_dir).select("adt"))
        split_points = dict(
            zip(
                train_percents,
                find_split_points(
                    arrivals_df, [percent / 100 for percent in train_percents]
                ),
            )
        )
    return create_small_df(
        spark,
        [
            (percent, split.rank, split.threshold, split.train_rows, split.test_rows)
            for percent, split in split_points.items()
        ],
        "train_percent int, k bigint, threshold string, train_rows bigint, test_rows bigint",
    )


SPLIT_THRESHOLDS_SQL = f"""
    SELECT train_percent, k, adt AS threshold, train_rows, total - train_rows AS test_rows
    FROM (
        SELECT adt, row_number() OVER (ORDER BY adt) AS k, count(*) OVER (ORDER BY adt) AS train_rows,
            count(*) OVER () AS total
        FROM {sql.VALID_DUMP})
    JOIN unnest([50, 70, 80, 90, 95]) AS percents(train_percent) ON k = ceil(total * (train_percent / 100))"""


def approx_split_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 80% split threshold to within 0.1%, with its exact train row count. The dump is cleaned once."""
    with Workspace(spark) as workspace:
        arrivals_df = workspace.stage(read_cleaned_jobs(spark, data_dir).select("adt"))
        try:
            split_points = find_split_points(
                arrivals_df, [DEFAULT_TRAIN_RATIO], tolerance=0.001
            )
        except NoJobsError:
            split_points = []
    rows = [
        (split.threshold, split.train_rows, split.total_rows) for split in split_points
    ]
    return create_small_df(
        spark, rows, "threshold string, train_rows bigint, total_rows bigint"
    )


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each archived job to train or test using an 80/20 split on arrival time."""
    return with_temporal_split(read_archive(spark, data_dir).select("row_id", "adt"))


TEMPORAL_SPLIT_SQL = f"""
    SELECT row_id, adt, if(adt <= {sql.threshold("job_archive", 0.8)}, 'train', 'test') AS split FROM job_archive"""
