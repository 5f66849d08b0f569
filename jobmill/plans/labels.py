"""Jobs that maintain the private pseudonym maps and migrate stored data between labelling schemes."""

from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame

from jobmill.functions.identifiers import hash_vector
from jobmill.operators.keyed_labels import (
    convert_numbered_labels,
    build_keyed_maps,
    pseudonymize,
    require_no_collision,
    salt_check,
    with_keyed_label,
)
from jobmill.operators.label_maps import original_column_name, translate_in_one_shuffle
from jobmill.operators.relational import with_columns
from jobmill.schema import IDENTIFIERS
from jobmill.sources.releases import FILE_MONTH
from jobmill.storage.files import HadoopFileSystem
from jobmill.storage.monthly_table import MonthlyTable
from jobmill.storage.sinks import write_table
from jobmill.storage.workspace import Workspace

_SAME_SALT_MESSAGE = "The new salt is the one that the maps already have"


def write_salted_label_maps(jobs: DataFrame, salt: str, path: str) -> DataFrame:
    """Write the maps from cleartext identifiers to salted labels. Nothing is written if labels collide."""
    with Workspace(jobs.sparkSession) as workspace:
        label_maps = with_keyed_label(
            workspace.stage(build_keyed_maps(jobs, salt).drop("label")), salt
        )
        require_no_collision(label_maps)
        return write_table(label_maps, path)


def migrate_release(
    release: DataFrame, numbered_maps: DataFrame, salt: str, output_path: str
) -> MonthlyTable:
    """Rewrite a release with salted labels instead of numbered ones, partitioned by the month in `file_name`."""
    migrated = convert_numbered_labels(
        with_columns(release, _month=FILE_MONTH), numbered_maps, salt, ["_month"]
    )
    migrated = with_columns(migrated, ym="_month").drop("_month")
    return MonthlyTable(release.sparkSession, output_path).create(
        migrated, gathered=True, salt_check=salt_check(salt)
    )


def rotate_salt(
    dataset: MonthlyTable,
    label_maps: DataFrame,
    new_salt: str,
    output_path: str,
    private_dir: str,
) -> tuple[MonthlyTable, DataFrame]:
    """Rewrite a dataset with a new salt, using its label maps instead of the raw dump.

    The new `maps` and `old_to_new` tables are written under `private_dir`. Returns the new dataset and `old_to_new`.
    The old dataset and maps remain until their owner deletes them, so a failed rotation is safe to retry.
    `label_maps` is read several times and should be materialized.
    """
    spark = dataset.spark
    HadoopFileSystem(spark).require_apart(dataset.path, output_path, private_dir)
    dataset.recover()
    rotated_maps = with_keyed_label(
        label_maps.withColumnRenamed("label", "old_label"), new_salt
    )
    _validate_rotated_labels(rotated_maps)
    relabelled = pseudonymize(
        _restore_clear_identifiers(dataset.read(), label_maps), new_salt
    )
    rotated_table = MonthlyTable(spark, output_path).create(
        relabelled, gathered=True, salt_check=salt_check(new_salt)
    )
    label_pairs = rotated_maps.selectExpr("feature", "old_label", "label AS new_label")
    old_to_new = write_table(label_pairs, f"{private_dir}/old_to_new")
    # Write the new maps last, because they may overwrite the old ones.
    write_table(rotated_maps.drop("old_label"), f"{private_dir}/maps")
    return rotated_table, old_to_new


def _validate_rotated_labels(entries: DataFrame) -> None:
    """Raise if any label equals its `old_label`, or otherwise if labels collide. Both checks run in a single pass."""
    validated = with_columns(
        entries,
        label=f"if(label = old_label, raise_error('{_SAME_SALT_MESSAGE}'), label)",
    )
    try:
        require_no_collision(validated)
    except SparkRuntimeException as error:
        if _SAME_SALT_MESSAGE in str(error):
            raise ValueError(_SAME_SALT_MESSAGE) from None
        raise


def _restore_clear_identifiers(jobs: DataFrame, label_maps: DataFrame) -> DataFrame:
    """Return jobs with cleartext identifiers, clustered by month. A label missing from the maps fails the Spark job.

    Salted labels are long and do not compress, so their hashes are shuffled instead.
    """

    def hash_labels(df: DataFrame, *label_cols: str) -> DataFrame:
        return with_columns(
            df,
            **{
                name: f"if({name} IS NULL, NULL, {hash_vector(name)})"
                for name in label_cols
            },
        )

    validation_exprs = {
        feature: f"""if({feature} IS NULL AND {original_column_name(feature)} IS NOT NULL,
                        raise_error('The maps lack a {feature} label of the dataset'), {feature})"""
        for feature in IDENTIFIERS
    }
    hashed_jobs = hash_labels(jobs, *IDENTIFIERS)
    hashed_maps = hash_labels(label_maps, "label")
    restored = translate_in_one_shuffle(
        hashed_jobs, hashed_maps, "label", "clear_value", ["ym"]
    )
    return with_columns(restored, **validation_exprs).select(*jobs.columns)
