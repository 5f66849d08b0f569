"""Monthly release pipeline: convert CSV exports to documented monthly Parquet partitions with sequential pseudonyms."""

import json
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from jobmill.operators.cleaning import clean, is_usable
from jobmill.operators.encoding import (
    DEFAULT_BATCH_SIZE,
    Encoder,
    VectorTable,
    with_label_vectors,
    with_embed_text,
)
from jobmill.operators.features import with_features
from jobmill.operators.label_maps import ORIGINAL_COLUMNS, original_column_name
from jobmill.operators.relational import aggregate, with_overall_rows, sum_by_month
from jobmill.plans.label_store import FILE_AND_LINE_ORDER, LabelStore
from jobmill.plans.reports import write_data_dictionary
from jobmill.schema import JOB_COLUMNS, RELEASE_COLUMNS, EMBED_TEXT_COLUMNS
from jobmill.session import run_concurrently, create_small_df
from jobmill.sources.csv_files import list_csv_files
from jobmill.sources.exports import (
    IS_RECORD,
    filter_accepted_records,
    read_export_files,
)
from jobmill.storage.files import REPLACED_FOLDER, HadoopFileSystem, get_basename
from jobmill.storage.monthly_table import MonthlyTable, by_month
from jobmill.storage.sinks import write_table
from jobmill.storage.workspace import Workspace

STAGES = ("clean", "derive", "document")

_PROVENANCE_COLUMNS = ("file_name", "line_no", "ym")
_INTAKE_SCHEMA = "file_name string, ym string, records bigint, kept bigint"

log = logging.getLogger(__name__)


class MonthlyRelease:
    """A release folder containing the `months` table, per-export ingestion counts (`intake`) and `dictionary.md`.

    The table records ingested exports in the same commit that appends their rows. Exports are tracked by file name, so
    a file must be complete when it appears. Data with plaintext identifiers is stored separately in `private_folder`:
    the pseudonym `maps` and, under `_replaced`, the partitions written by a run of the clean stage alone.
    """

    def __init__(self, spark: SparkSession, folder: str, private_folder: str):
        self.spark = spark
        self.folder = folder
        self.maps = LabelStore(spark, f"{private_folder}/maps")
        self.months = MonthlyTable(
            spark,
            f"{folder}/months",
            shelf=f"{private_folder}/{REPLACED_FOLDER}/months",
        )
        self._files = HadoopFileSystem(spark)
        self._files.require_apart(folder, private_folder)
        self._files.require_one_file_system(folder, private_folder)

    def run(
        self,
        exports_dir: str,
        encoder: Encoder,
        batch_size: int = DEFAULT_BATCH_SIZE,
        last_stage: str = STAGES[-1],
        label_vectors: bool = False,
    ) -> list[str]:
        """Process the unreleased exports in `exports_dir` and return the stages that had work to do.

        New identifiers continue the sequence in the stored maps, and released files are not modified. Unless the run
        stops after cleaning, the clean and derive stages share one write, so plaintext identifiers are never stored
        with the jobs. Setting `label_vectors` adds the `embedding_anon` column, which later runs then maintain.
        """
        requested_stages = STAGES[: STAGES.index(last_stage) + 1]
        executed_stages = set()
        ingested_files = {name for name, *_ in self._intake()}
        if "derive" in requested_stages and "usr_or" in self._columns():
            self._derive_stored(encoder, batch_size)
            executed_stages.add("derive")
        new_paths = [
            path
            for path in list_csv_files(self.spark, exports_dir)
            if get_basename(path) not in ingested_files
        ]
        if new_paths or not ingested_files:
            self._take_in(
                new_paths, encoder if "derive" in requested_stages else None, batch_size
            )
            executed_stages.update(requested_stages[:2])
        if (
            "derive" in requested_stages
            and label_vectors
            and self.add_label_vectors(encoder, batch_size)
        ):
            executed_stages.add("derive")
        if "document" in requested_stages and self._document():
            executed_stages.add("document")
        return [stage for stage in STAGES if stage in executed_stages]

    def add_label_vectors(
        self, encoder: Encoder, batch_size: int = DEFAULT_BATCH_SIZE
    ) -> bool:
        """Backfill `embedding_anon`, the embedding of each job's labels. Return False if the column already exists."""
        self.months.recover()
        if "embedding_anon" in self._columns():
            return False
        with Workspace(self.spark) as workspace:
            encoded_df = with_label_vectors(
                self.months.read(), encoder, workspace, batch_size, arranged=by_month
            )
            self.months.replace_sections(encoded_df.drop("label_text"))
        return True

    def intake(self) -> DataFrame:
        """Return each ingested export's `file_name`, `ym`, and counts of accepted `records` and `kept` jobs."""
        return create_small_df(self.spark, self._intake(), _INTAKE_SCHEMA).coalesce(1)

    def manifest(self) -> DataFrame:
        """Count ingested files and records, and released jobs, users and outcomes, per month and overall."""
        intake_df = self.intake().selectExpr("ym", "1 AS files", "records")
        user_counts_df = aggregate(
            with_overall_rows(self.months.read()),
            ["ym", "usr"],
            jobs="count(*)",
            users="max(1)",
            failed="count_if(exit_state = 'failed')",
            compute_bound="count_if(pclass = 'compute-bound')",
        )
        return sum_by_month(
            with_overall_rows(intake_df).unionByName(
                user_counts_df.drop("usr"), allowMissingColumns=True
            )
        )

    def _take_in(
        self, paths: Sequence[str], encoder: Encoder | None, batch_size: int
    ) -> None:
        """Assign sequential labels and append the exports' valid jobs. Without an encoder, run only the clean stage."""
        existing_columns = self._columns()
        if encoder is None and "embedding" in existing_columns:
            raise ValueError(
                f"The months of {self.folder} are finished, so new exports cannot stop after cleaning"
            )
        with Workspace(self.spark) as workspace:
            lines_df = read_export_files(paths, workspace, JOB_COLUMNS)
            counts_df = aggregate(
                lines_df,
                ["file_name", "ym"],
                records=f"count_if({IS_RECORD})",
                kept=f"count_if({IS_RECORD} AND {is_usable(lines_df)})",
            )
            map_extension, intake_rows = run_concurrently(
                self.spark,
                lambda: self.maps.extend(
                    filter_accepted_records(lines_df), workspace, FILE_AND_LINE_ORDER
                ),
                counts_df.collect,
            )
            jobs_df = clean(map_extension.labelled).select(
                *_PROVENANCE_COLUMNS, *JOB_COLUMNS, *ORIGINAL_COLUMNS
            )
            if "embedding_anon" in existing_columns:
                jobs_df = with_label_vectors(
                    workspace.stage(jobs_df), encoder, workspace, batch_size
                )
            if encoder:
                texts_df = with_embed_text(clean(filter_accepted_records(lines_df)))
                jobs_df = _to_release_format(
                    jobs_df,
                    VectorTable.for_jobs(texts_df, encoder, workspace, batch_size),
                )
            self.months.append(
                jobs_df,
                gathered=bool(encoder),
                intake=self._intake() + sorted(intake_rows),
            )
        valid_count, record_count = (
            sum(row[name] for row in intake_rows) for name in ("kept", "records")
        )
        log.info(
            "Kept %d of %d records from %d exports",
            valid_count,
            record_count,
            len(intake_rows),
        )

    def _derive_stored(self, encoder: Encoder, batch_size: int) -> None:
        stored_df = self.months.read()
        with Workspace(self.spark) as workspace:
            vectors = VectorTable.for_jobs(
                _with_clear_text(stored_df), encoder, workspace, batch_size
            )
            self.months.replace_sections(_to_release_format(stored_df, vectors))

    def _document(self) -> bool:
        """Write the ingestion counts and data dictionary. Return False if they are already up to date."""
        marker_path = f"{self.folder}/_documented"
        state = json.dumps([len(self._intake()), self._columns()])
        if (
            self._files.exists(marker_path)
            and self._files.read_text(marker_path) == state
        ):
            return False
        run_concurrently(
            self.spark,
            lambda: write_table(self.intake(), f"{self.folder}/intake"),
            lambda: write_data_dictionary(
                self.months.read(), f"{self.folder}/dictionary.md"
            ),
        )
        self._files.write_text(marker_path, state)
        return True

    def _intake(self) -> list[Sequence]:
        return self.months.properties().get("intake", [])

    def _columns(self) -> list[str]:
        return self.months.read().columns if self.months.exists() else []


def _with_clear_text(jobs_df: DataFrame) -> DataFrame:
    return with_embed_text(
        jobs_df, [original_column_name(column) for column in EMBED_TEXT_COLUMNS]
    )


def _to_release_format(jobs_df: DataFrame, vectors: VectorTable) -> DataFrame:
    """Repartition clean-stage jobs by month, add features and embeddings, and drop plaintext identifiers."""
    enriched_df = with_features(
        vectors.attach_to(_with_clear_text(jobs_df), arranged=by_month)
    )
    return enriched_df.select(
        *_PROVENANCE_COLUMNS,
        *RELEASE_COLUMNS,
        *{"embedding_anon"}.intersection(jobs_df.columns),
    )
