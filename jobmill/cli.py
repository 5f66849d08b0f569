"""The command line: one subcommand for each whole job."""

import argparse
import logging
import os
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from jobmill.models.encoders import (
    BACKEND_VARIABLE,
    BACKENDS,
    MODEL_DIR_VARIABLE,
    STAND_IN,
    choose_encoder,
)
from jobmill.models.examples import ENCODINGS, TEST_MONTHS
from jobmill.models.learners import ConvergenceError
from jobmill.operators.encoding import DEFAULT_BATCH_SIZE
from jobmill.operators.keyed_labels import (
    LabelCollisionError,
    convert_numbered_labels,
    generate_salt,
)
from jobmill.plans import intake, reports, updates, upkeep
from jobmill.plans.experiments import run_baselines, score_dataset
from jobmill.plans.label_store import LabelStore
from jobmill.plans.model_selection import predict_with_selected, select_models
from jobmill.plans.monthly_release import MonthlyRelease
from jobmill.plans.publish import (
    TRAIN_RATIO_ENV_VAR,
    SALT_ENV_VAR,
    combine_datasets,
    publish_dataset,
)
from jobmill.plans.vector_store import VectorStore
from jobmill.queries.catalogue import get_all_queries
from jobmill.session import get_or_create_session
from jobmill.sources.dumps import read_dump
from jobmill.sources.releases import read_monthly_release, read_release
from jobmill.storage.journalled_table import DEFAULT_FILE_BYTES, JournalledTable
from jobmill.storage.monthly_table import MonthlyTable
from jobmill.storage.sinks import write_table
from jobmill.streaming.feeds import arriving_csv_paths
from jobmill.streaming.intake import CsvIntake

_MAX_DISPLAY_ROWS = 120


def publish(spark: SparkSession, options: argparse.Namespace) -> None:
    """Turn a raw dump into the published dataset."""
    publication = publish_dataset(
        spark,
        options.dump,
        options.output,
        choose_encoder(spark, options.encoder, options.model_dir),
        source_format=options.format,
        multiline=options.multiline,
        train_ratio=options.train_ratio,
        salt=_load_salt(options.salt_file, may_create=True),
        batch_size=options.batch_size,
        staging=options.staging,
    )
    print(publication)


def combine(spark: SparkSession, options: argparse.Namespace) -> None:
    """Append datasets that were published under one salt."""
    runs = {
        f"run_{number}": path for number, path in enumerate(options.datasets, start=1)
    }
    combine_datasets(spark, runs, options.output)


def quarantine(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Store a Parquet dump's usable and rejected rows apart."""
    _, rejected = intake.quarantine_invalid_rows(
        spark.read.parquet(options.dump), options.kept, options.rejected
    )
    return (
        rejected.groupBy("column_name", "reason")
        .count()
        .orderBy("count", ascending=False)
    )


def take_in(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Clean the CSV exports that have landed in a folder since the last run, and keep a ledger of them."""
    job = CsvIntake(spark, options.folder)
    job.start(
        arriving_csv_paths(spark, options.inbox), options.every
    ).awaitTermination()
    return job.ledger().orderBy("file_name", ascending=False)


def store(spark: SparkSession, options: argparse.Namespace) -> None:
    """Start a pseudonymized job table, stored by month, from a raw dump."""
    dump = read_dump(spark, options.dump, options.format, options.multiline)
    updates.initialize_job_table(
        MonthlyTable(spark, options.table),
        dump,
        _load_salt(options.salt_file, may_create=True),
    )


def merge(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge a Parquet export of new and corrected jobs into a job table."""
    table = MonthlyTable(spark, options.table)
    export = spark.read.parquet(options.export)
    updates.merge_export(
        table, export, _load_salt(options.salt_file), options.unmatched
    )


def monthly_release(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Add a folder's new CSV exports to documented Parquet months, resuming after a stop."""
    release = MonthlyRelease(spark, options.folder, options.private_folder)
    encoder = choose_encoder(spark, options.encoder, options.model_dir)
    release.run(
        options.exports,
        encoder,
        options.batch_size,
        label_vectors=options.label_vectors,
    )
    return release.manifest().orderBy("ym")


def compact(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Merge the small files of a job table, label store or vector store."""
    return upkeep.compact_table(
        JournalledTable.at(spark, options.store), options.file_bytes
    ).orderBy("section")


def withdraw(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Take the users that a local file lists out of the stores. Their files move to a folder for you to destroy."""
    stores = (
        JournalledTable.at(spark, options.jobs, f"{options.disposal}/jobs"),
        LabelStore(spark, options.labels, f"{options.disposal}/labels"),
        VectorStore(spark, options.vectors, f"{options.disposal}/vectors"),
    )
    users = Path(options.users_file).read_text(encoding="utf-8").split("\n")
    return upkeep.withdraw_users(*stores, users=list(filter(None, users))).orderBy(
        "store", "section"
    )


def reconcile(spark: SparkSession, options: argparse.Namespace) -> None:
    """List the jobs on which a monthly release and a published dataset of the same exports differ."""
    release = MonthlyRelease(spark, options.release, options.private_folder)
    monthly = convert_numbered_labels(
        release.months.read(), release.maps.read(), _load_salt(options.salt_file)
    )
    print(
        upkeep.reconcile(
            monthly.drop("unresolved"),
            read_release(spark, options.dataset),
            options.folder,
        ).totals
    )


def report(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write the workload report of a published dataset."""
    write = (
        reports.report_on_monthly_files
        if options.monthly_files
        else reports.report_on_dataset
    )
    write(spark, options.dataset, options.folder)


def dictionary(spark: SparkSession, options: argparse.Namespace) -> None:
    """Describe a dataset's columns in a Markdown file."""
    reports.write_data_dictionary(read_release(spark, options.dataset), options.file)


def baselines(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Score the nearest-neighbour baseline on a monthly release."""
    release = read_monthly_release(spark, options.release)
    results = run_baselines(
        release, options.folder, options.test_months, options.encodings
    )
    return results.scores.orderBy("task", "encoding")


def score(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Score the nearest-neighbour baseline on a published dataset's own split."""
    return score_dataset(
        read_release(spark, options.dataset), options.folder
    ).scores.orderBy("task")


def select(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Compare outcome models on a monthly release and keep the best."""
    release = read_monthly_release(spark, options.release)
    leaderboard = select_models(
        release, options.folder, options.test_months, options.encodings
    )
    return leaderboard.filter("is_best").orderBy("target", "encoding")


def predict(spark: SparkSession, options: argparse.Namespace) -> None:
    """Predict the outcomes of labelled jobs with the models that `select` kept."""
    jobs = read_release(spark, options.jobs)
    write_table(
        predict_with_selected(jobs, options.folder, options.encodings), options.output
    )


def query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a ready-made query on a folder with the standard tables."""
    queries = get_all_queries()
    if options.name not in queries:
        raise ValueError(
            f"Unknown query {options.name!r}; choose one of {', '.join(sorted(queries))}"
        )
    result = queries[options.name](spark, options.data_dir)
    return write_table(result, options.output) if options.output else result


def _load_salt(salt_file: str | None, may_create: bool = False) -> str:
    """The salt from a local file or the environment. It is never an argument, since process listings show those."""
    if salt_file is None:
        if not os.environ.get(SALT_ENV_VAR):
            raise ValueError(f"Give --salt-file or set {SALT_ENV_VAR}")
        return os.environ[SALT_ENV_VAR]
    path = Path(salt_file)
    if may_create and not path.exists():
        path.touch(mode=0o600, exist_ok=False)
        path.write_text(generate_salt() + "\n")
    return path.read_text(encoding="utf-8").removesuffix("\n")


def _dump_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--format", choices=["csv", "parquet"], help="default: by the dump's extension"
    )
    parser.add_argument(
        "--multiline",
        action="store_true",
        help="allow line breaks in CSV fields; slower",
    )


def _salt_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--salt-file", help=f"local file with the secret salt; default: ${SALT_ENV_VAR}"
    )


def _encoder_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--encoder",
        choices=[*BACKENDS, STAND_IN],
        help=f"default: ${BACKEND_VARIABLE}, then onnx",
    )
    parser.add_argument(
        "--model-dir",
        help=f"folder with a model per backend; default: ${MODEL_DIR_VARIABLE}",
    )
    parser.add_argument(
        "--batch-size",
        type=int,
        default=DEFAULT_BATCH_SIZE,
        help="texts per call of the encoder",
    )


def _holdout_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--test-months",
        nargs="+",
        metavar="YY_MM",
        default=TEST_MONTHS,
        help="months to hold out",
    )


def _encoding_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--encodings",
        nargs="+",
        choices=list(ENCODINGS),
        help="default: all that are at hand",
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="jobmill", description="Datasets, reports and predictors from job logs."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        run: Callable, positional: Sequence[str], *option_sets: Callable
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        command.set_defaults(run=run)
        for name in positional:
            command.add_argument(name)
        for add_options in option_sets:
            add_options(command)
        return command

    publishing = add(
        publish, ["dump", "output"], _dump_options, _salt_options, _encoder_options
    )
    publishing.add_argument(
        "--train-ratio", type=float, help=f"default: ${TRAIN_RATIO_ENV_VAR}, then 0.8"
    )
    publishing.add_argument(
        "--staging",
        help="shared folder for intermediate rows; default: spark.checkpoint.dir",
    )
    add(combine, ["output"]).add_argument("datasets", nargs="+")
    add(quarantine, ["dump", "kept", "rejected"])
    add(take_in, ["inbox", "folder"]).add_argument(
        "--every", help="keep running at an interval such as '5 minutes'"
    )
    add(store, ["dump", "table"], _dump_options, _salt_options)
    add(merge, ["export", "table", "unmatched"], _salt_options)
    releasing = add(
        monthly_release, ["exports", "folder", "private_folder"], _encoder_options
    )
    releasing.add_argument(
        "--label-vectors", action="store_true", help="also store embedding_anon"
    )
    add(compact, ["store"]).add_argument(
        "--file-bytes", type=int, default=DEFAULT_FILE_BYTES, help="size to aim for"
    )
    add(withdraw, ["users_file", "jobs", "labels", "vectors", "disposal"])
    add(reconcile, ["release", "private_folder", "dataset", "folder"], _salt_options)
    reporting = add(report, ["dataset", "folder"])
    reporting.add_argument(
        "--monthly-files",
        action="store_true",
        help="take months from the names of YY_MM.parquet",
    )
    add(dictionary, ["dataset", "file"])
    add(baselines, ["release", "folder"], _holdout_options, _encoding_options)
    add(score, ["dataset", "folder"])
    add(select, ["release", "folder"], _holdout_options, _encoding_options)
    add(predict, ["jobs", "folder", "output"], _encoding_options)
    querying = add(query, ["name", "data_dir"])
    querying.add_argument("--output", help="store the whole result as Parquet")
    querying.formatter_class = argparse.RawDescriptionHelpFormatter
    querying.epilog = "\n".join(
        f"{name}\n    {run.__doc__.splitlines()[0]}"
        for name, run in get_all_queries().items()
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command, and show the summary that it returns."""
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("jobmill").setLevel(logging.INFO)
    try:
        summary = options.run(get_or_create_session(), options)
    except (ValueError, OSError, LabelCollisionError, ConvergenceError) as error:
        raise SystemExit(f"jobmill: {error}") from error
    if summary is not None:
        summary.show(_MAX_DISPLAY_ROWS, truncate=40)
