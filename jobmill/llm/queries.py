"""Corpus operators with their production settings, exposed as functions of `(spark, data_dir)`.

The data directory contains these Parquet tables:

- `documents`: `doc_id`, `text`, `lang`, `source`.
- `labels`: `doc_id` and a `quality` of 0 or 1, for a subset of documents.
- `benchmark`: `item_id` and `text` of evaluation items.
- `embeddings`: `vec_id`, `embedding`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmill.llm.decontamination import find_contamination
from jobmill.llm.licences import fit_licence_model, scan_licences
from jobmill.llm.mixing import MixPlan, MixConfig, assign_cyclic_weights, plan_mix
from jobmill.llm.nn_descent import find_near_duplicates
from jobmill.llm.personal_data import KINDS
from jobmill.llm.quality import fit_classifier
from jobmill.llm.sanitisation import sanitise
from jobmill.llm.sharding import assign_shards
from jobmill.llm.simhash import find_simhash_groups
from jobmill.queries.tables import read_table
from jobmill.storage.workspace import Workspace

SHARDS = 16
SOURCE_WEIGHTS = (5, 2, 1)
MIX_CONFIG = MixConfig(budget=1.5, max_repeats=2, shards=SHARDS)
# Hold out one third of the documents from quality classifier training.
IS_HELD_OUT = "crc32(string(doc_id)) % 3 = 1"


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence family, or "unknown"."""
    documents = read_table(spark, data_dir, "documents")
    with Workspace(spark) as workspace:
        model = fit_licence_model(documents, workspace)
    return scan_licences(documents, model)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count at cosine similarity >= 0.9, its connected component and the audited recall."""
    duplicates = find_near_duplicates(
        read_table(spark, data_dir, "embeddings"), Workspace(spark)
    )
    return duplicates.vectors.drop("node", "ball").withColumn(
        "audited_recall", F.lit(duplicates.recall).cast("double")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per contaminated document and matching benchmark item, with the match evidence."""
    documents, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(documents, benchmark, Workspace(spark)).drop("text_key")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality probability, predicted class and whether its label was held out of training."""
    documents = read_table(spark, data_dir, "documents")
    with Workspace(spark) as workspace:
        classifier = fit_classifier(
            documents, read_training_labels(spark, data_dir), workspace
        )
    scored = documents.select(
        "doc_id",
        F.expr(IS_HELD_OUT).alias("held_out"),
        classifier.score().alias("score"),
    )
    return scored.withColumn("predicted", F.expr("int(score >= 0.5)"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and assigned shards in the training mix."""
    usage = plan_production_mix(read_table(spark, data_dir, "documents")).uses()
    return usage.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "shards"
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, with shards balanced by size in bytes."""
    assignments = assign_shards(
        read_table(spark, data_dir, "documents"), SHARDS, Workspace(spark)
    )
    return assignments.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII counts by kind, a SHA-256 digest of the PII locations, and all spans to sanitise."""

    def format_spans(spans: str) -> str:
        return f"array_join(transform({spans}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    return sanitise(
        read_table(spark, data_dir, "documents"), Workspace(spark)
    ).documents.selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(spans, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in KINDS
        ),
        f"sha2({format_spans(f'filter(spans, span -> span.kind IN {KINDS})')}, 256) AS base_sha256",
        f"{format_spans('spans')} AS spans",
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = find_simhash_groups(
        read_table(spark, data_dir, "documents"), Workspace(spark)
    )
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(f"NOT ({IS_HELD_OUT})")


def plan_production_mix(documents: DataFrame) -> MixPlan:
    return plan_mix(
        documents,
        assign_cyclic_weights(documents, SOURCE_WEIGHTS),
        Workspace(documents.sparkSession),
        MIX_CONFIG,
    )
