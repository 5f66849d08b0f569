"""Build training shards from raw documents: filter by quality, drop near duplicates, decontaminate, mix and shard.

Each stage is a function of `(spark, docs, sf_dir)`, where `sf_dir` is the data directory containing the auxiliary
tables `labels` and `benchmark`. Each stage consumes the previous stage's output, and all but the last preserve the
columns of `docs`. See each operator's docstring for how it handles nulls, duplicates, extra columns and empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from jobmill.llm.decontamination import drop_contaminated, find_contamination
from jobmill.llm.quality import fit_classifier
from jobmill.llm.queries import SHARDS, plan_production_mix, read_training_labels
from jobmill.llm.sharding import with_shards
from jobmill.llm.simhash import drop_near_duplicates
from jobmill.queries.tables import read_table
from jobmill.storage.workspace import Workspace


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the compression classifier labels as good. Null and empty texts are dropped."""
    with Workspace(spark) as workspace:
        return fit_classifier(
            docs, read_training_labels(spark, sf_dir), workspace
        ).keep_good(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates, keeping the row with the smallest id in each SimHash group."""
    return drop_near_duplicates(docs, Workspace(spark))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that copy or paraphrase a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(
        docs,
        find_contamination(
            docs, read_table(spark, sf_dir, "benchmark"), Workspace(spark)
        ),
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to the production mix. Each document appears zero, one or two times."""
    return plan_production_mix(docs).apply(docs).select("document.*")


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a `shard` and `slot` to every row. Copies of a document go to the same shard."""
    return with_shards(docs, SHARDS, Workspace(spark))


STAGES = [
    ("quality", filter_by_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result as Parquet in the shared directory."""
    workspace = Workspace(spark)
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = workspace.stage(stage(spark, docs, sf_dir))
    return docs
