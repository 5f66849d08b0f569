"""Synthetic text and DataFrames for testing the corpus operators."""

import random
from itertools import accumulate, product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmill.session import create_small_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "text_key size row score fingerprint shard tag term node tokens whole fact document source_key".split()

_SYLLABLES = (
    "ka",
    "lo",
    "mi",
    "nu",
    "pe",
    "ra",
    "si",
    "tö",
    "vu",
    "ze",
    "bré",
    "dan",
    "fel",
    "gor",
    "hin",
    "jus",
)
VOCABULARY = [
    "".join(parts)
    for length in (1, 2, 3)
    for parts in product(_SYLLABLES, repeat=length)
]
_ZIPF_CUM_WEIGHTS = list(
    accumulate(1 / rank**0.8 for rank in range(1, len(VOCABULARY) + 1))
)


def generate_text(seed: int, num_words: int = 80) -> str:
    return " ".join(
        random.Random(seed).choices(
            VOCABULARY, cum_weights=_ZIPF_CUM_WEIGHTS, k=num_words
        )
    )


def table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a DataFrame coalesced to two partitions, with extra columns whose names collide with internal ones."""
    return (
        create_small_df(spark, rows, schema)
        .coalesce(2)
        .withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES})
    )


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a documents DataFrame from `(doc_id, text)` tuples, optionally followed by `lang` and `source`."""
    return table(spark, [(*row, None, None)[:4] for row in rows], DOCUMENT_SCHEMA)


def find_connected_components(nodes: list, edges: list[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, using label propagation."""
    labels = {node: node for node in nodes}
    while active_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in active_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def uses_python_worker(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(keyword in plan for keyword in ("Python", "Arrow", "Pandas"))
