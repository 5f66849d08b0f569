"""Queries that encode job texts and store, audit and cluster their embeddings."""

from pyspark.sql import DataFrame, SparkSession

from jobmill.models.encoders import stand_in_encoder
from jobmill.models.families import with_clusters
from jobmill.operators.audits import audit_embedding_leaks
from jobmill.operators.encoding import (
    Encoder,
    VectorTable,
    encode,
    with_label_vectors,
    with_embed_text,
)
from jobmill.operators.label_maps import apply_maps
from jobmill.operators.relational import aggregate
from jobmill.plans.vector_store import VectorStore
from jobmill.queries import sql_fragments as sql
from jobmill.queries.tables import read_archive, read_cleaned_jobs, read_table
from jobmill.schema import EMBED_TEXT_COLUMNS
from jobmill.storage.workspace import Workspace


def encode_distinct_texts(
    spark: SparkSession, data_dir: str, encoder: Encoder = stand_in_encoder
) -> DataFrame:
    """Return each distinct text among the valid jobs with its job count and embedding."""
    texts_df = aggregate(
        with_embed_text(read_cleaned_jobs(spark, data_dir)),
        ["embed_text"],
        jobs="count(*)",
    )
    return encode(texts_df, encoder, Workspace(spark))


ENCODE_DISTINCT_TEXTS_SQL = f"""
    SELECT *, {sql.stub_embedding_sql("embed_text")} AS embedding
    FROM (SELECT {sql.text()} AS embed_text, count(*) AS jobs FROM {sql.VALID_DUMP} GROUP BY ALL)"""


def encode_label_texts(
    spark: SparkSession, data_dir: str, encoder: Encoder = stand_in_encoder
) -> DataFrame:
    """Encode each valid job's stored labels, so the embedding reveals nothing beyond the labels themselves."""
    workspace = Workspace(spark)
    labelled_df = apply_maps(
        read_cleaned_jobs(spark, data_dir),
        read_table(spark, data_dir, "label_map"),
        EMBED_TEXT_COLUMNS,
    )
    staged_df = workspace.stage(labelled_df.select("adt", *EMBED_TEXT_COLUMNS))
    return with_label_vectors(staged_df, encoder, workspace).drop(*EMBED_TEXT_COLUMNS)


ENCODE_LABEL_TEXTS_SQL = f"""
    SELECT adt, {sql.text()} AS label_text, {sql.stub_embedding_sql("label_text")} AS embedding_anon
    FROM {sql.apply_label_maps_sql(sql.VALID_DUMP, "label_map", "=")}"""


def attach_stored_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join valid jobs to the stored embeddings of their texts, without running the encoder."""
    jobs_df = with_embed_text(read_cleaned_jobs(spark, data_dir)).select(
        "jid", "adt", "embed_text"
    )
    return VectorTable(read_table(spark, data_dir, "text_vectors")).attach_to(jobs_df)


ATTACH_STORED_VECTORS_SQL = f"""
    SELECT * FROM (SELECT jid, adt, {sql.text()} AS embed_text FROM {sql.VALID_DUMP})
    LEFT JOIN text_vectors USING (embed_text)"""


def refresh_vector_store(
    spark: SparkSession, data_dir: str, encoder: Encoder = stand_in_encoder
) -> DataFrame:
    """Encode the export's new texts into the vector store and return its rows, flagging additions with `is_new`."""
    existing_df = read_table(spark, data_dir, "text_vectors")
    store = VectorStore(spark, Workspace(spark) / "vectors").create(existing_df)
    store.add_missing(read_cleaned_jobs(spark, data_dir, "job_delta"), encoder)
    flagged_df = store.read().join(
        existing_df.selectExpr("embed_text", "true AS was_stored"), "embed_text", "left"
    )
    return flagged_df.selectExpr(
        "embed_text", "embedding", "was_stored IS NULL AS is_new"
    )


REFRESH_VECTOR_STORE_SQL = f"""
    SELECT *, false AS is_new FROM text_vectors
    UNION ALL
    SELECT embed_text, {sql.stub_embedding_sql("embed_text")}, true
    FROM (SELECT {sql.text()} AS embed_text FROM {sql.VALID_DELTA} EXCEPT SELECT embed_text FROM text_vectors)"""


def vector_leak_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the jobs and users in each archive file that the stored cleartext embeddings could re-identify."""
    return audit_embedding_leaks(
        read_archive(spark, data_dir), read_table(spark, data_dir, "text_vectors")
    )


VECTOR_LEAK_AUDIT_SQL = """
    SELECT file_name, count(*) AS jobs, count(*) FILTER (exposed) AS exposed_jobs,
        count(DISTINCT usr) FILTER (linked) AS exposed_users, count(*) FILTER (linked) AS linked_jobs
    FROM (
        SELECT *, bool_or(exposed) OVER (PARTITION BY usr) AS linked
        FROM (SELECT file_name, usr, embedding IN (SELECT embedding FROM text_vectors) AS exposed FROM job_archive))
    GROUP BY file_name"""


def cluster_job_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each archived job to one of at most 16 clusters, with its squared distance to the centroid."""
    return with_clusters(read_archive(spark, data_dir)).select(
        "row_id", "cluster_no", "sq_distance"
    )
