"""Data quality checks to run before and after publishing: keys, timestamp order, derived columns and privacy."""

from pyspark.sql import DataFrame

from jobmill.functions.identifiers import hash_vector
from jobmill.functions.numbers import is_finite
from jobmill.functions.times import epoch_seconds
from jobmill.operators.cleaning import HAS_JOB_ID
from jobmill.operators.features import with_features
from jobmill.operators.relational import aggregate, lookup_join, with_columns
from jobmill.schema import EMBED_TEXT_COLUMNS


def find_duplicate_job_ids(jobs: DataFrame) -> DataFrame:
    """Find job IDs that appear in multiple rows. One attempt indicates duplicate records; several indicate a rerun."""
    attempts = aggregate(
        jobs.filter(HAS_JOB_ID),
        ["jid", "sdt", "edt"],
        copies="count(*)",
        completed="bool_or(ec = 0)",
    )
    return aggregate(
        attempts,
        ["jid"],
        row_count="sum(copies)",
        attempts="count(*)",
        first_sdt="min(sdt)",
        last_edt="max(edt)",
        any_completed="bool_or(completed)",
    ).filter("row_count > 1")


def audit_release(release: DataFrame) -> DataFrame:
    """Return the number of failing rows and the lowest failing `row_id` for each `check_name`."""
    stored = release.withColumnsRenamed(
        {"pclass": "stored_pclass", "exit_state": "stored_exit_state"}
    )
    recomputed = with_columns(
        with_features(stored, elapsed="duration"),
        valid_times=" AND ".join(
            f"{epoch_seconds(column)} IS NOT NULL" for column in ("adt", "sdt", "edt")
        ),
        jobs="1",
    )
    row_violations = _summarize_violations(
        recomputed,
        invalid_time="NOT valid_times",
        time_order="valid_times AND (sdt < adt OR edt < sdt)",
        exit_state="exit_state IS DISTINCT FROM stored_exit_state",
        pclass="pclass IS DISTINCT FROM stored_pclass",
        non_finite_opint=f"NOT {is_finite('opint')}",
    )
    job_id_counts = aggregate(release, ["jid"], jobs="count(*)", row_id="min(row_id)")
    identities = aggregate(
        with_columns(release, digest="xxhash64(embedding)"),
        EMBED_TEXT_COLUMNS,
        jobs="count(*)",
        row_id="min(row_id)",
        varies="min(digest) <> max(digest)",
    )
    job_id_violations = _summarize_violations(job_id_counts, repeated_jid="jobs > 1")
    return row_violations.union(job_id_violations).union(
        _summarize_violations(identities, vector_varies="varies")
    )


def _summarize_violations(groups: DataFrame, **checks: str) -> DataFrame:
    """Return one summary row per check. Each row of `groups` must have a `jobs` count and its minimum `row_id`."""
    result_structs = ", ".join(
        f"""struct('{name}' AS check_name,
                   coalesce(sum(jobs) FILTER (WHERE {violation_predicate}), 0) AS violations,
                   min(row_id) FILTER (WHERE {violation_predicate}) AS first_row_id)"""
        for name, violation_predicate in checks.items()
    )
    return aggregate(groups, [], results=f"array({result_structs})").selectExpr(
        "inline(results)"
    )


def audit_embedding_leaks(release: DataFrame, known_vectors: DataFrame) -> DataFrame:
    """Count the jobs per `file_name` that an attacker with embeddings of known plaintexts could re-identify.

    A job is exposed if its embedding matches a known vector. This reveals its user and links all of that user's jobs.
    """
    hash_expr = f"{hash_vector('embedding')} AS vector"
    known_hashes = known_vectors.selectExpr(hash_expr, "true AS known").distinct()
    release_hashes = release.selectExpr("file_name", "usr", hash_expr)
    hash_counts = aggregate(release_hashes, release_hashes.columns, jobs="count(*)")
    user_exposure = aggregate(
        lookup_join(hash_counts, known_hashes, ["vector"]),
        ["file_name", "usr"],
        jobs="sum(jobs)",
        exposed="sum(if(known, jobs, 0))",
    )
    return aggregate(
        with_columns(user_exposure, linked="max(exposed) OVER (PARTITION BY usr) > 0"),
        ["file_name"],
        jobs="sum(jobs)",
        exposed_jobs="sum(exposed)",
        exposed_users="count_if(linked)",
        linked_jobs="sum(if(linked, jobs, 0))",
    )
