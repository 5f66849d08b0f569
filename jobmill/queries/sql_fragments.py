"""DuckDB SQL fragments shared by the queries' SQL statements, written for readability rather than performance."""

from jobmill.functions.workload import POWER_SERIES
from jobmill.queries.tables import EXAMPLE_SALT
from jobmill.schema import (
    IDENTIFIERS,
    JOB_COLUMNS,
    RELEASE_COLUMNS,
    ColumnRole,
    get_columns_by_role,
)

JOB_COLUMNS_SQL = ", ".join(JOB_COLUMNS)
RELEASE_COLUMNS_SQL = ", ".join(RELEASE_COLUMNS)
MONTH = "regexp_replace(adt[3:7], '-', '_')"
HAS_PLAUSIBLE_POWER = " AND ".join(
    f"{power} / nnuma > 10 AND {power} / nnuma < 300" for power in POWER_SERIES
)
WATTS = "try_cast(trunc(avgpcon / nnuma) AS BIGINT)"
MINUTES = "try_cast(trunc(duration / 60) AS BIGINT)"
NODE_BUCKETS = """(VALUES (1, '[1, 10)', 0, 10), (2, '[10, 100)', 10, 100), (3, '[100, 1K)', 100, 1000),
    (4, '[1k, 10K)', 1000, 10000), (5, '[10K, 100K)', 10000, 100000), (6, '[100K, 1M)', 100000, 200000)
) AS buckets(bucket_no, bucket, low, high)"""


def parse_double_sql(expr: str) -> str:
    """Return SQL that parses a string as a double, or NULL if it is invalid."""
    pattern = r"(?i)[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan|inf|infinity)"
    return f"CASE WHEN regexp_full_match({expr}::VARCHAR, '{pattern}') THEN try_cast({expr} AS DOUBLE) END"


def parse_integer_sql(expr: str) -> str:
    return f"try_cast(trunc({parse_double_sql(expr)}) AS BIGINT)"


def timestamp(expr: str) -> str:
    """Return SQL that parses a string as a timestamp, or NULL unless it matches the format exactly."""
    parsed = f"try_strptime({expr}, '%Y-%m-%d %H:%M:%S')"
    return f"CASE WHEN strftime({parsed}, '%Y-%m-%d %H:%M:%S') = {expr} AND {expr} >= '0001' THEN {parsed} END"


def kept(jobs: str) -> str:
    """Return a subquery that casts the numeric job columns and keeps the rows that pass the cleaning rules."""
    casts = [
        f"{parse_integer_sql(name)} AS {name}"
        for name in get_columns_by_role(ColumnRole.INTEGER)
    ]
    casts += [
        f"{parse_double_sql(name)} AS {name}"
        for name in get_columns_by_role(ColumnRole.FLOAT, ColumnRole.OPTIONAL_FLOAT)
    ]
    conditions = [
        f"{name} <> '' AND {name} NOT LIKE '1970%'"
        for name in get_columns_by_role(ColumnRole.TIME)
    ]
    conditions += [
        f"{name} IS NOT NULL"
        for name in get_columns_by_role(ColumnRole.INTEGER, ColumnRole.FLOAT)
    ]
    return f"(FROM (SELECT * REPLACE ({', '.join(casts)}) FROM {jobs}) WHERE {' AND '.join(conditions)})"


def derive_features_sql(jobs: str) -> str:
    return f"""(
        SELECT *,
            (perf2 + perf3 * 4) / (elp - idle_time_ave) AS flops,
            (((perf4 + perf5) / 12) * 256) / (elp - idle_time_ave) AS mbwidth,
            flops / mbwidth AS opint,
            if(isnan(opint) OR opint >= 537 / 163, 'compute-bound', 'memory-bound') AS pclass,
            if(ec = 0, 'completed', 'failed') AS exit_state,
            elp AS duration
        FROM {jobs})"""


def salted_label_sql(feature: str, value: str, salt: str = EXAMPLE_SALT) -> str:
    """Return SQL that computes a salted label with HMAC-SHA256. The salt must be at most 64 bytes."""
    inner_key, outer_key = (
        bytes(byte ^ pad for byte in salt.encode().ljust(64, b"\0")).hex()
        for pad in (0x36, 0x5C)
    )
    message = f"encode({feature} || ':' || {value})"
    return f"{feature} || '_' || sha256(unhex('{outer_key}') || unhex(sha256(unhex('{inner_key}') || {message})))"


def labelled(jobs: str) -> str:
    labels = ", ".join(
        f"{salted_label_sql(repr(feature), f'clear.{feature}')} AS {feature}"
        for feature in IDENTIFIERS
    )
    return f"(SELECT * REPLACE ({labels}) FROM {jobs} AS clear)"


def apply_label_maps_sql(jobs: str, label_maps: str, equality_op: str) -> str:
    """Return a subquery that replaces identifiers with their mapped labels, keeping the originals in `_or` columns."""
    labels = ", ".join(
        f"(SELECT min(label) FROM {label_maps} WHERE feature = '{name}' AND clear_value {equality_op} clear.{name}) AS {name}"
        for name in IDENTIFIERS
    )
    originals = ", ".join(f"clear.{name} AS {name}_or" for name in IDENTIFIERS)
    return f"(SELECT * REPLACE ({labels}), {originals} FROM {jobs} AS clear)"


def unpivot_identifiers_sql(jobs: str) -> str:
    return f"(FROM {jobs} UNPIVOT INCLUDE NULLS (clear_value FOR feature IN (jid, usr, jnam, jobenv_req)))"


def text(suffix: str = "") -> str:
    return f"concat_ws(',', nullif(usr{suffix}, ''), nullif(jnam{suffix}, ''), nullif(jobenv_req{suffix}, ''))"


def stub_embedding_sql(embed_text: str) -> str:
    return f"list_resize([length({embed_text})::FLOAT], 384, 0.5::FLOAT)"


def threshold(jobs: str, train_ratio: float) -> str:
    return f"""(SELECT adt FROM {jobs}
        QUALIFY row_number() OVER (ORDER BY adt) = ceil(count(*) OVER () * {train_ratio}::DOUBLE))"""


def published_dataset_sql(valid_jobs: str, train_ratio: float) -> str:
    return f"""
        WITH jobs AS (SELECT *, {stub_embedding_sql(text())} AS embedding FROM {derive_features_sql(valid_jobs)})
        SELECT {RELEASE_COLUMNS_SQL}, if(adt <= {threshold("jobs", train_ratio)}, 'train', 'test') AS split
        FROM {labelled("jobs")}"""


def workload_counts_sql(jobs: str) -> str:
    return f"""
        WITH every AS MATERIALIZED (SELECT *, {MONTH} AS ym, {MINUTES} AS minutes FROM {jobs}),
            plausible AS MATERIALIZED (FROM every WHERE {HAS_PLAUSIBLE_POWER})
        SELECT *, count(*) AS jobs FROM (
            SELECT 'ec' AS report, ym, ec::VARCHAR AS bucket FROM every
            UNION ALL SELECT 'duration', ym, minutes FROM every
            UNION ALL SELECT 'jobs', ym, 'all' FROM plausible
            UNION ALL SELECT 'exit_state', ym, exit_state FROM plausible
            UNION ALL SELECT 'pclass', ym, pclass FROM plausible
            UNION ALL SELECT 'minpcon', ym, floor(minpcon / nnuma)::BIGINT FROM plausible
            UNION ALL SELECT 'avgpcon', ym, floor(avgpcon / nnuma)::BIGINT FROM plausible
            UNION ALL SELECT 'maxpcon', ym, floor(maxpcon / nnuma)::BIGINT FROM plausible
            UNION ALL SELECT 'duration_overall', 'all', minutes FROM plausible
            UNION ALL SELECT 'nodes', 'all', bucket FROM plausible JOIN {NODE_BUCKETS} ON nnuma >= low AND nnuma < high)
        WHERE bucket IS NOT NULL GROUP BY ALL"""


def examples_sql(release: str) -> str:
    return f"""(
        FROM (
            SELECT *,
                file_name[1:5] AS file_month,
                if(file_month SIMILAR TO '23_0[6-9]|23_1[0-2]|24_0[1-4]', 'test', 'train') AS split,
                {LABEL_NUMBER_COLUMNS_SQL},
                {WATTS} AS watts,
                {MINUTES} AS minutes
            FROM {release})
        WHERE COLUMNS(['jnam_no', 'usr_no', 'env_no', 'watts', 'minutes']) IS NOT NULL)"""


def baseline_scores_sql(examples: str, features_by_encoding: dict[str, str]) -> str:
    """Return SQL for the k-NN baseline's primary metric, per task and per encoding in `features_by_encoding`."""
    scores_sql = " UNION ALL ".join(
        f"SELECT '{encoding}' AS encoding, {VOTE_SCORES} FROM {neighbour_votes_sql(vector_expr, examples=examples)}"
        for encoding, vector_expr in features_by_encoding.items()
    )
    return f"""
        SELECT encoding, task, if(task IN ('ec', 'pclass'), 'accuracy', 'mae') AS metric, score,
            (SELECT count(*) FROM {examples} WHERE split = 'train') AS train_rows, test_rows
        FROM ({scores_sql})
        UNPIVOT (score FOR task IN
            (exit_accuracy AS ec, pclass_accuracy AS pclass, watts_mae AS avgpcon, minutes_mae AS duration))"""


def neighbour_votes_sql(
    vector_expr: str,
    candidate_filter: str = "known.split = 'train'",
    examples: str | None = None,
) -> str:
    """Return a subquery of test examples with brute-force 5-NN predictions from rows matching `candidate_filter`."""
    votes = ", ".join(
        f"list_min([(-e.value::BIGINT, e.key) FOR e IN map_entries(histogram({target}))])[2] AS pred_{target}"
        for target in ("exit_state", "pclass", "watts", "minutes")
    )
    return f"""(
        WITH placed AS MATERIALIZED (
            SELECT row_id, split, file_month, exit_state, pclass, watts, minutes, {vector_expr} AS point,
                dense_rank() OVER (ORDER BY point) AS point_id
            FROM {examples or EXAMPLES}),
        examples AS (SELECT * EXCLUDE (point) FROM placed),
        points AS (SELECT point_id, any_value(point)::DOUBLE[] AS point FROM placed GROUP BY point_id),
        distances AS MATERIALIZED (
            SELECT here.point_id AS asked_id, there.point_id AS known_id,
                list_distance(here.point, there.point) AS distance
            FROM points AS here, points AS there
            WHERE here.point_id IN (SELECT point_id FROM examples WHERE split = 'test')),
        nearest AS (
            SELECT asked.*, distance, known.row_id, known.exit_state, known.pclass, known.watts, known.minutes
            FROM (SELECT DISTINCT point_id, file_month FROM examples WHERE split = 'test') AS asked
            JOIN distances ON asked_id = asked.point_id
            JOIN examples AS known ON known_id = known.point_id AND {candidate_filter}
            QUALIFY row_number() OVER (PARTITION BY asked_id, asked.file_month ORDER BY distance, known.row_id) <= 5)
        FROM examples JOIN (
            SELECT point_id, file_month, first(row_id ORDER BY distance, row_id) AS nearest_id,
                max(distance) AS last_distance, {votes}, avg(watts) AS mean_watts, avg(minutes) AS mean_minutes
            FROM nearest GROUP BY point_id, file_month) USING (point_id, file_month))"""


def classification_report_sql(predictions: str, group_cols: str) -> str:
    """Return SQL for a classification report on the `truth` and `predicted` columns, grouped by `group_cols`."""
    return f"""
        WITH pairs AS MATERIALIZED (FROM {predictions}),
        classes AS (
            SELECT {group_cols}, class_name,
                coalesce(avg((truth = predicted)::INTEGER) FILTER (predicted = class_name), 0) AS p,
                coalesce(avg((truth = predicted)::INTEGER) FILTER (truth = class_name), 0) AS r,
                if(p + r = 0, 0, 2 * p * r / (p + r)) AS f,
                count(*) FILTER (truth = class_name) AS support
            FROM (SELECT *, unnest(list_distinct([truth, predicted])) AS class_name FROM pairs)
            GROUP BY {group_cols}, class_name)
        SELECT {group_cols}, class_name, p AS precision_score, r AS recall_score, f AS f1_score, support FROM classes
        UNION ALL SELECT {group_cols}, 'macro avg', avg(p), avg(r), avg(f), sum(support)::BIGINT
            FROM classes GROUP BY {group_cols}
        UNION ALL SELECT {group_cols}, 'weighted avg', weighted_avg(COLUMNS('^[prf]$'), support), sum(support)::BIGINT
            FROM classes GROUP BY {group_cols}
        UNION ALL SELECT {group_cols}, 'accuracy', avg((truth = predicted)::INTEGER) AS share, share, share, count(*)
            FROM pairs GROUP BY {group_cols}"""


def csv_records_sql(empty_value: str) -> str:
    """Return a subquery of the CSV records' job columns, replacing quoted empty fields with `empty_value`."""
    columns = ", ".join(
        f"if(fields[{position}] = '', {empty_value}, fields[{position}]) AS {name}"
        for position, name in enumerate(JOB_COLUMNS, start=1)
    )
    return f"""(SELECT file_name, line_no, file_name[8:12] AS ym, len(fields) AS width, {columns}
        FROM {CSV_FIELDS} WHERE line_no > 1 AND line_text <> '')"""


DUMP = f"""(SELECT {JOB_COLUMNS_SQL} FROM
    (SELECT * RENAME (cr_jobenv_req AS jobenv_req, cr_freq_req AS freq_req, cr_freq_alloc AS freq_alloc)
     FROM job_dump))"""
DELTA = f"(SELECT rec_no, {JOB_COLUMNS_SQL} FROM (SELECT * RENAME (cr_freq_alloc AS freq_alloc) FROM job_delta))"
VALID_DUMP = kept(DUMP)
VALID_DELTA = kept(DELTA)
LATEST_DELTA_RECORDS = f"(FROM {VALID_DELTA} WHERE jid <> '' QUALIFY row_number() OVER (PARTITION BY jid ORDER BY rec_no DESC) = 1)"
RECOMPUTED_ARCHIVE = derive_features_sql(
    "(SELECT * RENAME (duration AS elp, pclass AS stored_pclass, exit_state AS stored_exit_state) FROM job_archive)"
)

CSV_FIELDS = """(
    SELECT *, [
        if(field LIKE '"%', replace(field[2:-2], '""', '"'), nullif(field, ''))
        FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
    ] AS fields
    FROM csv_lines)"""
DUMP_RECORDS = csv_records_sql("''")
EXPORT_RECORDS = (
    f"(SELECT * EXCLUDE (width) FROM {csv_records_sql('NULL')} WHERE width <= 43)"
)

LABEL_NUMBER_COLUMNS_SQL = """
    try_cast(string_split(jnam, '_')[-1] AS BIGINT) AS jnam_no,
    try_cast(string_split(usr, '_')[-1] AS BIGINT) AS usr_no,
    try_cast(string_split(jobenv_req, '_')[-1] AS BIGINT) AS env_no"""
EXAMPLES = examples_sql("job_archive")
TRAIN = f"(FROM {EXAMPLES} WHERE split = 'train')"
TEST = f"(FROM {EXAMPLES} WHERE split = 'test')"
LABEL_NUMBER_VECTOR = "[jnam_no, usr_no, env_no]"
FEATURES_BY_ENCODING = {
    "int_anon": LABEL_NUMBER_VECTOR,
    "sb": "embedding",
    "sb_anon": "embedding_anon",
}
VOTE_SCORES = """count(*) AS test_rows,
    avg((exit_state = pred_exit_state)::INTEGER) AS exit_accuracy,
    avg((pclass = pred_pclass)::INTEGER) AS pclass_accuracy,
    avg(abs(watts - pred_watts)) AS watts_mae, avg(abs(minutes - pred_minutes)) AS minutes_mae"""
