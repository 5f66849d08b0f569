"""SQL expressions for identifiers, their labels and their embedding vectors."""

from collections.abc import Sequence

from jobmill.schema import EMBED_TEXT_COLUMNS


def quoted(column: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return f"`{column.replace('`', '``')}`"


def text_literal(text: str) -> str:
    """Escape and quote a string as a SQL literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def job_text(columns: Sequence[str] = EMBED_TEXT_COLUMNS) -> str:
    """Build a job's encoder input by joining the columns with commas, skipping null and empty values. Never null."""
    column_exprs = ", ".join(f"nullif({column}, '')" for column in columns)
    return f"concat_ws(',', {column_exprs})"


def label_number(label: str, data_type: str = "bigint") -> str:
    """Extract a label's numeric suffix, e.g. 17 from 'usr_17'; null if it is missing or does not fit `data_type`."""
    return f"try_cast(substring_index({label}, '_', -1) AS {data_type})"


def hash_vector(vector: str) -> str:
    """Hash a vector to a 128-bit key, so that aggregations and joins shuffle 16 bytes instead of 1.5 KB."""
    return f"named_struct('high', xxhash64({vector}), 'low', xxhash64(1, {vector}))"
