"""SQL expressions for job timestamps, which logs and releases store as UTC strings."""

from jobmill.functions.numbers import is_full_match

HOUR = 3600
DAY = 24 * HOUR

_TIMESTAMP_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d"
_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def month_of(time: str) -> str:
    """Extract the month key from a timestamp string without parsing it, e.g. '21_03' from '2021-03-...'."""
    year_month = f"substring({time}, 3, 5)"
    dash_pos = f"instr({year_month}, '-')"
    return f"if({dash_pos} = 0, {year_month}, overlay({year_month} PLACING '_' FROM {dash_pos}))"


def is_placeholder(time: str) -> str:
    """Check whether a timestamp string is the scheduler's 1970 sentinel for an event that never happened."""
    return f"startswith({time}, '1970')"


def epoch_seconds(time: str) -> str:
    """Parse a valid timestamp in exactly 'YYYY-MM-DD hh:mm:ss' format to epoch seconds; null for any other string."""
    return f"if({is_full_match(time, _TIMESTAMP_PATTERN)}, cast(try_cast({time} AS timestamp_ntz) - {_EPOCH} AS bigint), NULL)"


def format_epoch_seconds(seconds: str) -> str:
    """Format epoch seconds as 'YYYY-MM-DD hh:mm:ss'."""
    return f"string({_EPOCH} + ({seconds}) * INTERVAL '1' SECOND)"


def format_timestamp(timestamp: str) -> str:
    """Format a timestamp as a UTC string, including fractional seconds only when they are non-zero."""
    return format_epoch_seconds(f"unix_micros({timestamp}) * 0.000001")


def period_index(epoch_time: str, period_length: int) -> str:
    """Return the index of the fixed-length period containing `epoch_time`; negative before 1970."""
    return (
        f"((({epoch_time}) - pmod({epoch_time}, {period_length})) DIV {period_length})"
    )
