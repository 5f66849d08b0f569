"""Per-job metrics shared by reports and predictors."""

from jobmill.functions.numbers import truncate

POWER_SERIES = ("minpcon", "avgpcon", "maxpcon")

# Exclusive bounds on a node's power draw; readings outside this range are sensor faults.
LOWEST_WATTS, HIGHEST_WATTS = 10, 300

# Job size buckets by allocated node count: the bucket edges and the labels used in published reports.
NODE_EDGES = (0, 10, 100, 1_000, 10_000, 100_000, 200_000)
NODE_BUCKETS = (
    "[1, 10)",
    "[10, 100)",
    "[100, 1K)",
    "[1k, 10K)",
    "[10K, 100K)",
    "[100K, 1M)",
)


def per_node(power: str) -> str:
    """Divide a job's power reading by its node count; null if the count is zero or null."""
    return f"try_divide({power}, nnuma)"


def has_plausible_power() -> str:
    """Check whether all three per-node power readings are within the valid sensor range. Never null."""
    readings = ", ".join(per_node(column) for column in POWER_SERIES)
    all_non_null = " AND ".join(f"{column} IS NOT NULL" for column in POWER_SERIES)
    in_range = (
        f"least({readings}) > {LOWEST_WATTS} AND greatest({readings}) < {HIGHEST_WATTS}"
    )
    return f"coalesce({all_non_null} AND {in_range}, false)"


def duration_minutes() -> str:
    """Return the job's duration in minutes, truncated toward zero; null if it does not fit in a bigint."""
    return truncate("duration / 60")


def node_hours() -> str:
    """Return the node-hours consumed by the job."""
    return "(nnuma * duration / 3600)"


def node_bucket() -> str:
    """Return the label of the job's size bucket; null if the node count is outside all buckets."""
    when_clauses = " ".join(
        f"WHEN nnuma < {edge} THEN '{label}'"
        for edge, label in zip(NODE_EDGES[1:], NODE_BUCKETS)
    )
    return f"CASE WHEN nnuma < {NODE_EDGES[0]} THEN NULL {when_clauses} END"
