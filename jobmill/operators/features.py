"""Performance features of cleaned jobs, by the roofline model."""

from pyspark.sql import DataFrame

from jobmill.functions.numbers import ieee_divide
from jobmill.operators.relational import with_columns

# The machine: operations per scalable vector count, cores that share a memory counter, bytes per memory transfer,
# and peak speed over peak memory bandwidth, the intensity from which the processor limits a job.
VECTOR_LANES = 4
CORES_PER_COUNTER = 12
BYTES_PER_TRANSFER = 256
RIDGE_POINT = 537 / 163

FEATURES = ("flops", "mbwidth", "opint", "pclass", "exit_state", "duration")


def with_features(
    jobs: DataFrame, elapsed: str = "elp", ridge_point: float = RIDGE_POINT
) -> DataFrame:
    """Add the `FEATURES`: speed, memory bandwidth, their ratio, performance class, exit state and duration.

    Arithmetic is IEEE: a job without active time or memory traffic keeps its row, with infinite or NaN rates. A NaN
    intensity orders above every number and so counts as compute-bound.
    """
    active_seconds = f"{elapsed} - idle_time_ave"
    rates = with_columns(
        jobs,
        flops=ieee_divide(f"perf2 + perf3 * {VECTOR_LANES}", active_seconds),
        mbwidth=ieee_divide(
            f"(perf4 + perf5) / {CORES_PER_COUNTER} * {BYTES_PER_TRANSFER}",
            active_seconds,
        ),
    )
    return with_columns(
        with_columns(rates, opint=ieee_divide("flops", "mbwidth")),
        pclass=f"if(opint >= {ridge_point!r}D, 'compute-bound', 'memory-bound')",
        exit_state="if(ec = 0, 'completed', 'failed')",
        duration=elapsed,
    )
