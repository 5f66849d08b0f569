"""Job tables partitioned by month."""

from pyspark.sql import DataFrame, SparkSession

from jobmill.storage.journalled_table import JournalledTable
from jobmill.storage.sinks import repartition_for_write


def by_month(rows: DataFrame) -> DataFrame:
    """Repartition rows by `ym` before a write."""
    return repartition_for_write(rows, "ym")


class MonthlyTable(JournalledTable):
    """A journalled table partitioned as `<path>/ym=<month>`."""

    def __init__(self, spark: SparkSession, path: str, shelf: str | None = None):
        super().__init__(spark, path, "ym", shelf)
