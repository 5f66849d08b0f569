"""Streaming file sources and a helper for starting queries on them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from jobmill.storage.files import FILE_LISTING_SCHEMA

FILES_PER_BATCH = 1000

_CSV_GLOB = "*.[cC][sS][vV]"


def arriving_parquet(
    spark: SparkSession,
    inbox: str,
    schema: StructType,
    files_per_batch: int = FILES_PER_BATCH,
    names: str = "*",
) -> DataFrame:
    """Stream rows from the Parquet files that land in `inbox` and match the glob `names`, using a fixed schema."""
    return (
        _create_stream_reader(spark, files_per_batch, names)
        .schema(schema)
        .parquet(inbox)
    )


def arriving_csv_paths(
    spark: SparkSession,
    inbox: str,
    files_per_batch: int = FILES_PER_BATCH,
    names: str = _CSV_GLOB,
) -> DataFrame:
    """Stream the `path` of each .csv file that lands in `inbox`, without opening the files."""
    return (
        _create_stream_reader(spark, files_per_batch, names)
        .load(inbox, "binaryFile", FILE_LISTING_SCHEMA)
        .select("path")
    )


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int, names: str
) -> DataStreamReader:
    # With the default maxFileAge, Spark silently ignores files more than a week older than the newest one it has seen.
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, pathGlobFilter=names, maxFileAge="36500d"
    )


def start(
    writer: DataStreamWriter, folder: str, every: str | None = None
) -> StreamingQuery:
    """Start a query with its checkpoint in `folder`, using the trigger interval `every` or else `availableNow`."""
    configured_writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return configured_writer.option(
        "checkpointLocation", f"{folder}/_checkpoint"
    ).start()
