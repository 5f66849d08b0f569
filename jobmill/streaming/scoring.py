"""Streaming inference of outcomes for released jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from jobmill.models.examples import TARGETS
from jobmill.models.metrics import monthly_scores
from jobmill.models.neighbours import PREDICTIONS, NeighbourIndex
from jobmill.storage.batch_table import BatchTable
from jobmill.streaming.feeds import start

_SCHEMA = """row_id bigint, file_month string, exit_state string, pclass string, watts bigint, minutes bigint,
             pred_exit_state string, pred_pclass string, pred_watts bigint, pred_minutes bigint"""


class StreamingScorer:
    """Scores examples with a pre-fitted nearest-neighbour index and stores the `predictions` with the true outcomes."""

    def __init__(self, spark: SparkSession, index: NeighbourIndex, folder: str):
        self.folder = folder
        self.index = index
        self.predictions = BatchTable(spark, f"{folder}/predictions", _SCHEMA)

    def start(self, examples: DataFrame, every: str | None = None) -> StreamingQuery:
        """Score a stream of examples. Micro-batches are read without column pruning, so select only required columns."""
        return start(examples.writeStream.foreachBatch(self.take), self.folder, every)

    def take(self, examples: DataFrame, batch_id: int) -> None:
        predictions = self.index.predict(examples)
        self.predictions.write(
            batch_id, predictions.select("row_id", "file_month", *TARGETS, *PREDICTIONS)
        )

    def read(self) -> DataFrame:
        """Return accuracy and error metrics per `file_month` for all predictions so far."""
        return monthly_scores(self.predictions.read())
