"""A store of numbered pseudonym maps, updated incrementally with each batch. Existing labels never change."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from jobmill.operators.label_maps import MAP_KEY, unpivot_identifiers, translate
from jobmill.operators.numbered_labels import (
    get_next_label_numbers,
    assign_numbered_labels,
)
from jobmill.operators.relational import aggregate, semi_join_stored
from jobmill.storage.journalled_table import JournalledTable
from jobmill.storage.workspace import Workspace

# Each record ordering column, mapped to the label map column that records where a value first appeared.
RECORD_NUMBER_ORDER = {"rec_no": "first_rec_no"}
FILE_AND_LINE_ORDER = {"file_name": "first_file", "line_no": "first_line"}


@dataclass(frozen=True)
class LabelStoreUpdate:
    """The map entries `added` by a batch, and its `labelled` records, which retain their cleartext values."""

    added: DataFrame
    labelled: DataFrame


class LabelStore:
    """A `table` of (`label`, `feature`, `clear_value`). It contains cleartext identifiers, so keep it private.

    Each feature's next label number is a table property, committed atomically with the rows. An interrupted run
    therefore leaves no gap in the sequence, and the number of a deleted entry is never reused.
    """

    def __init__(self, spark: SparkSession, path: str, shelf: str | None = None):
        self.spark = spark
        self.table = JournalledTable(spark, path, "feature", shelf)

    def create(self, label_maps: DataFrame) -> Self:
        """Initialize the store from existing label maps, replacing any current contents."""
        entries = label_maps.selectExpr(
            "label", "feature", "clear_value", "bigint(NULL) AS first_rec_no"
        )
        self.table.create(entries, next_numbers=get_next_label_numbers(label_maps))
        return self

    def read(self) -> DataFrame:
        return self.table.read()

    def extend(
        self,
        records: DataFrame,
        workspace: Workspace,
        order: Mapping[str, str] = RECORD_NUMBER_ORDER,
    ) -> LabelStoreUpdate:
        """Assign the next label numbers to new identifiers, including null, in order of first appearance.

        The store is scanned once for the entries that match the records. Older maps may have several labels for null,
        in which case the first in byte order is used.
        """
        next_numbers = self.table.properties().get("next_numbers", {})
        existing = None
        if self.table.exists():
            matched = semi_join_stored(
                unpivot_identifiers(records), self.read(), MAP_KEY
            )
            existing = workspace.stage(aggregate(matched, MAP_KEY, label="min(label)"))
        added = workspace.stage(
            assign_numbered_labels(
                records, list(order), workspace, existing, next_numbers
            ).withColumnsRenamed(order)
        )
        self.table.append(
            added, next_numbers=next_numbers | get_next_label_numbers(added)
        )
        entries = (
            added
            if existing is None
            else existing.unionByName(added.select(*existing.columns))
        )
        return LabelStoreUpdate(
            added, translate(records, entries, "clear_value", "label")
        )
