"""Numbered pseudonyms (`usr_0`, `usr_1`, ...) assigned in order of first appearance. Null also gets a label."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from jobmill.functions.identifiers import label_number
from jobmill.operators.label_maps import MAP_KEY, unpivot_identifiers
from jobmill.operators.ordering import with_ordered_row_number
from jobmill.operators.relational import aggregate, lookup_join
from jobmill.schema import IDENTIFIERS
from jobmill.storage.workspace import Workspace


def assign_numbered_labels(
    jobs: DataFrame,
    order_cols: Sequence[str],
    workspace: Workspace,
    existing_maps: DataFrame | None = None,
    start_numbers: Mapping[str, int] | None = None,
) -> DataFrame:
    """Build map entries (`label`, `feature`, `clear_value`) for the identifiers in `jobs`.

    `order_cols` must uniquely identify and order the records; each entry includes their values at its first occurrence.
    Values already in `existing_maps` are skipped. Each feature is numbered from its entry in `start_numbers`, or 0.
    """
    unpivoted = unpivot_identifiers(jobs, keep=order_cols)
    first_seen = aggregate(
        unpivoted, MAP_KEY, first=f"min(struct({', '.join(order_cols)}))"
    )
    first_seen = first_seen.select(*MAP_KEY, "first.*")
    if existing_maps is not None:
        first_seen = lookup_join(
            first_seen, existing_maps.select(*MAP_KEY), MAP_KEY, "left_anti"
        )
    numbered = with_ordered_row_number(
        first_seen, ["feature"], order_cols, "number", workspace
    )
    offsets = ", ".join(
        f"'{feature}', {(start_numbers or {}).get(feature, 0)}BD"
        for feature in IDENTIFIERS
    )
    return numbered.selectExpr(
        f"concat(feature, '_', number + map({offsets})[feature]) AS label",
        *MAP_KEY,
        *order_cols,
    )


def get_next_label_numbers(maps: DataFrame) -> dict[str, int]:
    """Return the next label number (maximum + 1) for each identifier that has numbered labels."""
    max_expr = f"max({label_number('label', 'decimal(36)')})"
    max_numbers = aggregate(
        maps.filter(f"feature IN {IDENTIFIERS}"), ["feature"], highest=max_expr
    )
    return {
        feature: int(number) + 1 for feature, number in max_numbers.dropna().collect()
    }
