"""Apply a batch to a stored table through a keyed merge or incremental aggregation."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.operators.merge import WhenMatched, merge_changes
from martwright.operators.quality import DataQualityError, repeated_keys
from martwright.runtime import materialize
from martwright.warehouse.history import Load
from martwright.warehouse.tables import StoredTable, apply_join_hint


class AmbiguousMergeError(DataQualityError):
    """Raised when multiple source rows match one target row, making the result depend on row order."""


def find_ambiguous_keys(table: StoredTable, source_df: DataFrame) -> DataFrame:
    """Return the target keys matched by multiple rows of ``source_df``, with their ``row_count``."""
    target_df = apply_join_hint(table.read_near(source_df), table.stored_rows())
    return repeated_keys(source_df, table.spec.key).join(
        target_df, list(table.spec.key), "semi"
    )


def merge_into(
    table: StoredTable,
    source_df: DataFrame,
    clauses: Sequence[WhenMatched],
    load_id: str,
) -> Load:
    """Update the target rows matched by ``source_df``. An ambiguous batch is rejected before any write."""
    if existing_load := table.find_load(load_id):
        return existing_load
    if example := find_ambiguous_keys(table, source_df).first():
        raise AmbiguousMergeError(
            f"several rows match one row of {table.spec.name}, for example {example.asDict()}"
        )
    batch_df = apply_join_hint(source_df, source_df.count(), table.stored_rows())
    return table.upsert(
        merge_changes(table.read_near(source_df), batch_df, table.spec.key, clauses),
        load_id,
    )


def add_to_totals(
    totals: StoredTable,
    rows: DataFrame,
    load_id: str,
    folds: Mapping[str, Callable[[str], Column]] | None = None,
) -> Load:
    """Incrementally aggregate ``rows`` into ``totals``, upserting only the affected keys.

    Each non-key column is summed unless ``folds`` maps it to another aggregate function.
    """
    spec = totals.spec
    agg_exprs = [
        (folds or {}).get(name, F.sum)(name).alias(name) for name in spec.attributes
    ]
    agg_df = rows.groupBy(*spec.key).agg(*agg_exprs)
    if totals.version() and not totals.find_load(load_id):
        agg_df = materialize(agg_df)
        agg_df = (
            agg_df.unionByName(totals.read_matching(agg_df.select(*spec.key)))
            .groupBy(*spec.key)
            .agg(*agg_exprs)
        )
    return totals.upsert(agg_df, load_id)
