"""Key-based change operators: deduplication, merging a batch into a target, and snapshot diffs."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    concat,
    count,
    expr,
    first,
    isnull,
    lit,
    max_by,
    raise_error,
    struct,
    to_json,
    when,
    xxhash64,
)

from martwright.functions.columns import any_of


def latest_per_key(df: DataFrame, key: Sequence[str], sequence_col: str) -> DataFrame:
    """Return the row with the highest ``sequence_col`` for each key.

    Uses an aggregate instead of a window so that hot keys are reduced on the map side.
    """
    value_cols_sql = ", ".join(f"`{name}`" for name in df.columns if name not in key)
    latest_df = df.groupBy(*key).agg(
        expr(f"max_by(struct({value_cols_sql}), `{sequence_col}`) AS _latest")
    )
    return latest_df.selectExpr(
        *[f"`{name}`" if name in key else f"_latest.`{name}`" for name in df.columns]
    )


def target(name: str) -> Column:
    """Reference a column of the target row in a :class:`WhenMatched` clause."""
    return col("_target")[name]


def source(name: str) -> Column:
    """Reference a column of the source row in a :class:`WhenMatched` clause."""
    return col("_source")[name]


@dataclass(frozen=True, eq=False)
class WhenMatched:
    """A MERGE clause that updates columns of a matched row, subject to an optional ``condition``."""

    assignments: Mapping[str, Column]
    condition: Column | None = None


def overwrite_clause(
    columns: Sequence[str], condition: Column | None = None
) -> WhenMatched:
    """Build a clause that copies ``columns`` from the source row, including nulls."""
    return WhenMatched({name: source(name) for name in columns}, condition)


def merge_changes(
    target_df: DataFrame,
    source_df: DataFrame,
    key: Sequence[str],
    clauses: Sequence[WhenMatched],
    insert: bool = False,
) -> DataFrame:
    """Return the post-image of each row that a MERGE of ``source_df`` into ``target_df`` inserts or changes.

    A matched row is updated by the first clause whose condition is true. Unmatched source rows are
    dropped or, with ``insert``, inserted with nulls for missing columns. The job fails if multiple source
    rows map to one result row; deduplicate such a batch with :func:`latest_per_key`. Unchanged rows are
    omitted, so the result scales with the batch rather than the target, and a replay returns no rows.
    """
    post_image = when(
        col("_sources") > 1, _raise_merge_error("several source rows for", key)
    )
    post_image = post_image.when(
        col("_target").isNull(),
        _build_row_struct(target_df, _get_insert_values(target_df, source_df)),
    )
    for clause in clauses:
        values = {
            name: clause.assignments.get(name, target(name))
            for name in target_df.columns
        }
        post_image = post_image.when(
            lit(True) if clause.condition is None else clause.condition,
            _build_row_struct(target_df, values),
        )
    grouped_source_df = source_df.groupBy(*key).agg(
        first(struct(*source_df.columns)).alias("_source"), count("*").alias("_sources")
    )
    joined_df = grouped_source_df.join(
        _pack_rows(target_df, key, "_target"), list(key), "left" if insert else "inner"
    )
    merged_df = joined_df.withColumn("_after", post_image.otherwise(col("_target")))
    return merged_df.filter(~col("_after").eqNullSafe(col("_target"))).select(
        "_after.*"
    )


def get_superseding_changes(
    target_df: DataFrame, changes_df: DataFrame, key: Sequence[str], sequence_col: str
) -> DataFrame:
    """Return the latest CDC record for each key, if the key is new or the record is newer than the target row.

    Store deletes as tombstones and filter them on read. Their sequence number prevents an older,
    late-arriving update from restoring the row. The job fails if two different changes share
    a key's latest sequence number.
    """
    row_hash = xxhash64(*target_df.columns, *map(isnull, target_df.columns))
    # Among changes with the highest sequence number, the max and min hashes match only if all hashes do.
    max_hash, min_hash = (
        max_by(row_hash, struct(sequence_col, tiebreaker))
        for tiebreaker in (row_hash, bitwise_not(row_hash))
    )
    conflict_error = _raise_merge_error(
        f"different changes with the same {sequence_col} for", key
    )
    latest_values = max_by(
        struct(*[name for name in target_df.columns if name not in key]), sequence_col
    )
    deduped_df = changes_df.groupBy(*key).agg(
        when(max_hash != min_hash, conflict_error)
        .otherwise(latest_values)
        .alias("_latest")
    )
    latest_df = deduped_df.select(*key, "_latest.*")

    is_changed = any_of(
        ~source(name).eqNullSafe(target(name)) for name in target_df.columns
    )
    is_newer = when(
        (source(sequence_col) == target(sequence_col)) & is_changed, conflict_error
    )
    is_newer = is_newer.otherwise(source(sequence_col) > target(sequence_col))
    return merge_changes(
        target_df,
        latest_df,
        key,
        [overwrite_clause(target_df.columns, is_newer)],
        insert=True,
    )


def snapshot_diff(
    old: DataFrame,
    new: DataFrame,
    key: Sequence[str],
    compared: Sequence[str],
    null_safe: bool = False,
) -> DataFrame:
    """Compute the change feed between two snapshots that each have one row per key.

    Returns the key, ``change_type`` (I, U or D), and ``old_<name>`` and ``new_<name>`` for each compared
    column. Unchanged rows are omitted. Value comparison is always null-safe; set ``null_safe`` for keys too.
    """
    old_row, new_row = col("_old"), col("_new")
    change_type = (
        when(old_row.isNull(), "I")
        .when(new_row.isNull(), "D")
        .when(
            any_of(~old_row[name].eqNullSafe(new_row[name]) for name in compared), "U"
        )
    )
    value_cols = [
        row[name].alias(f"{side}_{name}")
        for name in compared
        for side, row in (("old", old_row), ("new", new_row))
    ]
    join_conditions = [
        (
            old_row[name].eqNullSafe(new_row[name])
            if null_safe
            else old_row[name] == new_row[name]
        )
        for name in key
    ]
    row = struct(*key, *compared)
    joined_df = old.select(row.alias("_old")).join(
        new.select(row.alias("_new")), join_conditions, "full"
    )
    key_cols = [coalesce(new_row[name], old_row[name]).alias(name) for name in key]
    return joined_df.select(
        *key_cols, change_type.alias("change_type"), *value_cols
    ).filter(col("change_type").isNotNull())


def _raise_merge_error(message: str, key: Sequence[str]) -> Column:
    return raise_error(concat(lit(f"{message} "), to_json(struct(*key))))


def _pack_rows(df: DataFrame, key: Sequence[str], struct_col: str) -> DataFrame:
    """Select the key and the full row as a struct, which is null after a join if and only if no row matched."""
    return df.select(*key, struct(*df.columns).alias(struct_col))


def _get_insert_values(target_df: DataFrame, source_df: DataFrame) -> dict[str, Column]:
    return {
        name: source(name) if name in source_df.columns else lit(None)
        for name in target_df.columns
    }


def _build_row_struct(target_df: DataFrame, values: Mapping[str, Column]) -> Column:
    return struct(
        *[
            values[field.name].cast(field.dataType).alias(field.name)
            for field in target_df.schema
        ]
    )
