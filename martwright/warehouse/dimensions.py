"""Dimension table loaders. A table's ``key`` is its natural key; surrogate keys are stable across loads."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnotnull, isnull, lit
from pyspark.sql.types import StringType

from martwright.functions.columns import any_of
from martwright.functions.text import UNKNOWN_LABEL
from martwright.operators.joins import join_on
from martwright.operators.keys import UNKNOWN_KEY, assign_surrogate_keys
from martwright.operators.merge import merge_changes, overwrite_clause
from martwright.operators.quality import require_none
from martwright.operators.star import union_all
from martwright.runtime import materialize
from martwright.sources.literals import create_literal_df
from martwright.warehouse.history import Load
from martwright.warehouse.tables import DELETED, StoredTable


def upsert_dimension(
    table: StoredTable,
    source_df: DataFrame,
    load_id: str | None = None,
    dense: bool = False,
) -> DataFrame:
    """Upsert source rows into a dimension (SCD Type 1) and return the dimension.

    New members get surrogate keys and changed members are overwritten. Members missing from the source
    are retained for the facts that reference them. The initial load adds the unknown member. A null or
    duplicate natural key fails the entire load.
    """
    spec = table.spec
    latest_load = table.latest_load()
    if latest_load and latest_load.load_id == load_id:
        return table.read()
    source_df = _validate_members(table, source_df)
    if latest_load:
        changes_df = merge_changes(
            table.read(),
            source_df,
            spec.key,
            [overwrite_clause(spec.attributes)],
            insert=True,
        )
        table.upsert(_assign_missing_keys(table, changes_df, dense), load_id)
    else:
        keyed_df = assign_surrogate_keys(
            source_df, spec.key, spec.surrogate_key, dense=dense
        )
        table.append(keyed_df.unionByName(_build_unknown_member(table)), load_id)
    return table.read()


def rebuild_dimension(
    table: StoredTable, source_df: DataFrame, load_id: str | None = None
) -> DataFrame:
    """Fully rebuild and return a dimension, assigning surrogate keys 1 to n in natural key order.

    This is the only loader that reassigns keys, so use it only for dimensions that no stored fact references.
    """
    spec = table.spec
    if not table.find_load(load_id):
        keyed_df = assign_surrogate_keys(
            _validate_members(table, source_df),
            spec.key,
            spec.surrogate_key,
            dense=True,
        )
        table.replace(keyed_df.unionByName(_build_unknown_member(table)), load_id)
    return table.read()


def overwrite_preserving_keys(
    table: StoredTable, df: DataFrame, load_id: str | None = None
) -> Load:
    """Overwrite the dimension with ``df``, preserving the surrogate keys of existing members."""
    return table.find_load(load_id) or table.replace(
        _assign_stable_keys(table, df), load_id
    )


def insert_new_combinations(table: StoredTable, df: DataFrame) -> DataFrame:
    """Insert each new combination of key column values in ``df`` with a new surrogate key.

    Used for junk, audit, profile and group dimensions. Key comparison is null-safe.
    Returns the full dimension.
    """
    spec = table.spec
    combinations_df = df.select(*spec.key).distinct()
    new_df = join_on(
        combinations_df,
        table.read().select(*spec.key),
        spec.key,
        "anti",
        null_safe=True,
    )
    table.append(
        assign_surrogate_keys(
            new_df, spec.key, spec.surrogate_key, after=table.highest_key()
        )
    )
    return table.read()


def upsert_changed_rows(
    table: StoredTable, df: DataFrame, load_id: str | None = None
) -> Load:
    """Upsert only new and changed rows. Replaying the same input writes no rows."""
    spec = table.spec
    if table.version():
        df = merge_changes(
            table.read(), df, spec.key, [overwrite_clause(spec.attributes)], insert=True
        )
    return table.upsert(df, load_id)


def merge_scd2(
    dimension: StoredTable,
    change_log: StoredTable,
    changes_df: DataFrame,
    derive_versions: Callable[[DataFrame], DataFrame],
    load_id: str,
) -> Load:
    """Merge a batch of changes into an SCD Type 2 dimension keyed by a durable key and ``valid_from``.

    The stored versions are not enough to apply a backdated change: a change that was a no-op on
    arrival can start a new version once an earlier change arrives. All changes are therefore stored in
    ``change_log``, and the history of each affected key is rebuilt from it. Retained versions keep
    their surrogate keys, obsolete versions are deleted, and unaffected keys are not rewritten.
    """
    if existing_load := dimension.find_load(load_id):
        return existing_load
    spec = dimension.spec
    logged_df = change_log.read_load(change_log.append(changes_df, load_id))
    if change_log.version() == 1:
        versions_df = derive_versions(logged_df)
        return dimension.upsert(
            assign_surrogate_keys(
                versions_df, spec.key, spec.surrogate_key, dimension.highest_key()
            ),
            load_id,
        )
    affected_keys_df = logged_df.select(spec.key[0])
    versions_df = derive_versions(
        change_log.read_matching(affected_keys_df)
    ).withColumn(DELETED, lit(False))
    stored_keys_df = dimension.read_matching(affected_keys_df).select(
        *spec.key, spec.surrogate_key
    )
    merged_df = versions_df.join(stored_keys_df, list(spec.key), "full").withColumn(
        DELETED, isnull(DELETED)
    )
    return dimension.upsert(_assign_missing_keys(dimension, merged_df), load_id)


def _validate_members(table: StoredTable, source_df: DataFrame) -> DataFrame:
    spec = table.spec
    key_counts_df = source_df.groupBy(*spec.key).agg(count("*").alias("row_count"))
    is_invalid_key = any_of(
        [col("row_count") > 1, *[isnull(name) for name in spec.key]]
    )
    require_none(
        key_counts_df.filter(is_invalid_key),
        f"the source of {spec.name} has null or repeated natural keys",
    )
    return source_df.select(*spec.key, *spec.attributes)


def _assign_stable_keys(table: StoredTable, df: DataFrame) -> DataFrame:
    spec = table.spec
    if not table.version():
        return assign_surrogate_keys(df, spec.key, spec.surrogate_key)
    return _assign_missing_keys(
        table,
        df.join(
            table.read().select(*spec.key, spec.surrogate_key), list(spec.key), "left"
        ),
    )


def _assign_missing_keys(
    table: StoredTable, df: DataFrame, dense: bool = False
) -> DataFrame:
    """Assign new surrogate keys to rows whose surrogate key is null."""
    key = table.spec.surrogate_key
    df = materialize(df)
    new_df = assign_surrogate_keys(
        df.filter(isnull(key)).drop(key),
        table.spec.key,
        key,
        table.highest_key(),
        dense,
    )
    return union_all([df.filter(isnotnull(key)), new_df])


def _build_unknown_member(table: StoredTable) -> DataFrame:
    """Build the unknown member row for unmatched facts. Its natural key is null, so no code can match it."""
    spec = table.spec
    labels = {
        name: UNKNOWN_LABEL
        for name in spec.attributes
        if spec.schema[name].dataType == StringType()
    }
    return create_literal_df(
        table.spark, [{spec.surrogate_key: UNKNOWN_KEY, **labels}], spec.schema
    )
