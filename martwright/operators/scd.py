"""Slowly changing dimensions (SCD types 0 to 7) derived from a change feed.

:func:`build_change_timeline` deduplicates the feed to one change per key and effective date, and the
other operators consume its output. Their results are therefore independent of arrival order, and a
key's window partition has at most one row per day, regardless of its change volume.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    isnotnull,
    isnull,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    size,
    struct,
    when,
)

from martwright.functions.dates import OPEN_END_DATE
from martwright.functions.text import Bands
from martwright.operators.merge import latest_per_key


def build_change_timeline(
    changes_df: DataFrame,
    key: str,
    effective_date_col: str,
    sequence_col: str,
    is_delete: Column,
    attributes: Sequence[str],
) -> DataFrame:
    """Return the latest change per key and day, with ``key``, ``valid_from``, ``is_deleted`` and the attributes."""
    dated_df = changes_df.select(
        key,
        col(effective_date_col).alias("valid_from"),
        is_delete.alias("is_deleted"),
        *attributes,
        sequence_col,
    )
    return latest_per_key(dated_df, [key, "valid_from"], sequence_col).drop(
        sequence_col
    )


def get_original_values(changes_df: DataFrame, key: str) -> DataFrame:
    """Return each key's original attributes and their ``valid_from``, ignoring later changes (SCD type 0)."""
    first_row = min_by(_attributes_struct(changes_df, key), "valid_from")
    return (
        changes_df.filter(~col("is_deleted"))
        .groupBy(key)
        .agg(first_row.alias("_row"))
        .select(key, "_row.*")
    )


def get_latest_values(changes_df: DataFrame, key: str) -> DataFrame:
    """Return each key's latest attributes and their ``valid_from`` (SCD type 1).

    Deleted keys are retained and flagged with ``is_deleted``, because facts still reference them.
    """
    latest_row = max_by(
        _attributes_struct(changes_df, key), when(~col("is_deleted"), col("valid_from"))
    )
    latest_df = changes_df.groupBy(key).agg(
        latest_row.alias("_row"), max_by("is_deleted", "valid_from").alias("is_deleted")
    )
    return latest_df.filter(col("_row").isNotNull()).select(key, "_row.*", "is_deleted")


def build_versions(
    changes_df: DataFrame, key: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Build one row per interval in which a key existed with unchanged tracked attributes (SCD type 2).

    ``version`` starts at 1, ``valid_to`` is exclusive, and ``is_current`` flags the open version.
    """
    window = _history_window(key)
    state = _tracked_state(tracked_cols)
    transitions_df = changes_df.withColumn(
        "_turns", ~state.eqNullSafe(lag(state).over(window))
    ).filter("_turns")
    intervals_df = transitions_df.withColumn(
        "_ends", lead("valid_from").over(window)
    ).filter(~col("is_deleted"))
    return intervals_df.select(
        key,
        row_number().over(window).alias("version"),
        *tracked_cols,
        "valid_from",
        coalesce("_ends", lit(OPEN_END_DATE)).alias("valid_to"),
        isnull("_ends").alias("is_current"),
    )


def with_open_ended_validity(history: DataFrame) -> DataFrame:
    """Set ``valid_to`` to null on current rows from :func:`build_versions`, so they are valid even on the maximum date."""
    return history.withColumn(
        "valid_to", when(~col("is_current"), col("valid_to"))
    ).drop("is_current")


def get_transitions(
    changes_df: DataFrame, key: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Return each key's inserts (I), updates to tracked attributes (U) and deletes (D), dated by ``valid_from``.

    The output includes ``change_type``, plus ``old_<name>`` and ``new_<name>`` for each tracked attribute.
    """
    state = _tracked_state(tracked_cols)
    lagged_df = changes_df.withColumns(
        {"_old": lag(state).over(_history_window(key)), "_new": state}
    )
    change_type = when(isnull("_old"), "I").when(isnull("_new"), "D").otherwise("U")
    value_cols = [
        col(f"_{side}")[name].alias(f"{side}_{name}")
        for name in tracked_cols
        for side in ("old", "new")
    ]
    transitions_df = lagged_df.filter(~col("_old").eqNullSafe(col("_new")))
    return transitions_df.select(
        key, "valid_from", change_type.alias("change_type"), *value_cols
    )


def overlapping_versions(history: DataFrame, key: str) -> DataFrame:
    """Return versions that are still current or have not expired when the key's next version starts."""
    next_start = lead("valid_from").over(_history_window(key))
    intervals_df = history.select(
        key, "valid_from", "valid_to", "is_current", next_start.alias("next_start")
    )
    return intervals_df.filter(
        isnotnull("next_start")
        & (col("is_current") | (col("valid_to") > col("next_start")))
    )


def get_prior_values(changes_df: DataFrame, key: str, attribute: str) -> DataFrame:
    """Return ``current_<attribute>``, the previous distinct value and the ``changed_on`` date (SCD type 3)."""
    previous_row = lag(struct(attribute)).over(_history_window(key))
    lagged_df = changes_df.filter(~col("is_deleted")).withColumn(
        "_before", previous_row
    )
    previous_value = col("_before")[attribute]
    changed_on = when(
        isnotnull("_before") & ~previous_value.eqNullSafe(col(attribute)),
        col("valid_from"),
    )
    return lagged_df.groupBy(key).agg(
        max_by(attribute, "valid_from").alias(f"current_{attribute}"),
        max_by(previous_value, changed_on).alias(f"prior_{attribute}"),
        F.max(changed_on).alias("changed_on"),
    )


def with_profile_bands(
    changes_df: DataFrame, bands: Mapping[str, tuple[str, Bands]]
) -> DataFrame:
    """Add band columns for rapidly changing numeric attributes (SCD type 4). Bands are null on deletes.

    ``bands`` maps each output column to its source attribute and ranges. The distinct band
    combinations form the rows of the mini-dimension.
    """
    return changes_df.withColumns(
        {
            name: when(~col("is_deleted"), ranges.of(attribute))
            for name, (attribute, ranges) in bands.items()
        }
    )


def get_current_profiles(
    changes_df: DataFrame, key: str, profile_key: str
) -> DataFrame:
    """Return each active key's latest attributes, profile key and distinct ``profiles_held`` count (SCD type 5)."""
    active_profile_key = when(~col("is_deleted"), col(profile_key))
    latest_df = changes_df.groupBy(key).agg(
        max_by(
            when(~col("is_deleted"), _attributes_struct(changes_df, key)), "valid_from"
        ).alias("_row"),
        size(collect_set(active_profile_key)).alias("profiles_held"),
    )
    return latest_df.filter(col("_row").isNotNull()).select(
        key, "_row.*", "profiles_held"
    )


def build_hybrid_versions(changes_df: DataFrame, key: str, attribute: str) -> DataFrame:
    """Build type 2 rows with the ``historic_``, ``prior_`` and ``current_`` values of one attribute (SCD type 6)."""
    window = _history_window(key)
    full_history_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    prior_and_current_cols = {
        f"prior_{attribute}": lag(attribute).over(window),
        f"current_{attribute}": last(attribute).over(full_history_window),
    }
    history = build_versions(changes_df, key, [attribute]).withColumns(
        prior_and_current_cols
    )
    return history.withColumnRenamed(attribute, f"historic_{attribute}")


def build_as_was_view(
    history: DataFrame, key: str, version_key: str, attributes: Sequence[str]
) -> DataFrame:
    """Select every version's attributes as ``<attribute>_as_was``, for joins on the version key (SCD type 7)."""
    return history.select(
        key, version_key, *[col(name).alias(f"{name}_as_was") for name in attributes]
    )


def build_as_is_view(
    history: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    """Select current versions' attributes as ``<attribute>_as_is``, for joins on the durable key (SCD type 7)."""
    return history.filter("is_current").select(
        key, *[col(name).alias(f"{name}_as_is") for name in attributes]
    )


def _history_window(key: str) -> WindowSpec:
    return Window.partitionBy(key).orderBy("valid_from")


def _tracked_state(tracked_cols: Sequence[str]) -> Column:
    """Return the tracked attributes as a struct that is null only for deletes."""
    return when(~col("is_deleted"), struct(*tracked_cols))


def _attributes_struct(changes_df: DataFrame, key: str) -> Column:
    return struct(
        *[name for name in changes_df.columns if name not in (key, "is_deleted")]
    )
