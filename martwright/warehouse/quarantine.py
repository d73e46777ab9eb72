"""Quarantine tables that store complete rejected rows with their rejection reasons."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from martwright.operators.joins import join_on, lookup
from martwright.operators.quality import (
    QualityRule,
    get_accepted_rows,
    get_rejected_rows,
)
from martwright.operators.star import union_all
from martwright.sources.feeds import Feed
from martwright.warehouse.history import Load
from martwright.warehouse.spec import TableSpec
from martwright.warehouse.tables import DELETED, StoredTable


def quarantine_spec(name: str, feed: Feed, key: Sequence[str]) -> TableSpec:
    """Build a quarantine table spec with all of the feed's columns plus the rules each row violated."""
    return TableSpec(
        name=name,
        grain=f"one rejected row of {feed.name}",
        columns=f"{feed.columns}, broken_rules array<string> NOT NULL",
        key=key,
    )


def update_quarantine(
    quarantine: StoredTable, df: DataFrame, rules: Sequence[QualityRule], load_id: str
) -> Load:
    """Quarantine the rows that ``rules`` reject, and release previously quarantined rows that now pass.

    A reprocessed row can pass once its code has been added to the master data. Rules that depend only
    on the row itself always give the same result, so ``append_new`` is sufficient for them.
    """
    changes_df = get_rejected_rows(df, rules).distinct()
    if quarantine.version() and not quarantine.find_load(load_id):
        key = quarantine.spec.key
        quarantined_keys_df = quarantine.read().select(*key)
        inserts_df = join_on(
            changes_df, quarantined_keys_df, key, "anti", null_safe=True
        )
        released_df = lookup(
            get_accepted_rows(df, rules).select(*key),
            quarantined_keys_df,
            key,
            "semi",
            null_safe=True,
        ).distinct()
        changes_df = union_all([inserts_df, released_df.withColumn(DELETED, lit(True))])
    return quarantine.upsert(changes_df, load_id)
