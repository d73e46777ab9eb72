"""Time zone validation and conversion to local time."""

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    convert_timezone,
    lit,
    split,
    when,
)

from martwright.functions.columns import ColumnOrName, as_column

# IANA names missing from Java's available zone ids, mapped to equivalent supported zones.
_ZONE_ALIASES = {
    "EST": "Etc/GMT+5",
    "GMT+0": "Etc/GMT",
    "GMT-0": "Etc/GMT",
    "HST": "Etc/GMT+10",
    "MST": "Etc/GMT+7",
    "ROC": "Asia/Taipei",
}


def resolve_iana_zone(spark: SparkSession, name: ColumnOrName) -> Column:
    """Resolve ``name`` to a zone id that Spark supports, or null if it is not an exact IANA zone name.

    Without this check, Spark fails on unknown names and accepts offsets and ambiguous abbreviations.
    """
    java = spark._jvm.java
    available_zones = java.lang.String.join(
        ",", java.time.ZoneId.getAvailableZoneIds()
    ).split(",")
    zones_csv = ",".join(
        sorted(zone for zone in available_zones if not zone.startswith("SystemV/"))
    )
    name = as_column(name)
    zone = when(array_contains(split(lit(zones_csv), ","), name), name)
    for alias, zone_id in _ZONE_ALIASES.items():
        zone = zone.when(name == alias, zone_id)
    return zone


def utc_to_local(utc_timestamp: ColumnOrName, zone: ColumnOrName) -> Column:
    """Convert a UTC timestamp to local time in ``zone``, leaving it unchanged if the zone is null."""
    return coalesce(
        convert_timezone(lit("UTC"), as_column(zone), utc_timestamp), utc_timestamp
    )
