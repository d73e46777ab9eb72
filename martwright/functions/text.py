"""Normalization of codes and labels, and binning of numeric values into labeled bands."""

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, nullif, translate, trim, when

from martwright.functions.columns import ColumnOrName, as_column

UNKNOWN_LABEL = "Unknown"


def normalize_code(code: ColumnOrName) -> Column:
    """Trim a code and uppercase its ASCII letters.

    Non-ASCII letters are unchanged because their case mapping is locale-dependent and can make codes collide.
    """
    return translate(trim(code), string.ascii_lowercase, string.ascii_uppercase)


def null_if_blank(text: ColumnOrName) -> Column:
    """Trim surrounding spaces, returning null if the result is empty."""
    return nullif(trim(text), lit(""))


def coalesce_unknown(label: ColumnOrName) -> Column:
    """Replace a null label with ``Unknown``."""
    return coalesce(label, lit(UNKNOWN_LABEL))


@dataclass(frozen=True)
class Bands:
    """Labeled numeric ranges. ``limits[i]`` is the exclusive upper bound of ``labels[i]``; the last is unbounded."""

    labels: Sequence[str]
    limits: Sequence[int]
    missing: str = "unknown"

    def __post_init__(self) -> None:
        if len(self.labels) != len(self.limits) + 1 or list(self.limits) != sorted(
            self.limits
        ):
            raise ValueError(
                "bands need ascending limits and one more label than limits"
            )

    def of(self, value: ColumnOrName) -> Column:
        """Return the label of the band containing ``value``."""
        value = as_column(value)
        band = when(value.isNull(), self.missing)
        for label, limit in zip(self.labels, self.limits):
            band = band.when(value < limit, label)
        return band.otherwise(self.labels[-1])
