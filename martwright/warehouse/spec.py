"""Table declarations: columns, grain, layout and the rules a load must meet."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


@dataclass(frozen=True, eq=False)
class TableSpec:
    """What a stored table holds.

    Attributes:
        name: The table's folder in the warehouse.
        grain: What one row stands for, in words.
        columns: Column names and types in DDL form. ``NOT NULL`` is enforced on every load.
        key: The columns that identify a row at that grain.
        verify_key: Whether each load is tested for repeated keys, at the price of a shuffle of them.
        surrogate_key: The column whose highest value is remembered, so that no key is given twice.
        partition_by: The column that divides the table into folders, which filters on it can skip.
        search_by: A date key on which two rows of one key always agree. A new batch is compared
            only with the stored rows of its own days, and the loads of other days are not opened.
        rebalance: Whether a partitioned load is regrouped first, which joins small partitions and
            splits large ones into evenly sized files. A load into one partition does not need it.
        sort_by_key: Whether files are sorted by the key. A batch is then compared only with the stored
            rows between its lowest and highest key, and Parquet skips the pages of all others.
        rows_per_file: The most rows that one file may hold.
        checks: Further rules for a load, as complaints with a function that finds the offending rows.
    """

    name: str
    grain: str
    columns: str
    key: Sequence[str] = ()
    verify_key: bool = False
    surrogate_key: str | None = None
    partition_by: str | None = None
    search_by: str | None = None
    rebalance: bool = True
    sort_by_key: bool = False
    rows_per_file: int | None = None
    checks: Mapping[str, Callable[[DataFrame], DataFrame]] = field(default_factory=dict)

    @cached_property
    def schema(self) -> StructType:
        """The declared columns. Parsing them needs a running session."""
        return StructType.fromDDL(self.columns)

    @property
    def names(self) -> list[str]:
        """The column names in declared order."""
        return self.schema.fieldNames()

    @property
    def required(self) -> list[str]:
        """The columns declared ``NOT NULL``."""
        return [column.name for column in self.schema if not column.nullable]

    @property
    def attributes(self) -> list[str]:
        """The columns that are neither part of the key nor the surrogate key."""
        return [
            name
            for name in self.names
            if name not in self.key and name != self.surrogate_key
        ]

    def may_be_null(self, names: Sequence[str]) -> bool:
        """Whether a join on these columns has to let null match null."""
        return not set(names) <= set(self.required)
