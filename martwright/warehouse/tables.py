"""Write-audit-publish: restartable loads into plain Parquet folders.

Each load writes its rows to a new folder, is audited there, and becomes visible once its record
is committed to the load history::

    <warehouse>/<table>/_load=000002-1f3a9c0d/...parquet
    <warehouse>/load_history/<table>/000002.json

Nothing is overwritten or deleted. An interrupted job leaves an orphaned folder that the history
never references, replays are detected by load id, and every earlier version stays readable. Each
table supports only one writer at a time.
"""

import re
import uuid
from collections.abc import Callable, Sequence
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, substring_index

from martwright import files
from martwright.functions.columns import isin_null_safe
from martwright.operators.joins import fits_broadcast, join_on, lookup
from martwright.operators.merge import latest_per_key, snapshot_diff
from martwright.operators.quality import DataQualityError, repeated_keys, require_none
from martwright.runtime import materialize, run_concurrently, new_scratch_dir
from martwright.sizing import repartition_for_write
from martwright.warehouse.history import (
    INSERT,
    MERGE,
    REPLACE,
    REWRITE,
    Load,
    LoadHistory,
    read_histories,
    split_at_first_merge,
)
from martwright.warehouse.spec import TableSpec

DELETED = "_deleted"
# Keys compress so well that Spark's file-size estimate would broadcast millions of them through the driver.
BROADCAST_KEYS = 100_000
# Broadcasting more keys only pays off if it avoids shuffling at least this many times as many rows.
_BROADCAST_SIZE_RATIO = 20
_LOAD_COLUMN = "_load"
_HISTORY_FOLDER = "load_history"

# Callback that receives a load's rows after they are written and raises to block publishing.
Audit = Callable[[DataFrame], None]


def apply_join_hint(keys: DataFrame, key_count: int, other_count: int = 0) -> DataFrame:
    """Add a sort-merge join hint if ``keys`` is too large to broadcast against ``other_count`` rows."""
    return (
        keys.hint("merge")
        if key_count > max(BROADCAST_KEYS, other_count / _BROADCAST_SIZE_RATIO)
        else keys
    )


class NotStoredError(LookupError):
    """Raised when a requested table or version does not exist in the warehouse."""


class Warehouse:
    """A folder of tables. ``root`` defaults to a new folder in the cluster's shared scratch space."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = (
            str(root).rstrip("/") if root else new_scratch_dir(spark, "warehouse")
        )

    def path(self, *parts: str) -> str:
        """Return a path under the warehouse root."""
        return "/".join([self.root, *parts])

    def table(self, spec: TableSpec) -> "StoredTable":
        """Return the table defined by ``spec``. It reads as empty until its first load."""
        return StoredTable(self, spec)

    def table_names(self) -> list[str]:
        """List the tables that have been loaded."""
        return files.list_directory(self.spark, self.path(_HISTORY_FOLDER))

    def open(self, name: str) -> "StoredTable":
        """Open a table for reading or compaction, using the spec of its latest load. Loaders use :meth:`table`."""
        history = LoadHistory(self.spark, self.path(_HISTORY_FOLDER, name))
        if not (version := history.version()):
            raise NotStoredError(f"there is no table {name} in {self.root}")
        latest = history.load(version)
        return self.table(
            TableSpec(
                name,
                latest.grain,
                latest.columns,
                latest.key,
                partition_by=latest.partition_by,
            )
        )

    def sql(self, statement: str) -> DataFrame:
        """Run Spark SQL, registering the stored tables it references as temporary views in the session."""
        for name in set(re.findall(r"\w+", statement.lower())).intersection(
            self.table_names()
        ):
            self.open(name).read().createOrReplaceTempView(name)
        return self.spark.sql(statement)

    def history(self) -> DataFrame:
        """Return one row per published load across all tables."""
        return read_histories(self.spark, self.path(_HISTORY_FOLDER))


class StoredTable:
    """A versioned table in a warehouse.

    Writes given a ``load_id`` are idempotent: they do nothing if that load is already published.
    """

    def __init__(self, warehouse: Warehouse, spec: TableSpec) -> None:
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.spec = spec
        self._history = LoadHistory(
            self.spark, warehouse.path(_HISTORY_FOLDER, spec.name)
        )

    def version(self) -> int:
        """Return the current version, which is the number of published loads."""
        return self._history.version()

    def loads(self) -> list[Load]:
        """Return the table's published loads, oldest first."""
        return [self._history.load(version + 1) for version in range(self.version())]

    def find_load(self, load_id: str | None) -> Load | None:
        """Return the published load with this id, or None if it is missing or the table has since been replaced."""
        return self._history.find(load_id)

    def load_of_version(self, version: int) -> Load:
        """Return the load that produced ``version``. Versions start at 1."""
        if not 1 <= version <= self.version():
            raise NotStoredError(f"{self.spec.name} has no version {version}")
        return self._history.load(version)

    def latest_load(self) -> Load | None:
        """Return the load that produced the current version, if any."""
        return self._history.load(version) if (version := self.version()) else None

    def highest_key(self) -> int:
        """Return the highest surrogate key ever stored, or 0."""
        return max(
            (
                load.highest_key
                for load in (*self._history.in_force(), self.latest_load())
                if load
            ),
            default=0,
        )

    def stored_rows(self) -> int:
        """Return the number of rows a full table scan reads, including superseded rows."""
        return _row_count(self._history.in_force())

    def unused_folders(self) -> list[str]:
        """List the folders of superseded loads and failed attempts, which the current version does not reference.

        They are never deleted automatically, because earlier versions depend on them. Loads that
        may still be running are excluded.
        """
        version = self.version()
        active = {load.folder for load in self._history.in_force(version)}
        names = files.list_directory(self.spark, self.warehouse.path(self.spec.name))
        folders = {
            name.removeprefix(f"{_LOAD_COLUMN}=")
            for name in names
            if name.startswith(f"{_LOAD_COLUMN}=")
        }
        return [
            self._folder_path(name)
            for name in sorted(folders - active)
            if int(name.split("-")[0]) <= version
        ]

    def empty(self) -> DataFrame:
        """Return an empty DataFrame with the table's schema."""
        return self._current([])

    def read(self, as_of: Load | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot as of an earlier load."""
        return self._current(self._history.in_force(as_of.version if as_of else None))

    def read_matching(self, keys: DataFrame, before: str | None = None) -> DataFrame:
        """Read the current rows that match ``keys``, which holds some or all key columns.

        ``before`` is the id of the load in progress. If an interrupted run already published it to
        this table, the preceding version is read, so the retry sees the same rows as that run.
        """
        published = self.find_load(before)
        return self._matching(
            keys, self._history.in_force(published.version - 1 if published else None)
        )

    def read_part(self, filter_rows: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Read the current rows selected by ``filter_rows``, resolving merges for those rows only.

        ``filter_rows`` must preserve all columns and may only filter on those that are immutable for a key.
        """
        loads = self._history.in_force()
        return self._visible(self._settled(filter_rows(self._scan(loads)), loads))

    def values_before(self, name: str, load_id: str) -> set:
        """Return the distinct values written before this load to a low-cardinality column, such as a date."""
        published = self.find_load(load_id)
        written = self._scan(
            self._history.in_force(published.version - 1 if published else None)
        )
        return {row[name] for row in written.select(name).distinct().collect()}

    def read_near(self, rows: DataFrame) -> DataFrame:
        """Read the current rows, pruned to the partitions, ``search_by`` dates and sorted key range of ``rows``.

        Only the distinct dates are collected to the driver, so their number is bounded by the calendar.
        """
        spec, loads = self.spec, self._history.in_force()
        columns = [name for name in (spec.partition_by, spec.search_by) if name]
        distinct_rows = rows.select(*columns).distinct().collect() if columns else []
        values = {name: {row[name] for row in distinct_rows} for name in columns}
        if spec.search_by and all(load.operation != MERGE for load in loads):
            loads = [load for load in loads if load.may_hold(values[spec.search_by])]
        stored = (
            self._within_span(self._current(loads), rows) if loads else self.empty()
        )
        for name in columns:
            stored = stored.filter(isin_null_safe(name, values[name]))
        return stored

    def read_load(self, load: Load) -> DataFrame:
        """Read the rows written by a single load."""
        return self._current([load])

    def read_changes(
        self,
        load: Load,
        compared: Sequence[str] | None = None,
        among: Column | None = None,
        alone: Column | None = None,
    ) -> DataFrame:
        """Return the changes a load made to a keyed table, as a :func:`martwright.operators.merge.snapshot_diff`.

        Unless the load replaced or rewrote the table, only the keys it wrote are diffed. ``compared``
        defaults to all non-key columns. ``among`` is a predicate on the key that restricts the diff.
        ``alone`` is a predicate for rows whose key is known to exist on one side only; they skip the lookup.
        """
        spec = self.spec
        prior_loads = self._history.in_force(load.version - 1)
        if not spec.key:
            raise ValueError(f"{spec.name} has no key by which to pair its rows")
        compared = compared or [name for name in spec.names if name not in spec.key]
        diff = partial(
            snapshot_diff,
            key=spec.key,
            compared=compared,
            null_safe=spec.may_be_null(spec.key),
        )
        among = lit(True) if among is None else among
        after = self.read_load(load).filter(among)
        written = self._scan([load]).filter(among)
        if load.operation in (REPLACE, REWRITE):
            return diff(self._current(prior_loads).filter(among), after)
        if alone is None:
            return diff(
                self._matching(written.select(*spec.key), prior_loads, among), after
            )
        before = self._matching(
            materialize(written.filter(~alone).select(*spec.key)),
            prior_loads,
            among & ~alone,
        )
        return diff(before, after.filter(~alone)).union(
            diff(self.empty(), after.filter(alone))
        )

    def replace(
        self, rows: DataFrame, load_id: str | None = None, audit: Audit | None = None
    ) -> Load:
        """Replace the table's contents with ``rows``."""
        return self._load(REPLACE, rows, load_id, audit)

    def rewrite(self, rows: DataFrame, audit: Audit | None = None) -> Load:
        """Rewrite the table's current contents in a new layout. Earlier load ids still count as published."""
        return self._load(REWRITE, rows, None, audit)

    def append(self, rows: DataFrame, load_id: str | None = None) -> Load:
        """Append ``rows``, leaving existing rows unchanged."""
        return self._load(INSERT, rows, load_id)

    def append_new(self, rows: DataFrame, load_id: str | None = None) -> Load:
        """Append the rows whose key does not exist yet. Only the rows from :meth:`read_near` are checked."""
        if self.version() and not self.find_load(load_id):
            incoming_keys = rows.select(*self.spec.key)
            stored_keys = self.read_near(rows).select(*self.spec.key)
            if not fits_broadcast(stored_keys) and fits_broadcast(incoming_keys):
                # Broadcast the small batch to prefilter the stored keys, so only the few matches are shuffled.
                stored_keys = self._join(
                    stored_keys, materialize(incoming_keys), "semi"
                )
            rows = self._join(rows, stored_keys, "anti")
        return self.append(rows, load_id)

    def upsert(self, rows: DataFrame, load_id: str | None = None) -> Load:
        """Insert or update ``rows`` by key. Only ``rows`` are written (merge-on-read).

        A row whose optional :data:`DELETED` column is true is a tombstone that deletes its key. Each merge
        adds some read overhead until :func:`martwright.warehouse.compaction.compact` compacts the table.
        """
        return self._load(MERGE, rows, load_id)

    def continue_from(self, previous_id: str | None, load_id: str) -> None:
        """Roll back any loads published after ``previous_id``, so that ``load_id`` follows it directly.

        If the previous load is not found, the table starts empty. Does nothing if ``load_id`` is already published.
        """
        previous = self.find_load(previous_id)
        if self.latest_load() != previous and not self.find_load(load_id):
            self.rewrite(self.read(previous) if previous else self.empty())

    def _load(
        self,
        operation: str,
        rows: DataFrame,
        load_id: str | None,
        audit: Audit | None = None,
    ) -> Load:
        if published := self.find_load(load_id):
            return published
        spec, version = self.spec, self.version() + 1
        folder = f"{version:06d}-{uuid.uuid4().hex[:8]}"
        load = Load(
            **self._write(rows, folder),
            table_name=spec.name,
            version=version,
            load_id=load_id or folder,
            operation=operation,
            folder=folder,
            finished_at=datetime.now(timezone.utc).isoformat(),
            grain=spec.grain,
            columns=spec.columns,
            key=list(spec.key),
            partition_by=spec.partition_by,
        )
        self._audit(load, audit)
        self._history.publish(load)
        return load

    def _write(self, rows: DataFrame, folder: str) -> dict[str, int | None]:
        """Write a load's folder, collecting its history metrics and null counts in the same pass."""
        spec = self.spec
        casts = [
            f"CAST(`{name}` AS {spec.schema[name].dataType.simpleString()}) AS `{name}`"
            for name in spec.names
        ]
        flag_columns, is_deleted = (
            ([DELETED], f"({DELETED} IS TRUE)")
            if DELETED in rows.columns
            else ([], "FALSE")
        )
        metrics = {
            "rows_written": f"count_if(NOT {is_deleted})",
            "rows_deleted": f"count_if({is_deleted})",
            "highest_key": f"greatest(max({spec.surrogate_key or 0}), {self.highest_key()})",
            "first_date_key": f"min({spec.search_by or 'NULL'})",
            "last_date_key": f"max({spec.search_by or 'NULL'})",
        }
        null_counts = {
            f"null {name}": f"count_if(NOT {is_deleted} AND `{name}` IS NULL)"
            for name in spec.required
        }
        metric_columns = [
            F.expr(f"{expr} AS `{name}`")
            for name, expr in {**metrics, **null_counts}.items()
        ]

        rows = rows.selectExpr(*casts, *flag_columns)
        if spec.partition_by and spec.rebalance:
            rows = repartition_for_write(rows, spec.partition_by)
        if spec.sort_by_key:
            rows = rows.sortWithinPartitions(*spec.key)
        observation = Observation()
        writer = rows.observe(observation, *metric_columns).write
        if spec.rows_per_file:
            writer = writer.option("maxRecordsPerFile", spec.rows_per_file)
        writer.parquet(self._folder_path(folder), partitionBy=spec.partition_by)

        observed = observation.get
        if nulls := {name: observed[name] for name in null_counts if observed[name]}:
            raise DataQualityError(
                f"{spec.name} has nulls in required columns: {nulls}"
            )
        return {name: observed[name] for name in metrics}

    def _audit(self, load: Load, audit: Audit | None) -> None:
        spec = self.spec
        checks = dict(spec.checks)
        if spec.verify_key:
            checks[f"breaks its grain of {spec.grain}"] = partial(
                repeated_keys, key=spec.key
            )
        tasks = [
            partial(
                require_none,
                find_violations(self.read_load(load)),
                f"{spec.name} {message}",
            )
            for message, find_violations in checks.items()
        ]
        if audit:
            tasks.append(partial(audit, self.read_load(load)))
        run_concurrently(self.spark, *tasks)

    def _current(self, loads: list[Load]) -> DataFrame:
        base_loads, delta_loads = split_at_first_merge(loads)
        if not delta_loads:
            return self._visible(self._scan(base_loads))
        # The base data is only anti-joined against the delta keys; it is never aggregated.
        delta = self._scan(delta_loads)
        delta_keys = apply_join_hint(
            delta.select(*self.spec.key),
            _row_count(delta_loads),
            _row_count(base_loads),
        )
        unchanged = self._join(self._scan(base_loads), delta_keys, "anti")
        return self._visible(unchanged.unionByName(self._settled(delta, delta_loads)))

    def _matching(
        self, keys: DataFrame, loads: list[Load], among: Column | None = None
    ) -> DataFrame:
        if not loads:
            return self.empty()
        # A partial key, such as the customer in a change log, can be skewed. The full key cannot.
        join = join_on if set(keys.columns) == set(self.spec.key) else lookup
        stored = self._scan(loads) if among is None else self._scan(loads).filter(among)
        candidates = self._within_span(stored, keys)
        matched = join(
            candidates,
            keys.distinct(),
            keys.columns,
            "semi",
            self.spec.may_be_null(keys.columns),
        )
        return self._visible(self._settled(matched, loads))

    def _within_span(self, stored: DataFrame, batch: DataFrame) -> DataFrame:
        if not self.spec.sort_by_key:
            return stored
        leading_key = col(self.spec.key[0])
        min_key, max_key = batch.agg(F.min(leading_key), F.max(leading_key)).first()
        return stored.filter(
            leading_key.between(lit(min_key), lit(max_key)) | leading_key.isNull()
        )

    def _scan(self, loads: list[Load]) -> DataFrame:
        reader = self.spark.read.schema(
            f"{self.spec.columns}, {DELETED} boolean, {_LOAD_COLUMN} string"
        )
        paths = [self._folder_path(load.folder) for load in loads if load.row_count]
        if not paths:
            return reader.parquet().limit(0)
        return reader.option("basePath", self.warehouse.path(self.spec.name)).parquet(
            *paths
        )

    def _settled(self, scanned: DataFrame, loads: list[Load]) -> DataFrame:
        """Resolve merges by keeping the row from the latest load for each key."""
        if not any(load.operation == MERGE for load in loads[1:]):
            return scanned
        versioned = scanned.withColumn(
            "_version", substring_index(_LOAD_COLUMN, "-", 1).cast("int")
        )
        return latest_per_key(versioned, self.spec.key, "_version").drop("_version")

    def _visible(self, scanned: DataFrame) -> DataFrame:
        return scanned.filter(f"{DELETED} IS NOT TRUE").selectExpr(
            *[f"`{name}`" for name in self.spec.names]
        )

    def _join(self, rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
        return join_on(
            rows, keys, keys.columns, how, null_safe=self.spec.may_be_null(keys.columns)
        )

    def _folder_path(self, folder: str) -> str:
        return self.warehouse.path(self.spec.name, f"{_LOAD_COLUMN}={folder}")


def _row_count(loads: list[Load]) -> int:
    return sum(load.row_count for load in loads)
