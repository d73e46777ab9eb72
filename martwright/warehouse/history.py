"""Load history: a commit log with one small JSON record per completed load. Only logged loads are visible."""

import json
from collections.abc import Collection, Iterator
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from martwright import files

REPLACE = "REPLACE"
REWRITE = "REWRITE"
INSERT = "INSERT"
MERGE = "MERGE"
_STREAM_LOAD_PREFIX = "stream-"
_REPORTED_COLUMNS = """table_name string, version int, load_id string, operation string,
    rows_written bigint, rows_deleted bigint, finished_at timestamp, grain string"""


@dataclass(frozen=True)
class Load:
    """A load history entry. It includes the table definition, so readers need only the table name."""

    table_name: str
    version: int
    load_id: str
    operation: str
    folder: str
    finished_at: str
    rows_written: int
    rows_deleted: int
    highest_key: int
    first_date_key: int | None
    last_date_key: int | None
    grain: str
    columns: str
    key: list[str]
    partition_by: str | None

    @property
    def row_count(self) -> int:
        """The number of rows in the load's directory, including tombstones."""
        return self.rows_written + self.rows_deleted

    def may_hold(self, date_keys: Collection[int | None]) -> bool:
        """Return whether the load may contain any of ``date_keys`` in the table's ``search_by`` column."""
        if self.first_date_key is None or None in date_keys:
            return True
        return any(
            self.first_date_key <= key <= self.last_date_key for key in date_keys
        )


def stream_load_id(query_id: str, batch_id: int) -> str:
    """Return the load ID for a micro-batch of a streaming query."""
    return f"{_STREAM_LOAD_PREFIX}{query_id}:{batch_id}"


class LoadHistory:
    """A table's commit log, stored as numbered files in ``folder`` and read on demand."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark, self._folder = spark, folder
        self._known: dict[int, Load] = {}

    def version(self) -> int:
        """Find the latest version, which equals the number of loads, by exponential search."""
        latest_version = max(self._known, default=0)
        step = 1
        while step:
            if files.exists(self._spark, self._path(latest_version + step)):
                latest_version = latest_version + step
                step = step * 2
            else:
                step //= 2
        return latest_version

    def load(self, version: int) -> Load:
        """Return the load that created ``version``. Versions start at 1."""
        if version not in self._known:
            self._known[version] = Load(
                **json.loads(files.read_text(self._spark, self._path(version)))
            )
        return self._known[version]

    def find(self, load_id: str | None) -> Load | None:
        """Return the load with this ID, or ``None`` if it does not exist or the table has since been replaced.

        A stream only replays its latest micro-batch, so the search stops at that stream's most recent load.
        """
        if load_id is None:
            return None
        stream_prefix = (
            load_id.rpartition(":")[0]
            if load_id.startswith(_STREAM_LOAD_PREFIX)
            else None
        )
        for load in self._back_to(self.version(), REPLACE):
            if load.load_id == load_id:
                return load
            if stream_prefix and load.load_id.startswith(stream_prefix):
                break
        return None

    def in_force(self, version: int | None = None) -> list[Load]:
        """Return the loads that make up the table snapshot at ``version`` (default: latest), oldest first."""
        newest_first = self._back_to(
            self.version() if version is None else version, REPLACE, REWRITE
        )
        return [load for load in newest_first if load.row_count][::-1]

    def publish(self, load: Load) -> None:
        """Commit a load. Raises ``FileExistsError`` if another writer has already committed that version."""
        files.create_text(
            self._spark, self._path(load.version), json.dumps(asdict(load))
        )
        self._known[load.version] = load

    def _back_to(self, version: int, *stop_operations: str) -> Iterator[Load]:
        """Yield loads from ``version`` backwards, stopping after one of ``stop_operations`` or after version 1."""
        for load_version in range(version, 0, -1):
            yield (load := self.load(load_version))
            if load.operation in stop_operations:
                return

    def _path(self, version: int) -> str:
        return f"{self._folder}/{version:06d}.json"


def read_histories(spark: SparkSession, folder: str) -> DataFrame:
    """Read all load histories under ``folder``, with one row per load."""
    paths = [folder] if files.exists(spark, folder) else []
    return spark.read.json(paths, _REPORTED_COLUMNS, recursiveFileLookup=True)


def split_at_first_merge(loads: list[Load]) -> tuple[list[Load], list[Load]]:
    """Split loads into an append-only prefix and the rest, starting at the first merge that may supersede rows."""
    split_index = next(
        (
            index
            for index, load in enumerate(loads)
            if index and load.operation == MERGE
        ),
        len(loads),
    )
    return loads[:split_index], loads[split_index:]
