"""Utilities for scratch directories, lineage truncation and concurrent Spark actions."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from martwright import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# Stored as a Spark local property so that ``run_concurrently`` threads inherit it.
_STAGING_DIR_SETTING = "martwright.stageFolder"
_persistent_staging_dirs: dict[str, str] = {}


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a local session without that setting falls back to a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="martwright-"))
    return sc.getCheckpointDir()


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/martwright/{prefix}-{uuid.uuid4().hex}"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count before AQE coalesces small partitions."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the shared directory and return a DataFrame that reads them back.

    This truncates the lineage in a way that survives executor loss, freezes non-deterministic
    values, and gives downstream joins accurate size statistics. The files are retained until
    the application ends or the enclosing :func:`passing_stages` block exits.
    """
    return _write_to_staging(rows, _get_staging_dir(rows.sparkSession))


def materialize_with_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete any intermediate data it materialized."""
    parent_dir = _get_staging_dir(spark)
    with passing_stages(spark):
        return _write_to_staging(compute(), parent_dir)


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also return aggregate metrics observed during the write."""
    observation = Observation()
    materialized = materialize(
        rows.observe(
            observation, *[metric.alias(name) for name, metric in metrics.items()]
        )
    )
    return materialized, observation.get


def materialize_partitions(
    rows: DataFrame, partition_by: str, values: Sequence[int]
) -> dict[int, DataFrame]:
    """Like :func:`materialize`, but return one DataFrame per partition. All ``values`` must occur in ``partition_by``."""
    path = f"{_get_staging_dir(rows.sparkSession)}/{uuid.uuid4().hex}"
    rows.filter(rows[partition_by].isin(*values)).write.parquet(
        path, partitionBy=partition_by
    )
    reader = rows.sparkSession.read.schema(rows.drop(partition_by).schema)
    return {value: reader.parquet(f"{path}/{partition_by}={value}") for value in values}


@contextmanager
def passing_stages(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized inside the block on exit, so long-running streams do not fill the disk."""
    sc = spark.sparkContext
    previous_dir = sc.getLocalProperty(_STAGING_DIR_SETTING)
    with files.passing_folder(spark, _get_staging_root(spark)) as staging_dir:
        sc.setLocalProperty(_STAGING_DIR_SETTING, staging_dir)
        try:
            yield
        finally:
            sc.setLocalProperty(_STAGING_DIR_SETTING, previous_dir)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    Waits for all actions to finish before raising the first failure, so none is left running.
    """
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def _write_to_staging(rows: DataFrame, parent_dir: str) -> DataFrame:
    path = f"{parent_dir}/{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _get_staging_root(spark: SparkSession) -> str:
    return f"{get_shared_dir(spark)}/martwright/stages"


def _get_staging_dir(spark: SparkSession) -> str:
    if scoped_dir := spark.sparkContext.getLocalProperty(_STAGING_DIR_SETTING):
        return scoped_dir
    staging_root = _get_staging_root(spark)
    if staging_root not in _persistent_staging_dirs:
        _persistent_staging_dirs[staging_root] = files.create_temp_directory(
            spark, staging_root
        )
    return _persistent_staging_dirs[staging_root]
