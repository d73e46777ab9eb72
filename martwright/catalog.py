"""The register of jobs and streams, and the jobs' statements in plain SQL."""

import inspect
import pkgutil
from collections.abc import Callable
from dataclasses import dataclass
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from martwright.sources.feeds import Feed

Job = Callable[..., DataFrame]
StreamStarter = Callable[..., StreamingQuery]


@dataclass(frozen=True)
class Stream:
    """A function of a warehouse, a stream of ``feed`` and an optional interval that starts a query."""

    feed: Feed
    start: StreamStarter


_JOB_PACKAGES = ("martwright.plans", "martwright.streaming")
_jobs: dict[str, Job] = {}
_streams: dict[str, Stream] = {}


def job(function: Job) -> Job:
    """List a function of a session and a source folder as a job. The function itself is not changed."""
    _jobs[function.__name__] = function
    return function


def register_stream(feed: Feed) -> Callable[[StreamStarter], StreamStarter]:
    """List a function as a :class:`Stream` of ``feed``. The function itself is not changed."""

    def register(function: StreamStarter) -> StreamStarter:
        _streams[function.__name__] = Stream(feed, function)
        return function

    return register


def get_jobs() -> dict[str, Job]:
    """Every job by name, grouped by module."""
    _import_job_modules()
    return dict(sorted(_jobs.items(), key=lambda entry: entry[1].__module__))


def get_streams() -> dict[str, Stream]:
    """Every stream by name."""
    _import_job_modules()
    return dict(sorted(_streams.items()))


def get_summary(function: Callable) -> str:
    """What a job or stream does, in one line."""
    return inspect.getdoc(function).splitlines()[0]


def get_reference_sql(function: Job) -> str | None:
    """The DuckDB query that states a job's result over the raw feeds, or None if the result is an estimate.

    It lies beside the job's module, and leaves out surrogate keys whose values are free.
    """
    path = Path(inspect.getfile(function)).with_name(f"{function.__name__}.sql")
    return path.read_text(encoding="utf-8") if path.exists() else None


def _import_job_modules() -> None:
    for package in _JOB_PACKAGES:
        for module in pkgutil.walk_packages(
            import_module(package).__path__, f"{package}."
        ):
            import_module(module.name)
