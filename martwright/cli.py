"""Command-line interface for running jobs and streams and maintaining a warehouse."""

import argparse
import datetime
import inspect
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from martwright.catalog import Job, get_jobs, get_streams, get_summary
from martwright.operators.quality import DataQualityError
from martwright.session import build_session
from martwright.sources.landing import BATCH_BYTES, read_feed_stream
from martwright.warehouse import NotStoredError, Warehouse
from martwright.warehouse.compaction import COMPACTIONS, compact

# Converters from CLI strings to job parameter values, keyed by the type of the parameter's default.
_CONVERTERS = {int: int, str: str, datetime.date: datetime.date.fromisoformat}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and write its result to ``--output``, or print the first rows if no output is set."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        _print_catalog()
        return
    try:
        result = options.action(
            SparkSession.getActiveSession() or build_session(options.master), options
        )
    except (DataQualityError, NotStoredError) as exc:
        raise SystemExit(f"martwright: {exc}") from exc
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=False)


def _print_catalog() -> None:
    streams = {name: stream.start for name, stream in get_streams().items()}
    for command, functions in (("run", get_jobs()), ("follow", streams)):
        for name, function in functions.items():
            print(f"{command:6} {name:36} {_strip_markup(get_summary(function))}")


def _run_job(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    function = get_jobs()[options.job]
    return function(
        spark,
        **{
            parameter.name: getattr(options, parameter.name)
            for parameter in _get_job_parameters(function)
        },
    )


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    stream = get_streams()[options.stream]
    warehouse = Warehouse(spark, options.warehouse_dir)
    stream_df = read_feed_stream(
        spark, stream.feed, options.landing_dir, options.batch_bytes
    )
    stream.start(warehouse, stream_df, options.every).awaitTermination()
    return warehouse.history().orderBy(desc("finished_at"))


def _run_sql(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return Warehouse(spark, options.warehouse_dir).sql(options.statement)


def _show_history(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    history = (
        Warehouse(spark, options.warehouse_dir)
        .history()
        .orderBy("table_name", "version")
    )
    return (
        history.filter(col("table_name") == options.table) if options.table else history
    )


def _show_table(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    table = Warehouse(spark, options.warehouse_dir).open(options.table)
    return table.read(
        None if options.version is None else table.load_of_version(options.version)
    )


def _show_changes(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    table = Warehouse(spark, options.warehouse_dir).open(options.table)
    return table.read_changes(table.load_of_version(options.version))


def _compact(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    warehouse = Warehouse(spark, options.warehouse_dir)
    compact(warehouse.open(options.table), options.by, options.files)
    return (
        warehouse.table(COMPACTIONS)
        .read()
        .filter(col("table_name") == options.table)
        .orderBy(desc("version"))
    )


def _list_unused_folders(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    folders = (
        Warehouse(spark, options.warehouse_dir).open(options.table).unused_folders()
    )
    return spark.createDataFrame([(folder,) for folder in folders], "folder string")


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--master", help="the Spark master, unless spark-submit supplies it"
    )
    common_parser.add_argument(
        "--output", help="a new folder for the whole result, as Parquet"
    )
    common_parser.add_argument(
        "--rows", type=int, default=20, help="how many rows to print without --output"
    )

    parser = argparse.ArgumentParser(
        prog="martwright", description="Dimensional-warehouse jobs for PySpark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs and streams")

    run_parser = subparsers.add_parser("run", help="run a job")
    run_parser.set_defaults(action=_run_job)
    job_subparsers = run_parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, function in get_jobs().items():
        description = _strip_markup(inspect.getdoc(function))
        _add_job_options(
            job_subparsers.add_parser(
                name, parents=[common_parser], description=description
            ),
            function,
        )

    _add_warehouse_commands(subparsers, common_parser)
    return parser


def _add_warehouse_commands(subparsers, common_parser: argparse.ArgumentParser) -> None:
    def add_command(
        name: str, action, help_text: str, *positionals: str
    ) -> argparse.ArgumentParser:
        parser = subparsers.add_parser(name, parents=[common_parser], help=help_text)
        parser.add_argument(
            "--warehouse-dir", required=True, help="the folder of the stored tables"
        )
        for positional in positionals:
            parser.add_argument(positional)
        parser.set_defaults(action=action)
        return parser

    follow_parser = add_command(
        "follow",
        _run_stream,
        "keep tables current from the files that land in a folder",
    )
    follow_parser.add_argument("stream", choices=get_streams())
    follow_parser.add_argument(
        "--landing-dir",
        required=True,
        help="the folder in which the feed's files appear",
    )
    follow_parser.add_argument(
        "--every",
        help="an interval such as '1 minute'; without it, take the new files and stop",
    )
    follow_parser.add_argument(
        "--batch-bytes",
        type=int,
        default=BATCH_BYTES,
        help="the most bytes to take at a time",
    )

    add_command("sql", _run_sql, "query the stored tables by name", "statement")
    add_command(
        "history", _show_history, "list the loads of all tables, or of one"
    ).add_argument("table", nargs="?")

    show_parser = add_command(
        "show", _show_table, "read a table as it is, or as it was", "table"
    )
    show_parser.add_argument("--version", type=int, help="a version from the history")

    changes_parser = add_command(
        "changes",
        _show_changes,
        "list the rows that one load inserted, updated or deleted",
        "table",
    )
    changes_parser.add_argument(
        "--version", type=int, required=True, help="a version from the history"
    )

    compact_parser = add_command(
        "compact", _compact, "rewrite a table into fewer, clustered files", "table"
    )
    compact_parser.add_argument(
        "--by", nargs="+", required=True, help="the columns to cluster on"
    )
    compact_parser.add_argument(
        "--files", type=int, required=True, help="how many files to write"
    )

    add_command(
        "unused",
        _list_unused_folders,
        "list the folders that only a table's earlier versions need",
        "table",
    )


def _add_job_options(parser: argparse.ArgumentParser, function: Job) -> None:
    for parameter in _get_job_parameters(function):
        flag = "--" + parameter.name.replace("_", "-")
        if parameter.default is inspect.Parameter.empty:
            parser.add_argument(flag, required=True)
        else:
            converter = _CONVERTERS.get(type(parameter.default), str)
            parser.add_argument(
                flag,
                type=converter,
                default=parameter.default,
                help="default: %(default)s",
            )


def _get_job_parameters(function: Job) -> list[inspect.Parameter]:
    """Return a job's parameters, excluding the leading Spark session."""
    return list(inspect.signature(function).parameters.values())[1:]


def _strip_markup(docstring: str) -> str:
    return re.sub(r"(:\w+:)?`+", "", docstring)
