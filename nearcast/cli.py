"""The command line: run a job from a job file, or a query on a folder of exported tables."""

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from contextlib import AbstractContextManager, nullcontext
from pathlib import Path

from pyspark.sql import SparkSession

from nearcast import queries
from nearcast.config import JOBS, JobFile
from nearcast.session import build_session
from nearcast.sources.console import preview
from nearcast.streaming.job import StreamJob


def get_queries() -> dict[str, Callable]:
    """Return the public functions in `nearcast.queries` whose first parameters are `spark` and `data_dir`."""
    modules = [
        importlib.import_module(f"{queries.__name__}.{m.name}")
        for m in pkgutil.iter_modules(queries.__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="nearcast", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    subparsers.add_parser("list", help="show the jobs and queries").set_defaults(
        command=_list
    )

    run_parser = subparsers.add_parser(
        "run", help="run the job of a job file; a stream catches up and stops"
    )
    run_parser.add_argument("job_file", type=_job_file)
    mode_group = run_parser.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep a stream running, for example with '10 seconds'",
    )
    mode_group.add_argument(
        "--finish",
        action="store_true",
        help="the input has ended: also put out what is held back",
    )
    run_parser.set_defaults(command=_run)

    query_parser = subparsers.add_parser(
        "query", help="run a query on a folder of exported tables"
    )
    query_parser.add_argument("name", choices=get_queries(), metavar="name")
    query_parser.add_argument("data_dir")
    query_parser.add_argument(
        "--output",
        help="a new folder for the result as Parquet; without it ten rows are shown",
    )
    query_parser.set_defaults(command=_query)

    arguments = parser.parse_args(argv)
    arguments.command(arguments)


def _job_file(path: str) -> JobFile:
    """Parse and validate a job file before requesting any cluster resources."""
    try:
        job_file = JobFile.parse(Path(path).read_text(encoding="utf-8"))
        inspect.signature(job_file.job).bind(None, **job_file.arguments)
    except (OSError, ValueError, TypeError) as error:
        raise argparse.ArgumentTypeError(f"{path}: {error}") from error
    return job_file


def _list(arguments: argparse.Namespace) -> None:
    for title, functions in (("Jobs", JOBS), ("Queries", get_queries())):
        print(title)
        for name, function in functions.items():
            print(f"  {name}: {inspect.getdoc(function).splitlines()[0]}")


def _run(arguments: argparse.Namespace) -> None:
    job_file: JobFile = arguments.job_file
    is_streaming = inspect.signature(job_file.job).return_annotation is StreamJob
    if not is_streaming and (arguments.every or arguments.finish):
        raise SystemExit(
            f"{job_file.job.__name__} runs once; --every and --finish are for streams"
        )
    with _spark_session(job_file.job.__name__, job_file.spark_settings) as spark:
        job = job_file.job(spark, **job_file.arguments)
        if arguments.every:
            job.run_forever(arguments.every)
        elif arguments.finish:
            if not job.is_finished():
                job.drain()
            job.finish()
        elif is_streaming:
            job.drain()


def _query(arguments: argparse.Namespace) -> None:
    with _spark_session(arguments.name) as spark:
        result_df = get_queries()[arguments.name](spark, arguments.data_dir)
        if arguments.output:
            result_df.write.parquet(arguments.output)
        else:
            preview(result_df)


def _spark_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> AbstractContextManager[SparkSession]:
    """Return a context manager that stops the Spark session on exit, unless it was already running."""
    was_running = SparkSession.getActiveSession() is not None
    spark = build_session(app_name, settings)
    return nullcontext(spark) if was_running else spark
