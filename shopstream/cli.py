"""Command-line interface: run a job or a predefined query, or inspect a job's output.

A job's arguments are derived from its function signature: inputs are positional and settings are
options. A dataclass setting such as ``windows`` expands to one option per field.
"""

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Callable, Sequence
from typing import Any, Literal, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from shopstream import catalog
from shopstream.session import get_session
from shopstream.sinks.tables import read_output
from shopstream.sources.feeds import FEEDS
from shopstream.sources.views import run_statement
from shopstream.streaming.runner import ROWS_PER_STEP, Runner

log = logging.getLogger(__name__)

# Help text for job arguments. Names that end in _s are in seconds.
_ARGUMENT_HELP = {
    "source": "the files or topic to follow",
    "destination": "a folder, or kafka://host:port",
    "archive": "the typed table to start from",
    "typed": "the folder of the typed tables to start from",
    "orders": "the order files",
    "receipts": "the receipt files",
    "clicks": "the typed ad click files",
    "logins": "the typed login files",
    "behavior": "the typed behavior files",
    "labels": "the table of fraud verdicts",
    "feed": f"one of {', '.join(FEEDS)}",
    "on_error": "what to do with an invalid line",
    "topic": "the name of the topic",
    "starting_offsets": "where a first run starts: earliest, latest or offsets as JSON",
    "view": "the view to rank over",
    "n": "the length of each list",
    "size_s": "the length of a period",
    "step_s": "the broker time between two sets of messages",
    "windows_size_s": "the length of a window",
    "windows_slide_s": "the time between the starts of two windows",
    "patience_delay_s": "how far the watermark trails the newest request",
    "patience_lateness_s": "how long a published window still takes requests",
    "delay_s": "lines this far behind the newest one are ignored",
    "bits": "the size of a period's bitmap",
    "multiplier": "the multiplier of the visitor hash",
    "precision": "a sketch has two to the power of this many buckets",
    "excluded": "the behavior that does not count",
    "cap_clicks": "the clicks that are billed per user, ad and day",
    "cap_utc_offset_s": "the offset from UTC of the zone in which a day is counted",
    "utc_offset_s": "the offset from UTC of the zone in which a day is counted",
    "min_steps": "the fewest steps in which a backlog is worked off",
    "gap_s": "the longest pause between two events that belong together",
    "length": "the failures in a row that make a streak",
    "within_s": "a streak takes less than this",
    "span_s": "how long after its first failure a burst lasts",
    "min_fails": "the failures that make a burst",
    "timeout_s": "the time there is to pay or buy",
    "end_of_input": "no more will come, so expire what still waits",
    "waits_pay_s": "how long a payment waits for its receipt",
    "waits_receipt_s": "how long a receipt waits for its payment",
    "lower_s": "the least time from payment to receipt",
    "upper_s": "the greatest time from payment to receipt",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.command == "run":
        try:
            args.values = {
                param.name: _resolve_argument(args, param)
                for param in _get_job_parameters(args.job)
            }
        except ValueError as error:
            parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("shopstream").setLevel(logging.INFO)
    args.action(get_session(f"shopstream {args.command}"), args)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        prog="shopstream", description=__doc__.splitlines()[0]
    )
    commands = parser.add_subparsers(dest="command", required=True)

    run_parser = commands.add_parser("run", help="start or resume a job")
    job_subparsers = run_parser.add_subparsers(metavar="JOB", required=True)
    for name, job in catalog.jobs().items():
        subparser = job_subparsers.add_parser(name, **_help_from_docstring(job))
        subparser.set_defaults(action=_run, job=job)
        _add_job_arguments(subparser, job)
        _add_runner_options(subparser)

    query_parser = commands.add_parser(
        "query", help="run a ready-made query over a folder of tables"
    )
    query_subparsers = query_parser.add_subparsers(metavar="QUERY", required=True)
    for name, function in sorted(catalog.queries().items()):
        subparser = query_subparsers.add_parser(name, **_help_from_docstring(function))
        subparser.set_defaults(action=_handle_query, query=function)
        subparser.add_argument(
            "data_dir", help="the folder that holds the Parquet tables"
        )
        _add_result_options(subparser)

    show_parser = commands.add_parser(
        "show", help="print or export the current rows of a job's table"
    )
    show_parser.set_defaults(action=_handle_show)
    show_parser.add_argument("table", help="the table's folder within a job's output")
    _add_result_options(show_parser)

    sql_parser = commands.add_parser(
        "sql", help="run SQL over the item views that a job has loaded"
    )
    sql_parser.set_defaults(action=_handle_sql)
    sql_parser.add_argument("job_output", help="the job's output folder")
    sql_parser.add_argument(
        "statement",
        nargs="?",
        help="a query on item_events or item_window_counts (the ranking)",
    )
    _add_result_options(sql_parser)
    return parser


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    options = ("trigger_s", "files_per_batch", "rows_per_step", "text_input")
    with Runner(
        spark, args.output, **{name: getattr(args, name) for name in options}
    ) as runner:
        args.job(runner, **args.values)
    log.info("%s is up to date", args.output)


def _handle_query(spark: SparkSession, args: argparse.Namespace) -> None:
    _write_or_show(args.query(spark, args.data_dir), args)


def _handle_show(spark: SparkSession, args: argparse.Namespace) -> None:
    _write_or_show(read_output(spark, args.table), args)


def _handle_sql(spark: SparkSession, args: argparse.Namespace) -> None:
    _write_or_show(run_statement(spark, args.job_output, args.statement), args)


def _write_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=False)


def _help_from_docstring(function: Callable[..., Any]) -> dict[str, str]:
    text = inspect.getdoc(function).replace("``", "")
    return {"help": text.splitlines()[0].replace("%", "%%"), "description": text}


def _get_job_parameters(job: Callable[..., Any]) -> list[inspect.Parameter]:
    """Return a job's parameters, excluding the leading runner."""
    return list(inspect.signature(job).parameters.values())[1:]


def _add_job_arguments(
    parser: argparse.ArgumentParser, job: Callable[..., Any]
) -> None:
    for parameter in _get_job_parameters(job):
        if parameter.kind is not parameter.KEYWORD_ONLY:
            parser.add_argument(parameter.name, help=_ARGUMENT_HELP[parameter.name])
        elif dataclasses.is_dataclass(parameter.default):
            for field in dataclasses.fields(parameter.default):
                default = getattr(parameter.default, field.name)
                _add_setting(
                    parser, f"{parameter.name}_{field.name}", field.type, default
                )
        else:
            _add_setting(
                parser, parameter.name, parameter.annotation, parameter.default
            )


def _add_setting(
    parser: argparse.ArgumentParser, name: str, arg_type: Any, default: Any
) -> None:
    options: dict[str, Any] = {
        "default": default,
        "help": f"{_ARGUMENT_HELP[name]} (%(default)s)",
    }
    if default is inspect.Parameter.empty:
        options = {"required": True, "help": _ARGUMENT_HELP[name]}
    if arg_type is bool:
        options["action"] = "store_true"
    elif get_origin(arg_type) is Literal:
        options["choices"] = get_args(arg_type)
    else:
        options["type"] = next(iter(get_args(arg_type)), arg_type)
        options["metavar"] = (
            "SECONDS" if name.endswith("_s") else "TEXT" if arg_type is str else "N"
        )
    parser.add_argument(f"--{name.replace('_', '-')}", **options)


def _resolve_argument(args: argparse.Namespace, parameter: inspect.Parameter) -> Any:
    if not dataclasses.is_dataclass(parameter.default):
        return getattr(args, parameter.name)
    fields = dataclasses.fields(parameter.default)
    values = {
        field.name: getattr(args, f"{parameter.name}_{field.name}") for field in fields
    }
    return dataclasses.replace(parameter.default, **values)


def _add_runner_options(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group("running")
    group.add_argument(
        "--output",
        required=True,
        help="folder for tables and checkpoints; use it again to resume",
    )
    group.add_argument(
        "--trigger-s",
        type=int,
        help="keep running, and look for new input at this interval",
    )
    group.add_argument(
        "--files-per-batch", type=int, help="the most files in one micro-batch"
    )
    group.add_argument(
        "--rows-per-step",
        type=int,
        default=ROWS_PER_STEP,
        help="the rows after which a job that follows the order of arrival commits (%(default)s)",
    )
    group.add_argument(
        "--text-input",
        action="store_true",
        help="log lines are text files, not a Parquet table",
    )


def _add_result_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--output", help="write all rows as Parquet to this new folder")
    parser.add_argument(
        "--rows", type=int, default=20, help="how many rows to print otherwise"
    )
