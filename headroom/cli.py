"""Command-line interface: `headroom list`, `headroom run JOB... DATA` and `headroom month-end`."""

from __future__ import annotations

import argparse
import inspect
import json
from collections import ChainMap
from collections.abc import Callable, Iterable, Sequence
from datetime import date
from itertools import groupby

from pyspark.errors import AnalysisException
from pyspark.sql.functions import col

from headroom.jobs import all_jobs
from headroom.operators.limits import limit_summary
from headroom.plans.reporting.report import save_exposure_report
from headroom.rules import DEFAULT_RULES, Rules
from headroom.session import build_session
from headroom.sources.layouts import STATEMENT_KINDS
from headroom.sources.stored import PARQUET, StoredTable, delimited_text
from headroom.sources.tables import Shared
from headroom.sources.text_files import read_statement

# Accepted value types for a job option, keyed by the type of its default.
_ACCEPTED_TYPES = {bool: bool, int: int, float: int | float, tuple: list, str: str}


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(argv)
    try:
        options.command(options)
    except (ValueError, FileNotFoundError, AnalysisException) as exc:
        parser.exit(1, f"\nheadroom: {exc}\n")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="headroom", description="Credit-limit and exposure analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser(
        "list", help="name the jobs and say what each does"
    ).set_defaults(command=_list_jobs)

    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--rules", help="TOML file of the rules that differ from the built-in ones"
    )
    common.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="how many result rows to print",
    )

    run = subparsers.add_parser(
        "run", parents=[common], help="run jobs on a folder of Parquet tables"
    )
    run.add_argument(
        "jobs",
        nargs="+",
        metavar="job",
        help="several share their common work, each in a subfolder",
    )
    run.add_argument(
        "data", help="folder that holds limit_statement.parquet and the other tables"
    )
    run.add_argument(
        "--output", help="folder for the tables that the job keeps, if it keeps any"
    )
    run.add_argument(
        "--result", help="new folder to write the job's result to, as Parquet"
    )
    run.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="another option of the job",
    )
    run.set_defaults(command=_run_jobs)

    month_end = subparsers.add_parser(
        "month-end", parents=[common], help="summary and report from seven text files"
    )
    for kind in STATEMENT_KINDS:
        month_end.add_argument(
            f"--{kind}",
            required=True,
            nargs="+",
            metavar="PATH",
            help=f"the {kind} statement",
        )
    month_end.add_argument(
        "--extract-date", required=True, type=date.fromisoformat, metavar="YYYY-MM-DD"
    )
    month_end.add_argument("--delimiter", default="$")
    month_end.add_argument(
        "--multi-line", action="store_true", help="quoted fields may hold line breaks"
    )
    month_end.add_argument(
        "--output", required=True, help="folder for limit_summary and exposure_report"
    )
    month_end.add_argument(
        "--format", choices=["parquet", "csv"], default="parquet", help="of the report"
    )
    month_end.set_defaults(command=_month_end)
    return parser


def _list_jobs(options: argparse.Namespace) -> None:
    for package, jobs in groupby(
        all_jobs().values(), lambda job: job.__module__.split(".")[-2]
    ):
        print(package)
        for job in jobs:
            print(f"  {job.__name__:<32}{inspect.getdoc(job).splitlines()[0]}")


def _run_jobs(options: argparse.Namespace) -> None:
    if unknown_jobs := [name for name in options.jobs if name not in all_jobs()]:
        raise ValueError(
            f"there is no job {unknown_jobs[0]}; `headroom list` names them all"
        )
    jobs = {name: all_jobs()[name] for name in options.jobs}
    settings = dict(_parse_setting(text) for text in options.set)
    if options.output:
        settings["output"] = options.output
    if options.rules:
        settings["rules"] = Rules.from_toml(options.rules)
    _check_settings(jobs.values(), settings)

    spark = build_session()
    has_multiple_jobs = len(jobs) > 1
    data = Shared(options.data) if has_multiple_jobs else options.data
    for name, job in jobs.items():
        subfolder = f"/{name}" if has_multiple_jobs else ""
        job_kwargs = {
            option: value
            for option, value in settings.items()
            if option in _options_of(job)
        }
        if "output" in job_kwargs:
            job_kwargs["output"] += subfolder
        result_df = job(spark, data, **job_kwargs)
        if options.result:
            result_df.write.parquet(options.result + subfolder)
            result_df = spark.read.parquet(options.result + subfolder)
        print(name)
        result_df.show(options.show, truncate=False)


def _options_of(job: Callable) -> dict[str, object]:
    return job.__kwdefaults__ or {}


def _parse_setting(text: str) -> tuple[str, object]:
    """Parse `NAME=VALUE`, decoding the value as JSON (e.g. a number or list) and falling back to a plain string."""
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _check_settings(jobs: Iterable[Callable], settings: dict[str, object]) -> None:
    defaults = ChainMap(*map(_options_of, jobs))
    for name, value in settings.items():
        if name not in defaults:
            raise ValueError(
                f"there is no option {name} here; the options are: {', '.join(defaults) or 'none'}"
            )
        if not isinstance(value, _ACCEPTED_TYPES.get(type(defaults[name]), object)):
            raise ValueError(
                f"{name} must be given like {json.dumps(defaults[name])}, not as {value!r}"
            )


def _month_end(options: argparse.Namespace) -> None:
    rules = Rules.from_toml(options.rules) if options.rules else DEFAULT_RULES
    spark, day = build_session(), options.extract_date
    # Validate every header before writing any output.
    statements = {
        kind: read_statement(
            spark,
            getattr(options, kind),
            kind,
            options.delimiter,
            day,
            multi_line=options.multi_line,
        )
        for kind in STATEMENT_KINDS
    }
    summary_table = StoredTable(spark, f"{options.output}/limit_summary")
    summary_table.replace_partitions(
        limit_summary(statements["limit"], rules), covering=[day]
    )
    report_df = save_exposure_report(
        summary_table.read(only=[day]),
        statements,
        f"{options.output}/exposure_report",
        rules=rules,
        file_format=delimited_text(",") if options.format == "csv" else PARQUET,
        covering=[day],
    )
    report_df.where(col("extract_date") == day).show(options.show, truncate=False)
