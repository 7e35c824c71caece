"""Command-line interface. See ``python -m rollbook --help``."""

from __future__ import annotations

import argparse
import inspect
import json
import sys
from collections.abc import Callable, Sequence
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame

from rollbook.errors import RollbookError, UnknownSettingError
from rollbook.incremental.download_stays import sync_folder
from rollbook.incremental.scheduled_runs import run_at, run_on_new_mail
from rollbook.jobs import JOBS, JOBS_BY_TOPIC, STATEFUL_JOBS
from rollbook.operators.courses import lookup_config
from rollbook.plans.course_imports import import_course_folders
from rollbook.plans.export_store import with_collected_exports
from rollbook.plans.imports import import_downloads, import_mail, import_sheets
from rollbook.plans.outputs import Outputs
from rollbook.plans.records import Records
from rollbook.plans.reporting_run import Mode, run_reporting
from rollbook.plans.workbook_imports import import_workbooks
from rollbook.rules import DEFAULT_RULES, Rules
from rollbook.session import build_session
from rollbook.sinks.snapshots import log_folder, overwrite_table
from rollbook.sources.sheets import read_course_config, read_routing_matrix
from rollbook.sources.tables import Tables

_IMPORTERS = {
    "sheets": import_sheets,
    "courses": import_course_folders,
    "workbooks": import_workbooks,
    "mail": import_mail,
    "downloads": import_downloads,
    "listing": sync_folder,
}
# Tables where importers that validate headers record their rejected inputs.
_QUARANTINE_TABLES = {"courses": "rejected_files", "workbooks": "rejected_tabs"}
_PREVIEW_ROWS = 50


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    arguments = _build_parser().parse_args(argv)
    try:
        arguments.command(arguments)
    except RollbookError as error:
        print(error, file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    tables_parser = argparse.ArgumentParser(add_help=False)
    tables_parser.add_argument(
        "--tables", required=True, help="the folder of the input tables"
    )
    tables_parser.add_argument(
        "--rules",
        type=Path,
        help="a JSON file with the rules that differ from the defaults",
    )

    inputs_parser = argparse.ArgumentParser(add_help=False, parents=[tables_parser])
    inputs_parser.add_argument("--course", help="handle only this course")
    inputs_parser.add_argument(
        "--version",
        type=int,
        help="read the imported tables as they were after this commit",
    )
    inputs_parser.add_argument(
        "--config", help="a CSV sheet to use instead of the table course_config"
    )
    inputs_parser.add_argument(
        "--routing", help="a CSV sheet to use instead of the table group_routing"
    )

    parser = argparse.ArgumentParser(
        prog="rollbook", description="Reporting on online courses with Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    run_parser = subparsers.add_parser(
        "run", parents=[inputs_parser], help="build, publish and deliver all reports"
    )
    run_parser.add_argument(
        "--output", required=True, help="the folder for everything that is published"
    )
    mode_group = run_parser.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--at",
        type=datetime.fromisoformat,
        metavar="TIME",
        help="a scheduled run, which takes only the mail and the workbook rows that came before this time",
    )
    mode_group.add_argument(
        "--mode",
        choices=[mode.value for mode in Mode],
        default=Mode.MAIL.value,
        help="start from the stored exports, from the unhandled mail (the default), or by planning export requests",
    )
    run_parser.set_defaults(command=_run)

    job_parser = subparsers.add_parser(
        "job",
        parents=[inputs_parser],
        help="run one job and save its result as results/NAME",
    )
    job_parser.add_argument("name", choices=JOBS, metavar="NAME")
    job_parser.add_argument(
        "--output",
        required=True,
        help="the folder for the result and for what the job stores",
    )
    job_parser.add_argument(
        "--options",
        type=json.loads,
        default={},
        help="""the job's own parameters as JSON, like {"train": false}""",
    )
    job_parser.set_defaults(command=_job)

    import_parser = subparsers.add_parser(
        "import",
        parents=[tables_parser],
        help="turn a folder of files into input tables",
    )
    import_parser.add_argument("kind", choices=_IMPORTERS)
    import_parser.add_argument("folder")
    import_parser.add_argument(
        "--course", help="of the course folders, import only this one"
    )
    import_parser.set_defaults(command=_import)

    subparsers.add_parser(
        "course", parents=[inputs_parser], help="show one course's settings"
    ).set_defaults(command=_course)
    subparsers.add_parser("list", help="list the jobs").set_defaults(command=_list)
    return parser


def _run(arguments: argparse.Namespace) -> None:
    records = _load_records(arguments)
    mode = Mode(arguments.mode)
    run_args = records.spark, records, arguments.output
    if arguments.at:
        _show_preview(run_at(*run_args, arguments.at))
    elif mode is Mode.STORED:
        _show_preview(run_reporting(*run_args, mode, all_columns=True).outcomes)
    else:
        _show_preview(
            run_on_new_mail(*run_args, plan_requests=mode is Mode.REQUESTS).outcomes
        )


def _job(arguments: argparse.Namespace) -> None:
    records = _load_records(arguments)
    job = JOBS[arguments.name]
    unknown_options = arguments.options.keys() - _filter_job_options(
        job, **arguments.options
    )
    if unknown_options:
        raise UnknownSettingError(
            f"{arguments.name} has no option named {', '.join(map(repr, sorted(unknown_options)))}."
        )
    options = _filter_job_options(job, output_dir=arguments.output) | arguments.options
    if job not in STATEFUL_JOBS:
        records = with_collected_exports(
            records, Outputs.under(records.spark, arguments.output), all_columns=True
        )
    result_path = f"{arguments.output}/results/{arguments.name}"
    overwrite_table(job(records.spark, records, **options), result_path)
    _show_preview(records.spark.read.parquet(result_path))


def _import(arguments: argparse.Namespace) -> None:
    spark = build_session()
    importer = _IMPORTERS[arguments.kind]
    options = _filter_job_options(
        importer, rules=_rules(arguments), course=arguments.course
    )
    if arguments.course and "course" not in options:
        raise UnknownSettingError(
            f"The import of {arguments.kind} has no option named 'course'."
        )
    _show_preview(importer(spark, arguments.folder, arguments.tables, **options))
    if arguments.kind in _QUARANTINE_TABLES:
        quarantine_path = f"{arguments.tables}/{_QUARANTINE_TABLES[arguments.kind]}"
        rejected_df = spark.read.parquet(log_folder(quarantine_path, arguments.course))
        if not rejected_df.isEmpty():
            print("These inputs were not imported:")
            rejected_df.show(_PREVIEW_ROWS, truncate=False)


def _course(arguments: argparse.Namespace) -> None:
    records = _load_records(arguments).checked("course_config", "course_catalog")
    for name, value in lookup_config(records.settings, records.course).asDict().items():
        print(f"{name}: {value}")


def _list(_: argparse.Namespace) -> None:
    for topic, jobs in JOBS_BY_TOPIC.items():
        print(topic)
        for job in jobs:
            print(f"  {job.__name__:28}{job.__doc__.splitlines()[0]}")


def _load_records(arguments: argparse.Namespace) -> Records:
    spark = build_session()
    tables = Tables(spark, arguments.tables, version=arguments.version)
    if arguments.config:
        tables = tables.using(course_config=read_course_config(spark, arguments.config))
    if arguments.routing:
        tables = tables.using(
            group_routing=read_routing_matrix(spark, arguments.routing)
        )
    return Records(tables, _rules(arguments), arguments.course)


def _rules(arguments: argparse.Namespace) -> Rules:
    return (
        Rules.from_json(arguments.rules.read_text(encoding="utf-8"))
        if arguments.rules
        else DEFAULT_RULES
    )


def _filter_job_options(job: Callable, **options: object) -> dict[str, object]:
    return {
        name: value
        for name, value in options.items()
        if name in inspect.signature(job).parameters
    }


def _show_preview(df: DataFrame) -> None:
    df.show(_PREVIEW_ROWS, truncate=40)
