"""Funnels, revenue, retention and A/B tests on Spark."""

import argparse
import inspect
from collections.abc import Sequence
from dataclasses import replace
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from liftwise.operators.sql_reports import REPORTS_SCRIPT, run_script
from liftwise.plans.analysis import run_analysis
from liftwise.plans.dashboard import FILE_NAMES, Dashboard
from liftwise.plans.exports import export_tables
from liftwise.plans.raw_export import analyse_export
from liftwise.plans.single_analysis import run_single_analysis
from liftwise.plans.sql_script import publish_script
from liftwise.queries.catalog import QUERIES
from liftwise.session import build_session
from liftwise.sources import synthetic
from liftwise.sources.files import Folder
from liftwise.sources.inputs import InputFolder
from liftwise.sources.positions import read_raw_lines
from liftwise.sources.schemas import ANALYSIS_INPUTS
from liftwise.sources.versioned import Version, VersionedFolder
from liftwise.sources.warehouse import USERS_TABLE, Warehouse
from liftwise.streaming.catalog import JOBS, read_input_history, open_job


def _print_tables(version: Version) -> None:
    print(f"Published version {version.number}:")
    for name in sorted(version.tables):
        print(f"  {name:24} {' '.join(version.paths(name)) or '(no rows)'}")


def _output_result(result: DataFrame, output_dir: str | None) -> None:
    if output_dir is None:
        result.show(50, truncate=40)
        return
    with VersionedFolder(result.sparkSession, output_dir).next_version() as draft:
        draft.replace("result", result)
    _print_tables(draft)


def _run_generate(spark: SparkSession, options: argparse.Namespace) -> None:
    scenario = replace(synthetic.CHECKOUT_TEST, seed=options.seed)
    tables = synthetic.generate_dataset(spark, options.users, scenario)
    _print_tables(export_tables(tables, VersionedFolder(spark, options.output)))


def _run_analyse(spark: SparkSession, options: argparse.Namespace) -> None:
    if options.validate:
        inputs = InputFolder(spark, options.input)
        raw_tables = {
            name: read_raw_lines(spark, inputs.path(name)) for name in ANALYSIS_INPUTS
        }
        version = analyse_export(raw_tables, VersionedFolder(spark, options.output))
    else:
        version = run_analysis(spark, options.input, options.output, options.multiline)
    _print_tables(version)
    print("", *(row.value for row in version.read("findings").collect()), sep="\n")


def _run_dashboard(spark: SparkSession, options: argparse.Namespace) -> None:
    dashboard = Dashboard(spark, options.output)
    dashboard.refresh(**InputFolder(spark, options.input, options.multiline).tables())
    print(*(f"{dashboard.folder}/{name}" for name in FILE_NAMES.values()), sep="\n")


def _run_superseded(spark: SparkSession, options: argparse.Namespace) -> None:
    for path in VersionedFolder(spark, options.output).superseded():
        print(path)


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    if Folder(spark, options.tables).contains(f"{USERS_TABLE}.parquet"):
        result = QUERIES[options.name](spark, options.tables)
    else:
        result = run_single_analysis(
            spark, options.tables, options.name, options.multiline
        )
    _output_result(result, options.output)


def _sql(spark: SparkSession, options: argparse.Namespace) -> None:
    script = options.file.read_text(encoding="utf-8")
    tables = InputFolder(spark, options.input, options.multiline).tables()
    if options.output:
        _print_tables(
            publish_script(script, tables, VersionedFolder(spark, options.output))
        )
    else:
        run_script(
            spark, script, tables, lambda _, result: _output_result(result, None)
        )


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    warehouse = Warehouse(spark, options.tables)
    job = open_job(options.job, warehouse, options.folder)
    _output_result(
        job.backfill(*read_input_history(job, warehouse), batches=options.batches), None
    )
    if options.every:
        job.start(processingTime=options.every).awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="liftwise", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    input_help = "folder with users, events and payments as CSV or Parquet"

    generate = commands.add_parser(
        "generate", help="write a seeded stand-in dataset as CSV"
    )
    generate.add_argument("output", help="folder to publish the dataset in")
    generate.add_argument("--users", type=int, default=synthetic.DEFAULT_USERS)
    generate.add_argument("--seed", type=int, default=synthetic.CHECKOUT_TEST.seed)
    generate.set_defaults(run=_run_generate)

    analyse = commands.add_parser("analyse", help="run the whole analysis")
    analyse.add_argument("input", help=input_help)
    analyse.add_argument("output", help="folder to publish the results in")
    read_mode_group = analyse.add_mutually_exclusive_group()
    read_mode_group.add_argument(
        "--validate", action="store_true", help="quarantine damaged and repeated lines"
    )
    analyse.set_defaults(run=_run_analyse)

    dashboard = commands.add_parser(
        "dashboard", help="keep the five results at fixed paths"
    )
    dashboard.add_argument("input", help=input_help)
    dashboard.add_argument("output", help="folder that the dashboard reads")
    dashboard.set_defaults(run=_run_dashboard)

    superseded = commands.add_parser(
        "superseded", help="list replaced and half-written output"
    )
    superseded.add_argument("output", help="folder that results were published in")
    superseded.set_defaults(run=_run_superseded)

    commands.add_parser("list", help="list the ready-made queries")
    commands.add_parser(
        "reports", help="print the funnel and segment reports as an SQL script"
    )

    query = commands.add_parser("query", help="run one ready-made query")
    query.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of `liftwise list`"
    )
    query.add_argument(
        "tables", help=f"warehouse or, for the main analyses, {input_help}"
    )
    query.set_defaults(run=_run_query)

    sql = commands.add_parser(
        "sql", help="run an SQL script over users, events and payments"
    )
    sql.add_argument(
        "file", type=Path, help="local file with statements, separated by ;"
    )
    sql.add_argument("input", help=input_help)
    sql.set_defaults(run=_sql)

    stream = commands.add_parser(
        "stream", help="backfill a streaming job, or resume it"
    )
    stream.add_argument("job", choices=JOBS)
    stream.add_argument("tables", help="folder with the warehouse tables")
    stream.add_argument(
        "folder", help="the job's own folder; new files go to landing/<input>"
    )
    stream.add_argument(
        "--batches", type=int, help="for the backfill; by default by its size"
    )
    stream.add_argument(
        "--every", metavar="INTERVAL", help="keep running, like '1 minute'"
    )
    stream.set_defaults(run=_run_stream)

    for command in (read_mode_group, dashboard, query, sql):
        command.add_argument(
            "--multiline",
            action="store_true",
            help="allow line breaks in quoted CSV values, at the price of a second pass",
        )
    for command in (query, sql):
        command.add_argument(
            "--output", help="publish the result here instead of showing it"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:31} {inspect.getdoc(query).splitlines()[0]}")
        return
    if options.command == "reports":
        print(REPORTS_SCRIPT, end="")
        return
    try:
        options.run(build_session(), options)
    except (FileExistsError, FileNotFoundError, ValueError) as error:
        parser.exit(1, f"liftwise: {error}\n")
