"""Command-line interface to reconcile CSV files, run jobs, and inspect or export stored tables."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import replace

from crossfoot.jobs import JOBS, has_parameter
from crossfoot.operators.reports import sort_report
from crossfoot.operators.serving import read_request_rows
from crossfoot.plans.uploads import reconcile_files
from crossfoot.rules import CORRECTED, STANDARD, TOLERANCE, Rules
from crossfoot.session import build_session
from crossfoot.sources.csv_files import write_csv
from crossfoot.sources.store import Store
from crossfoot.streaming.runner import AVAILABLE_NOW, TriggerConfig

_RULE_SETS = {"standard": STANDARD, "corrected": CORRECTED}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("crossfoot").setLevel(logging.INFO)
    arguments.action(arguments)


def _list_jobs(arguments: argparse.Namespace) -> None:
    if arguments.job:
        print(inspect.getdoc(JOBS[arguments.job]))
        return
    width = max(map(len, JOBS))
    summaries = {
        name: inspect.getdoc(job).splitlines()[0] for name, job in JOBS.items()
    }
    print(
        "\n".join(f"{name:{width}}  {summary}" for name, summary in summaries.items())
    )


def _run_reconciliation(arguments: argparse.Namespace) -> None:
    paths = arguments.register, arguments.portal, arguments.output
    log_df = reconcile_files(
        build_session(), *paths, arguments.request_id, _build_rules(arguments)
    )
    for status, request_count in (
        log_df.groupBy("status").count().orderBy("status").collect()
    ):
        print(f"{status}: {request_count}")


def _run_job(arguments: argparse.Namespace) -> None:
    job, options = JOBS[arguments.job], {}
    if (
        trigger := TriggerConfig(arguments.files_per_batch, arguments.every)
    ) != AVAILABLE_NOW:
        options["pace"] = trigger
    if (rules := _build_rules(arguments)) != STANDARD:
        options["rules"] = rules
    for option in options:
        if not has_parameter(job, option):
            raise SystemExit(f"the {option} of {arguments.job} cannot be changed")

    spark = build_session(f"crossfoot {arguments.job}")
    if has_parameter(job, "output_dir"):
        job(spark, arguments.data, arguments.output, **options)
    else:
        Store(spark, arguments.output).publish(
            arguments.job, job(spark, arguments.data, **options)
        )
    print("tables:", ", ".join(Store(spark, arguments.output).tables))


def _list_folders(arguments: argparse.Namespace) -> None:
    store = Store(build_session(), arguments.output)
    for table in arguments.table or store.tables:
        for folder in store.folders(table):
            print(f"{table}\t{folder}")
        for folder in store.patches(table):
            print(f"{table} (patch; run 'compact' to fold it in)\t{folder}")


def _compact(arguments: argparse.Namespace) -> None:
    store = Store(build_session(), arguments.output)
    for table in store.tables:
        store.compact(table)


def _list_superseded(arguments: argparse.Namespace) -> None:
    for folder in Store(build_session(), arguments.output).superseded_folders():
        print(folder)


def _export_tables(arguments: argparse.Namespace) -> None:
    store = Store(build_session(), arguments.output)
    for table in arguments.table or store.tables:
        if arguments.request_id is None:
            df = store.read(table)
        else:
            df = read_request_rows(store, table, arguments.request_id)
        write_csv(sort_report(table, df), f"{arguments.to}/{table}")


def _build_rules(arguments: argparse.Namespace) -> Rules:
    overrides = {
        name: getattr(arguments, name) for name in ("tolerance", "further_date_forms")
    }
    return replace(_RULE_SETS[arguments.rules], **overrides)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="crossfoot", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--output", required=True, help="the folder that holds the result tables"
    )
    rules_parser = argparse.ArgumentParser(add_help=False, parents=[output_parser])
    rules_parser.add_argument("--rules", choices=_RULE_SETS, default="standard")
    rules_parser.add_argument("--tolerance", type=int, default=TOLERANCE)
    rules_parser.add_argument(
        "--further-date-forms", action="store_true", help="such as 15.06.2018"
    )

    command = commands.add_parser("jobs", help="list the jobs, or describe one")
    command.add_argument("job", nargs="?", choices=JOBS, metavar="job")
    command.set_defaults(action=_list_jobs)

    command = commands.add_parser(
        "reconcile", parents=[rules_parser], help="reconcile CSV files"
    )
    command.add_argument(
        "--register", required=True, help="register files, named <request id>.csv"
    )
    command.add_argument("--portal", required=True, help="portal files, named likewise")
    command.add_argument(
        "--request-id", type=int, help="the id for two single files of any name"
    )
    command.set_defaults(action=_run_reconciliation)

    command = commands.add_parser(
        "run", parents=[rules_parser], help="run a job on the input tables"
    )
    command.add_argument(
        "job", choices=JOBS, metavar="job", help="see the command 'jobs'"
    )
    command.add_argument(
        "--data", required=True, help="the folder that holds the input tables"
    )
    command.add_argument(
        "--every", help="keep a stream running, such as every '5 minutes'"
    )
    command.add_argument(
        "--files-per-batch", type=int, help="the most files in a stream's batch"
    )
    command.set_defaults(action=_run_job)

    command = commands.add_parser(
        "folders", parents=[output_parser], help="list the current folders"
    )
    command.add_argument("table", nargs="*", help="by default all tables")
    command.set_defaults(action=_list_folders)

    command = commands.add_parser(
        "compact", parents=[output_parser], help="merge appended folders"
    )
    command.set_defaults(action=_compact)

    command = commands.add_parser(
        "superseded", parents=[output_parser], help="list unused folders"
    )
    command.set_defaults(action=_list_superseded)

    command = commands.add_parser(
        "export", parents=[output_parser], help="write stored tables as CSV"
    )
    command.add_argument("table", nargs="*", help="by default all tables")
    command.add_argument(
        "--to", required=True, help="where to make a new folder for each table"
    )
    command.add_argument("--request-id", type=int, help="only this request's rows")
    command.set_defaults(action=_export_tables)
    return parser
