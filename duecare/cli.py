"""Command-line interface. Run with ``python -m duecare <command>`` or through ``spark-submit``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime, timezone
from pkgutil import resolve_name

from pyspark.sql import DataFrame, SparkSession

from duecare.delivery.dispatch import Pacing
from duecare.plans import (
    cohort,
    delivery,
    ingest,
    learning,
    messaging,
    records,
    streams,
)
from duecare.session import build_session
from duecare.settings import RunSettings
from duecare.sources import exports
from duecare.sources.campaigns import get_campaign_settings
from duecare.sources.report import export_csv, export_sheet
from duecare.sources.stored import SnapshotTable
from duecare.sources.tables import read_table

_PLAN_MODULES = (cohort, delivery, ingest, records, messaging, streams, learning)

# String parsers for job parameters, keyed by type annotation.
_OPTION_PARSERS = {"int": int, "float": float, "str": str, "date": date.fromisoformat}


def get_available_plans() -> dict[str, Callable[..., DataFrame]]:
    """Return the built-in jobs, keyed by name."""
    return {
        name: function
        for module in _PLAN_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and function.__annotations__["return"] == "DataFrame"
        and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("duecare").setLevel(logging.INFO)
    arguments.command(arguments)


def _build_parser() -> argparse.ArgumentParser:
    campaign_parser = argparse.ArgumentParser(add_help=False)
    campaign_parser.add_argument(
        "--data", required=True, help="the folder of the input tables"
    )
    campaign_parser.add_argument(
        "--template", default="tpl-anc", help="a row of the campaigns table"
    )
    campaign_parser.add_argument(
        "--run-at",
        type=datetime.fromisoformat,
        help="an ISO time with offset; default: now",
    )
    campaign_parser.add_argument(
        "--channel", dest="channel_id", help="instead of the campaign's"
    )
    campaign_parser.add_argument(
        "--lookback-weeks", type=int, help="instead of the campaign's"
    )
    campaign_parser.add_argument(
        "--lead-days", type=int, help="instead of the campaign's"
    )
    campaign_parser.add_argument(
        "--strict", action="store_true", help="fail on unreadable dates and ages"
    )

    parser = argparse.ArgumentParser(
        prog="duecare", description="Antenatal visit reminders."
    )
    subparsers = parser.add_subparsers(required=True)

    remind_parser = subparsers.add_parser(
        "remind", parents=[campaign_parser], help="run the daily job"
    )
    remind_parser.add_argument(
        "--store", required=True, help="the folder of the job's ledger and report"
    )
    remind_parser.add_argument(
        "--conditions", metavar="TABLE", help="read what 'load' wrote instead"
    )
    remind_parser.add_argument(
        "--requests-per-task",
        type=int,
        default=Pacing.requests_per_task,
        help="the most sends that one lost task repeats",
    )
    remind_parser.add_argument(
        "--concurrency", type=int, help="the most tasks that send at once"
    )
    remind_parser.add_argument(
        "--live",
        metavar="MODULE:SENDER",
        type=resolve_name,
        help="really send, through this function; without it the job runs in test mode",
    )
    remind_parser.set_defaults(command=_remind)

    sheet_parser = subparsers.add_parser(
        "sheet", help="publish the whole report as CSV"
    )
    sheet_parser.add_argument(
        "--data", required=True, help="the folder of the input tables"
    )
    sheet_parser.add_argument(
        "--store", required=True, help="the folder of the job's ledger and report"
    )
    sheet_parser.set_defaults(command=_sheet)

    load_parser = subparsers.add_parser(
        "load", help="load one of the warehouse's exports"
    )
    load_parser.add_argument("kind", choices=["observations", "conditions"])
    load_parser.add_argument("export", help="the export's Parquet folder")
    load_parser.add_argument("table", help="the folder of the table to write")
    load_parser.set_defaults(command=_load)

    plan_parser = subparsers.add_parser(
        "plan", parents=[campaign_parser], help="run a ready-made job"
    )
    plan_parser.add_argument("name", choices=get_available_plans(), metavar="NAME")
    plan_parser.add_argument(
        "--store", help="the daily job's folder: read its records, store beside them"
    )
    plan_parser.add_argument(
        "--out", help="write the result to this new folder instead of showing it"
    )
    plan_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job",
    )
    plan_parser.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    plan_parser.add_argument(
        "--explain", action="store_true", help="print the result's physical plan"
    )
    plan_parser.set_defaults(command=_plan)

    subparsers.add_parser("plans", help="list the ready-made jobs").set_defaults(
        command=_list_plans
    )
    return parser


def _build_settings(
    spark: SparkSession, arguments: argparse.Namespace, **overrides: object
) -> RunSettings:
    option_names = ("channel_id", "lookback_weeks", "lead_days", "strict")
    cli_options = {name: getattr(arguments, name) for name in option_names}
    campaigns = read_table(spark, arguments.data, "campaigns")
    run_at = arguments.run_at or datetime.now(timezone.utc)
    return get_campaign_settings(
        campaigns, arguments.template, run_at, **cli_options, **overrides
    )


def _remind(arguments: argparse.Namespace) -> None:
    spark = build_session()
    settings = _build_settings(spark, arguments, testing=arguments.live is None)
    observations = read_table(spark, arguments.data, "observations")
    if conditions_path := arguments.conditions:
        conditions = SnapshotTable(spark, conditions_path).read()
    else:
        conditions = read_table(spark, arguments.data, "conditions")
    dispatch_config = Pacing(arguments.requests_per_task, arguments.concurrency)
    job = delivery.open_job(spark, arguments.data, arguments.store, dispatch_config)
    result = job.run(observations, conditions, settings, arguments.live)
    print(
        f"{result.handled} patients handled{' in test mode' if settings.testing else ''}"
    )


def _sheet(arguments: argparse.Namespace) -> None:
    report = read_table(
        build_session(), f"{arguments.store},{arguments.data}", "report_sheet"
    )
    print(f"{export_sheet(report, f'{arguments.store}/sheet').count()} rows published")


def _load(arguments: argparse.Namespace) -> None:
    spark = build_session()
    if arguments.kind == "observations":
        loaded_df, quarantine_df = exports.load_observations(
            spark, arguments.export, arguments.table
        )
        print(f"{loaded_df.count()} rows loaded, {quarantine_df.count()} quarantined")
    else:
        loaded_df = exports.load_conditions(spark, arguments.export, arguments.table)
        print(
            f"{loaded_df.count()} rows loaded, {loaded_df.dropna(subset='problem').count()} marked"
        )


def _plan(arguments: argparse.Namespace) -> None:
    spark = build_session()
    plan = get_available_plans()[arguments.name]
    parameters = inspect.signature(plan).parameters
    options = dict(_parse_option(text, parameters) for text in arguments.set)
    if "settings" in parameters:
        testing = parameters["settings"].default.testing
        options["settings"] = _build_settings(spark, arguments, testing=testing)
    if "out_dir" in parameters and arguments.store:
        # Use a separate directory so a simulated run can never write to the live job's ledger.
        options["out_dir"] = f"{arguments.store}/{arguments.name}/{arguments.template}"
    data_dir = (
        f"{arguments.store},{arguments.data}" if arguments.store else arguments.data
    )
    result = plan(spark, data_dir, **options)

    if arguments.explain:
        result.explain("formatted")
    elif not arguments.out:
        result.show(truncate=40)
    elif arguments.format == "csv":
        export_csv(result, arguments.out)
    else:
        result.write.parquet(arguments.out)


def _parse_option(
    text: str, parameters: Mapping[str, inspect.Parameter]
) -> tuple[str, object]:
    types = {
        name: value.annotation.removesuffix(" | None")
        for name, value in parameters.items()
    }
    allowed_names = [
        name
        for name in types
        if types[name] in _OPTION_PARSERS and not name.endswith("_dir")
    ]
    name, _, value = text.partition("=")
    if name not in allowed_names:
        raise SystemExit(f"this job has no parameter {name!r}; it has {allowed_names}")
    return name, _OPTION_PARSERS[types[name]](value)


def _list_plans(_arguments: argparse.Namespace) -> None:
    for name, plan in get_available_plans().items():
        print(f"{name}: {plan.__doc__.splitlines()[0]}")
