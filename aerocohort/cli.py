"""The command line: run the stages of a study, or any single job."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import UTC, date, datetime
from pathlib import Path

from pyspark.sql import SparkSession

from aerocohort.jobs import discover_jobs, get_job_parameters, parse_argument
from aerocohort.plans.stages import STAGES, StudyPipeline
from aerocohort.session import build_session
from aerocohort.settings import DEFAULTS, FILTER_NAMES, Settings


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("aerocohort").setLevel(logging.INFO)
    arguments.command(arguments)


def _build_parser() -> argparse.ArgumentParser:
    study_parser = argparse.ArgumentParser(add_help=False)
    study_parser.add_argument(
        "--settings", type=Path, help="a JSON file, as `settings` prints it"
    )
    study_parser.add_argument("--pollutant")
    study_parser.add_argument(
        "--as-of", type=_day, help="ignore later readings; a date or `today`"
    )
    study_parser.add_argument(
        "--window-months", type=int, help="months between validation windows"
    )
    study_parser.add_argument(
        "--sampled-months", type=int, help="months in a validation window"
    )
    study_parser.add_argument("--window-count", type=int)
    study_parser.add_argument(
        "--filters", nargs="*", choices=FILTER_NAMES, dest="enabled"
    )
    study_parser.add_argument(
        "--countries", nargs="+", help="for the filter of that name"
    )
    study_parser.add_argument("--cities", nargs="+", help="for the filter of that name")

    cluster_parser = argparse.ArgumentParser(add_help=False)
    cluster_parser.add_argument(
        "--data", required=True, help="the input folder, or catalog:<schema>"
    )
    cluster_parser.add_argument(
        "--master", help="a Spark master, unless spark-submit sets one"
    )

    parser = argparse.ArgumentParser(prog="aerocohort", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    run_parser = subparsers.add_parser(
        "run", parents=[cluster_parser, study_parser], help="run the stages of a study"
    )
    run_parser.add_argument(
        "stage", nargs="?", choices=STAGES, default=STAGES[-1], help="the last to run"
    )
    run_parser.add_argument(
        "--output", required=True, help="the folder for the stored tables"
    )
    run_parser.add_argument(
        "--fresh", action="store_true", help="redo finished stages too"
    )
    run_parser.add_argument(
        "--pixel-store", help="the folder that the job store_imagery has filled"
    )
    run_parser.set_defaults(command=_run_stages)

    job_parser = subparsers.add_parser(
        "job", parents=[cluster_parser, study_parser], help="run one job"
    )
    job_parser.add_argument(
        "name", choices=discover_jobs(), metavar="name", help="see `jobs`"
    )
    job_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="lists and records as JSON",
    )
    job_parser.add_argument(
        "--result", help="a new folder for the result; without it, rows are shown"
    )
    job_parser.set_defaults(command=_run_job)

    jobs_parser = subparsers.add_parser(
        "jobs", help="list the jobs, or describe one and its parameters"
    )
    jobs_parser.add_argument("name", nargs="?", choices=discover_jobs(), metavar="name")
    jobs_parser.set_defaults(command=_describe_jobs)

    settings_parser = subparsers.add_parser(
        "settings", parents=[study_parser], help="print the settings as JSON"
    )
    settings_parser.set_defaults(
        command=lambda arguments: print(_load_settings(arguments).to_json())
    )
    return parser


def _day(text: str) -> date:
    return datetime.now(UTC).date() if text == "today" else date.fromisoformat(text)


def _load_settings(
    arguments: argparse.Namespace, defaults: Settings = DEFAULTS
) -> Settings:
    """Load the settings file, or the defaults if none is given, and apply CLI overrides."""

    def get_overrides(*names: str) -> dict:
        return {
            name: vars(arguments)[name]
            for name in names
            if vars(arguments)[name] is not None
        }

    settings = defaults
    if arguments.settings:
        settings = Settings.from_json(arguments.settings.read_text())
    if arguments.pollutant:
        settings = settings.for_pollutant(arguments.pollutant)
    filter_overrides = {
        name: tuple(items)
        for name, items in get_overrides("enabled", "countries", "cities").items()
    }
    settings = replace(settings, filters=replace(settings.filters, **filter_overrides))
    return settings.with_split(
        **get_overrides("as_of", "window_months", "sampled_months", "window_count")
    )


def _get_session(arguments: argparse.Namespace) -> SparkSession:
    return SparkSession.getActiveSession() or build_session(arguments.master)


def _run_stages(arguments: argparse.Namespace) -> None:
    settings = _load_settings(arguments)
    spark = _get_session(arguments)
    pixel_store = arguments.pixel_store
    pipeline = StudyPipeline(
        spark, arguments.data, settings, arguments.output, pixel_store=pixel_store
    )
    executed_stages = pipeline.run(arguments.stage, resume=not arguments.fresh)
    print(
        f"Stages run: {', '.join(executed_stages) or 'none'}. The tables are in {pipeline.folder}"
    )


def _run_job(arguments: argparse.Namespace) -> None:
    job = discover_jobs()[arguments.name]
    parameters = get_job_parameters(job)
    job_kwargs = {}
    for name, _, text in (option.partition("=") for option in arguments.set):
        if name not in parameters:
            raise SystemExit(
                f"Job {arguments.name} takes {list(parameters)}, not {name}"
            )
        try:
            job_kwargs[name] = parse_argument(text, parameters[name].annotation)
        except (TypeError, ValueError) as exc:
            raise SystemExit(f"Cannot read {name}: {exc}") from exc
    if "settings" in parameters:
        job_kwargs["settings"] = _load_settings(
            arguments, parameters["settings"].default
        )
    elif _load_settings(arguments) != DEFAULTS:
        raise SystemExit(f"Job {arguments.name} takes no study settings")
    result_df = job(_get_session(arguments), arguments.data, **job_kwargs)
    if arguments.result:
        result_df.write.parquet(arguments.result)
    else:
        result_df.show()


def _describe_jobs(arguments: argparse.Namespace) -> None:
    if arguments.name:
        job = discover_jobs()[arguments.name]
        print(inspect.getdoc(job), end="\n\n")
        for name, parameter in get_job_parameters(job).items():
            print(
                f"  {name} = {'see `settings`' if name == 'settings' else parameter.default}"
            )
    else:
        for name, job in discover_jobs().items():
            print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
