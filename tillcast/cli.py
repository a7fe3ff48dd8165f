"""Command-line interface: ``python -m tillcast JOB DATA_DIR [options]``.

Each job's options are derived from the keyword-only parameters of its function.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Iterator, Sequence
from datetime import date, datetime
from functools import partial
from importlib import import_module

from pyspark.sql import DataFrame

from tillcast import plans, streaming
from tillcast.plans.arima import report_models
from tillcast.plans.competition import forecast_from_database
from tillcast.plans.imports import (
    TABLES_WITH_LINE_BREAKS,
    TILL_HEADERS,
    import_csv_tables,
)
from tillcast.session import build_session
from tillcast.sources.database import Database
from tillcast.streaming.runner import Pace
from tillcast.timeline import DEFAULT_TIMELINE, Timeline


def _find_jobs() -> Iterator[tuple[str, Callable[..., DataFrame]]]:
    """Discover public functions that take ``(spark, data_dir)`` in ``plans`` and ``streaming``."""
    for package in (plans, streaming):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                import_module(module.name), inspect.isfunction
            ):
                has_job_signature = inspect.getfullargspec(function).args == [
                    "spark",
                    "data_dir",
                ]
                if has_job_signature and not name.startswith("_"):
                    yield name, function


JOBS = dict(sorted(_find_jobs()))


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, and show or save its result."""
    options = vars(_build_parser().parse_args(argv))
    run = options.pop("run")
    save_to = options.pop("save_to")
    logging.basicConfig()
    logging.getLogger("tillcast").setLevel(logging.INFO)
    result_df = run(**options)
    if save_to:
        result_df.write.parquet(save_to)
    else:
        result_df.show()


def _run_job(
    job: Callable[..., DataFrame], source: str | Database, **options
) -> DataFrame:
    if "last_month" in options:
        last_month, train_end, horizon = map(
            options.pop, ("last_month", "train_end", "horizon")
        )
        options["timeline"] = (
            Timeline.trained_through(train_end, horizon)
            if train_end
            else Timeline(last_month, horizon)
        )
    if "interval" in options:
        options["pace"] = Pace(options.pop("files_per_batch"), options.pop("interval"))
    return job(build_session(), source, **options)


def _import_csv(
    output_dir: str, line_breaks_in: Sequence[str], **csv_paths: str
) -> DataFrame:
    return import_csv_tables(
        build_session(),
        csv_paths,
        headers=TILL_HEADERS,
        line_breaks_in=line_breaks_in,
        output_dir=output_dir,
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillcast", description="Demand forecasting jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")

    def add_command(
        name: str, text: str, run: Callable[..., DataFrame]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=text.split("\n\n")[0].replace("%", "%%"), description=text
        )
        subparser.add_argument(
            "--save-to",
            help="write the result to this new folder instead of showing it",
        )
        subparser.set_defaults(run=run)
        return subparser

    def add_job(
        name: str, job: Callable[..., DataFrame], **source
    ) -> argparse.ArgumentParser:
        subparser = add_command(name, inspect.getdoc(job), partial(_run_job, job))
        subparser.add_argument("source", **source)
        for option, default in (job.__kwdefaults__ or {}).items():
            _add_option(subparser, option, default)
        return subparser

    import_parser = add_command(
        "import_csv", "Build a data folder from the tills' CSV exports.", _import_csv
    )
    for table, header in TILL_HEADERS.items():
        import_parser.add_argument(
            table, help=f"a CSV file or folder with the header {','.join(header)}"
        )
    import_parser.add_argument(
        "--output-dir", required=True, help="the data folder to build"
    )
    import_parser.add_argument(
        "--line-breaks-in",
        nargs="*",
        default=TABLES_WITH_LINE_BREAKS,
        choices=TILL_HEADERS,
        help="the tables whose quoted fields may span lines; each of their files is read by one task",
    )
    report_parser = add_job(
        "report_models",
        report_models,
        metavar="models_dir",
        help="the output of auto_arima",
    )
    report_parser.add_argument(
        "--horizon", type=int, default=DEFAULT_TIMELINE.horizon, metavar="MONTHS"
    )
    connection_kwargs = {
        "metavar": "connection",
        "help": "a JSON file with the url and the properties, such as user",
    }
    forecast_parser = add_job(
        "forecast_from_database",
        forecast_from_database,
        type=Database.from_file,
        **connection_kwargs,
    )
    forecast_parser.add_argument("--table", default="monthly_demand")
    for name, job in JOBS.items():
        add_job(
            name, job, metavar="data_dir", help="the folder that holds the input tables"
        )
    return parser


def _add_option(parser: argparse.ArgumentParser, name: str, default: object) -> None:
    flag = "--" + name.replace("_", "-")
    if isinstance(default, Timeline):
        end_month_group = parser.add_mutually_exclusive_group()
        end_month_group.add_argument(
            "--last-month", type=_month, default=default.last_month, metavar="YYYY-MM"
        )
        end_month_group.add_argument("--train-end", type=_month, metavar="YYYY-MM")
        parser.add_argument(
            "--horizon", type=int, default=default.horizon, metavar="MONTHS"
        )
    elif isinstance(default, Pace):
        parser.add_argument("--files-per-batch", type=int)
        parser.add_argument(
            "--interval", help="keep running and look for files this often"
        )
    elif isinstance(default, bool):
        parser.add_argument(flag, action="store_true")
    elif isinstance(default, tuple):
        parser.add_argument(
            flag,
            type=datetime.fromisoformat,
            nargs="*",
            default=default,
            metavar="MOMENT",
        )
    else:
        parser.add_argument(
            flag, type=str if default is None else type(default), default=default
        )


def _month(text: str) -> date:
    return date.fromisoformat(f"{text}-01")
