"""Command-line interface: ``python -m tiltyard <job> <data_dir> [options]``.

Each query and job is exposed as a subcommand, with its parameters as options.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from tiltyard.operators.decklists import Selection
from tiltyard.operators.rounds import OnMalformed
from tiltyard.plans import importing
from tiltyard.plans.archive import (
    cleaning,
    corrections,
    decks,
    heroes,
    players,
    results,
    tournaments,
)
from tiltyard.plans.crawl import (
    calendars,
    extraction,
    fetching,
    handouts,
    lists,
    monitoring,
    refreshing,
    reports,
)
from tiltyard.plans.models import deck_patterns, hero_ratings, player_ratings
from tiltyard.plans.sheets import hero_sheets, matchup_sheets
from tiltyard.sinks.formats import write_csv, write_json, write_parquet
from tiltyard.streaming import alerts, ingest, leaderboards

JOB_MODULES = (
    *(
        importing,
        fetching,
        monitoring,
        extraction,
        reports,
        handouts,
        refreshing,
        lists,
        calendars,
    ),
    *(hero_sheets, matchup_sheets),
    *(results, heroes, players, tournaments, decks, corrections, cleaning),
    *(player_ratings, hero_ratings, deck_patterns),
    *(ingest, leaderboards, alerts),
)
RESULT_WRITERS = {"parquet": write_parquet, "csv": write_csv, "json": write_json}

# argparse settings by parameter type. Parameters of other types are only available to Python callers.
_OPTION_KWARGS_BY_TYPE = {
    str: {},
    str | None: {},
    int: {"type": int},
    float: {"type": float},
    bool: {"action": "store_true"},
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    datetime | None: {"type": datetime.fromisoformat, "metavar": "YYYY-MM-DD[THH:MM]"},
    OnMalformed: {"type": OnMalformed, "choices": list(OnMalformed)},
    Selection: {"nargs": "+"},
}
_OPTION_HELP = {
    "output_dir": "folder for the job's files; give the same one again to resume",
    "site": "scheme and host of the coverage site",
    "as_of": "the day that counts as today",
    "empty_rounds": "stop reading a tournament after so many empty rounds in a row",
    "on_malformed": "what a result row without a name or a hero costs",
    "min_matches": "leave out what rests on fewer matches",
    "holdout_start": "learn from the matches before this day and test on the rest",
    "tournaments": "only these tournaments: titles for the archive, results links for the crawl",
    "heroes": "only these heroes",
    "own_cards": "the cards of an unfinished deck",
    "season": "only tournaments whose title ends in this text",
    "since": "when the refresh began, in UTC unless a zone is given; give it again to resume",
    "stale_before": "fetch again what was last fetched before this moment",
    "fetch": "first fetch the due rounds from the site",
    "ids_dir": "folder of the tournament ids; use the same one for every crawl",
    "every": "keep polling at this interval, such as '1 minute'",
}


def discover_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions with the signature ``(spark, data_dir, ...)``, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def build_parser(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="tiltyard", description="Run a job on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.partition("\n")[0], description=description
        )
        subparser.add_argument("data_dir", help="folder that holds the input tables")
        subparser.add_argument(
            "--result",
            help="new folder for the returned table; without it the first rows are shown",
        )
        subparser.add_argument(
            "--result-format", choices=RESULT_WRITERS, default="parquet"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            if parameter.annotation in _OPTION_KWARGS_BY_TYPE:
                _add_option(subparser, parameter)
    return parser


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    default = date.today() if parameter.name == "as_of" else parameter.default
    is_required = default is inspect.Parameter.empty
    help_suffix = "" if is_required or default is None else " (default: %(default)s)"
    subparser.add_argument(
        f"--{parameter.name.replace('_', '-')}",
        required=is_required,
        default=default,
        help=_OPTION_HELP.get(parameter.name, "") + help_suffix,
        **_OPTION_KWARGS_BY_TYPE[parameter.annotation],
    )


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    """Run one job in the Spark session configured by ``spark-submit``, or in a local session."""
    options = vars(build_parser(modules).parse_args(argv))
    job_name, result_path, result_format = (
        options.pop(key) for key in ("job", "result", "result_format")
    )
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = (
        SparkSession.builder.appName(f"tiltyard {job_name}")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    result_df = discover_jobs(modules)[job_name](spark, **options)
    if result_path:
        RESULT_WRITERS[result_format](result_df, result_path)
    else:
        result_df.show(truncate=60)
