"""Export a folder of CSV and JSON files per tournament, for use in spreadsheets and scripts."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiltyard.functions.dates import DEFAULT_AS_OF
from tiltyard.functions.text import file_key
from tiltyard.functions.urls import DEFAULT_SITE
from tiltyard.operators import rounds
from tiltyard.operators.decklists import Selection
from tiltyard.plans.crawl.loading import (
    TOURNAMENT_KEY,
    load_until_cutoff,
    load_valid_tournaments,
)
from tiltyard.plans.crawl.result_tables import ResultTables, get_decklist_entries
from tiltyard.plans.run import JobRun
from tiltyard.sinks.headers import Layout
from tiltyard.sinks.named_files import RECORDS_PER_FILE, read_index, write_named_files

# Maximum title length that keeps the title plus its hash suffix under the 255-byte filename limit.
_TITLE_CHARS = 56
_PLAYING_ORDER = ("round_num", "row_idx", "side")


def tournament_files_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    site: str = DEFAULT_SITE,
    as_of: date = DEFAULT_AS_OF,
    tournaments: Selection = None,
    empty_rounds: int = rounds.DEFAULT_MAX_EMPTY_ROUNDS,
    records_per_file: int = RECORDS_PER_FILE,
) -> DataFrame:
    """Write a folder of result files with readable names for each listed tournament, or for a selected subset.

    Each folder in ``tournaments`` holds ``1_match_results.csv`` to ``5_player_details.csv``, ``decklists.csv``, and one
    JSON document ``tournament_data_<day>.json`` that is keyed by table. Matches are sorted in order of play, and other
    records by their serialized text. Files exceeding ``records_per_file`` are split into parts such as
    ``1_match_results.2.csv``. Tournaments without matches are skipped. Returns one row per file.
    """
    settings = {
        "site": site,
        "as_of": as_of,
        "tournaments": tournaments,
        "empty_rounds": empty_rounds,
    }
    with JobRun(
        spark,
        "tournament_files",
        data_dir,
        output_dir,
        records_per_file=records_per_file,
        **settings,
    ) as run:
        valid_tournaments = load_valid_tournaments(run, site)
        selected_tournaments = (
            valid_tournaments
            if tournaments is None
            else valid_tournaments.filter(
                F.col("tournament_url").isin(list(tournaments))
            )
        )
        matches, _ = load_until_cutoff(run, selected_tournaments, site, empty_rounds)
        folders = (
            matches.select(*TOURNAMENT_KEY)
            .distinct()
            .withColumn("folder", _build_folder_name())
        )
        table_layouts = ResultTables.of(run, matches, TOURNAMENT_KEY).layouts()
        tables = {
            name: _build_export_records(table, layout)
            for name, table, layout in table_layouts
        }
        decklist_entries = get_decklist_entries(matches)
        decklists = _build_export_records(
            decklist_entries,
            {
                name: name
                for name in decklist_entries.columns
                if name != "tournament_url"
            },
        )
        files = (
            tables | {"decklists": decklists},
            {f"tournament_data_{as_of:%Y%m%d}": tables},
        )
        path = run.write(
            "tournaments",
            lambda staging_dir: write_named_files(
                staging_dir, folders, *files, records_per_file
            ),
        )
    index = read_index(spark, path)
    return folders.join(index, "folder").select(*TOURNAMENT_KEY, *index.columns)


def _build_folder_name() -> Column:
    """Build a folder name from the sanitized title and a URL hash, so identical titles do not collide."""
    title = F.substring(file_key(F.col("tournament")), 1, _TITLE_CHARS)
    return F.concat_ws("-", title, F.substring(F.sha2("tournament_url", 256), 1, 24))


def _build_export_records(table: DataFrame, layout: Layout) -> DataFrame:
    record = F.struct(
        *(F.col(column).alias(header) for column, header in layout.items())
    )
    sort_key = F.array(*(name for name in _PLAYING_ORDER if name in table.columns))
    return table.select(
        _build_folder_name().alias("folder"),
        record.alias("record"),
        sort_key.alias("order"),
    )
