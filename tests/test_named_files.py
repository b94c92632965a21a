"""Test the named per-tournament output files by reading them back without Spark."""

import csv
import json
from pathlib import Path

from pyspark import TaskContext

from tests.support import plain
from tests.support.compare import stringify_rows, assert_same_rows, select_columns
from tests.support.tables import fetch, results_link, row_html, seat_html, write_tables
from tests.test_crawl_jobs import expected_result_tables
from tiltyard.plans.crawl.handouts import tournament_files_job
from tiltyard.sinks import named_files
from tiltyard.sinks.named_files import read_index, write_named_files

JSON_FILENAME = "tournament_data_20250701.json"


def read_csv_file(path: Path) -> list[dict]:
    with path.open(newline="", encoding="utf-8") as file:
        return list(csv.DictReader(file))


def test_writes_csv_and_json_files_per_tournament(spark, data_dir, tmp_path):
    all_matches = plain.matches_until_stop(data_dir, plain.valid_urls(data_dir), 3)
    index = tournament_files_job(spark, data_dir, tmp_path).collect()

    folders = {
        row.tournament_url: tmp_path / "tournaments" / row.folder for row in index
    }
    assert folders.keys() == {row["tournament_url"] for row in all_matches} and len(
        set(folders.values())
    ) == len(folders)
    file_sizes = {
        file: file.stat().st_size
        for folder in folders.values()
        for file in folder.iterdir()
    }
    assert {
        folders[row.tournament_url] / row.file: row.bytes for row in index
    } == file_sizes
    for key, matches in plain.group_by(all_matches, "tournament_url"):
        folder = folders[key["tournament_url"]]
        matches = sorted(matches, key=lambda row: (row["round_num"], row["row_idx"]))
        document = json.loads((folder / JSON_FILENAME).read_text("utf-8"))
        tables = expected_result_tables(matches)
        assert list(document) == list(tables)
        for name, rows in tables.items():
            expected = [
                {
                    header: value
                    for header, value in row.items()
                    if "Tournament" not in header
                }
                for row in rows
            ]
            assert_same_rows(document[name], expected)
            assert_same_rows(
                read_csv_file(folder / f"{name}.csv"), stringify_rows(expected)
            )
            if name in ("1_match_results", "5_player_details"):
                assert document[name] == expected and read_csv_file(
                    folder / f"{name}.csv"
                ) == stringify_rows(expected)
        expected_decklists = select_columns(
            plain.explode_sides(matches), "player hero decklist_url tournament"
        )
        actual_decklists = [
            tuple(row.values()) for row in read_csv_file(folder / "decklists.csv")
        ]
        assert sorted(actual_decklists) == sorted(
            {tuple(row.values()) for row in stringify_rows(expected_decklists)}
        )


def test_selected_tournament_with_only_draws_has_empty_hero_tables(spark, tmp_path):
    draw_html = row_html(seat_html('Ann "A", Jr', "Ash"), seat_html("Bob", ""))
    links = [results_link("ü" * 300), results_link("other")]
    pages = [fetch(i, f"{link}1/", draw_html) for i, link in enumerate(links)]
    data_dir = write_tables(
        tmp_path,
        round_pages=pages,
        link_lists=[{"list_id": 1, "body": "\n".join(links)}],
    )

    index = tournament_files_job(
        spark, data_dir, tmp_path / "out", tournaments=links[:1]
    ).collect()

    [folder] = {tmp_path / "out" / "tournaments" / row.folder for row in index}
    assert (
        folder / "3_hero_stats.csv"
    ).read_text() == "Hero,Wins,Losses,Total Matches,Win Rate (%)\n"
    _, *player_lines = (folder / "2_player_stats.csv").read_text().split("\n")
    assert player_lines == ['"Ann ""A"", Jr",0,0,0.0,Ash', "Bob,0,0,0.0,", ""]
    assert json.loads((folder / JSON_FILENAME).read_text())["4_hero_matchups"] == []


def test_large_file_is_split_into_complete_parts_despite_task_retries(
    spark, tmp_path, monkeypatch
):
    original_write_files = named_files._write_files

    def write_and_fail_once(*args):
        yield from original_write_files(*args)
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("the executor is lost")

    monkeypatch.setattr(named_files, "_write_files", write_and_fail_once)
    columns = (
        "IF(id < 5, 'cup', 'league') AS folder",
        "struct(id) AS record",
        "array(id) AS order",
    )
    df = spark.range(1_005).selectExpr(*columns)
    folders_df = df.select("folder").distinct()
    write_named_files(
        str(tmp_path), folders_df, {"ids": df}, {"all": {"a": df, "b": df}}, 300
    )

    ids_per_file = [
        [int(row["id"]) for row in read_csv_file(file)]
        for file in tmp_path.glob("league/ids*.csv")
    ]
    assert len(ids_per_file) == 4 and all(
        ids == sorted(ids) and len(ids) < 300 for ids in ids_per_file
    )
    assert sorted(sum(ids_per_file, [])) == list(range(5, 1_005))
    documents = [
        json.loads(file.read_text()) for file in tmp_path.glob("league/all*.json")
    ]
    assert len(documents) == 7 and sorted(
        row["id"] for doc in documents for row in doc["b"]
    ) == list(range(5, 1_005))
    assert sorted(file.name for file in (tmp_path / "cup").iterdir()) == [
        "all.json",
        "ids.csv",
    ]
    assert (
        sum(row.records for row in read_index(spark, str(tmp_path)).collect())
        == 3 * 1_005
    )
