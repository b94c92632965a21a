"""Test the command-line interface."""

import subprocess
import sys
from datetime import date, datetime
from pathlib import Path

import pytest

from tests.support.compare import read_csv_folder, read_lines
from tiltyard import cli
from tiltyard.sources.tables import read_table


def test_job_parameters_map_to_typed_options():
    parse = cli.build_parser().parse_args
    assert parse(["event_dates", "tables", "--as-of", "2024-02-29"]).as_of == date(
        2024, 2, 29
    )
    assert parse(["event_dates", "tables"]).as_of == date.today()
    assert parse(["hero_stats", "tables", "--exclude-byes"]).exclude_byes is True
    assert parse(["decklist_filter", "tables", "--heroes", "A, b", "C"]).heroes == [
        "A, b",
        "C",
    ]
    args = parse(
        "tournament_refresh_job tables --tournaments a --since 2025-03-01T09:30 --fetch".split()
    )
    assert (args.tournaments, args.since, args.fetch) == (
        ["a"],
        datetime(2025, 3, 1, 9, 30),
        True,
    )
    with pytest.raises(SystemExit):
        parse(["fetch_site_pages", "tables"])


def test_every_job_is_listed_in_help_and_has_docstring():
    help_text = cli.build_parser().format_help()
    assert all(
        name in help_text and job.__doc__ for name, job in cli.discover_jobs().items()
    )


def test_import_files_strips_byte_order_mark(spark, tmp_path):
    (tmp_path / "links.txt").write_text("first\nsecond", encoding="utf-8-sig")
    cli.main(
        [
            "import_files",
            str(tmp_path),
            "--table",
            "link_lists",
            "--pattern",
            str(tmp_path / "*.txt"),
        ]
    )
    assert [
        row.body for row in read_table(spark, str(tmp_path), "link_lists").collect()
    ] == ["first\nsecond"]


def test_job_runs_when_package_is_not_installed_on_workers(awkward, tmp_path):
    script = f"import sys; sys.path.append({str(Path(cli.__file__).parents[1])!r}); import tiltyard.cli; tiltyard.cli.main()"
    options = [
        "--output-dir",
        "links",
        "--as-of",
        "1999-01-01",
        "--result",
        "result",
        "--result-format",
        "csv",
    ]
    subprocess.run(
        [sys.executable, "-c", script, "calendar_links_job", awkward, *options],
        cwd=tmp_path,
        check=True,
        timeout=600,
    )

    assert read_lines(tmp_path / "links/tournament_links_past") == []
    assert (
        len(read_lines(tmp_path / "links/tournament_links_upcoming"))
        == len(read_csv_folder(tmp_path / "result"))
        > 0
    )
