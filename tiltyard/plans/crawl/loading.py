"""Two strategies for loading tournaments from round pages, each with its own data quality reports."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiltyard.operators import links, rounds
from tiltyard.plans.run import JobRun

TOURNAMENT_KEY = ("tournament_url", "tournament")


def load_valid_tournaments(run: JobRun, site: str) -> DataFrame:
    """Return the distinct tournaments with a valid link, including their titles. Invalid links are quarantined."""
    validated_links = run.store(
        "steps/links",
        links.validate(run.read("link_lists"), run.read("round_pages"), site),
    )
    run.export(
        "quarantine/refused_links",
        validated_links.filter("verdict != 'ok'").drop("tournament"),
    )
    return links.with_title(links.tournaments(validated_links.filter("verdict = 'ok'")))


def load_until_cutoff(
    run: JobRun,
    tournaments: DataFrame,
    site: str,
    empty_rounds: int,
    keep_link_text: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Load each tournament from round 1, stopping after ``empty_rounds`` consecutive empty rounds.

    Returns the matches and each tournament's coverage, which is also reported. Malformed rows are quarantined.
    """
    result_rows = run.store(
        "steps/result_rows",
        rounds.extract_result_rows(
            run.read("round_pages"), site, tournaments, keep_link_text
        ),
    )
    run.export("quarantine/malformed_rows", rounds.filter_malformed(result_rows))
    matches = rounds.matches(result_rows)
    round_counts = run.store(
        "steps/round_counts", rounds.count_matches_per_round(matches)
    )
    coverage = rounds.compute_coverage(tournaments, round_counts, empty_rounds)
    run.export("reports/coverage", coverage)
    return rounds.filter_before_cutoff(matches, round_counts, empty_rounds), coverage


@dataclass(frozen=True)
class ListedMatches:
    """The ``lines`` of all link lists with their ``match_count``, and the ``matches`` of their tournaments.

    Each tournament is parsed and stored once, however many lines reference it, so jobs aggregate its
    matches before joining the results to the lists.
    """

    lines: DataFrame
    matches: DataFrame

    @property
    def loaded_lines(self) -> DataFrame:
        """``list_id``, ``line_no`` and ``tournament_url`` of the lines that load a match."""
        return self.lines.filter("match_count > 0").drop("match_count")

    @property
    def listings(self) -> DataFrame:
        """One row per list and loaded tournament: how many ``times`` it is listed, and its first and last line."""
        return self.loaded_lines.groupBy("list_id", "tournament_url").agg(
            F.count("*").alias("times"),
            F.min("line_no").alias("first_line"),
            F.max("line_no").alias("last_line"),
        )

    def list_sizes(self, link_lists: DataFrame) -> DataFrame:
        """Return ``loaded_tournaments`` and ``match_count`` for every list, including empty lists."""
        lines = link_lists.select("list_id").unionByName(
            self.lines, allowMissingColumns=True
        )
        return lines.groupBy("list_id").agg(
            F.count_if(F.col("match_count") > 0).alias("loaded_tournaments"),
            F.coalesce(F.sum("match_count"), F.lit(0)).alias("match_count"),
        )


def load_as_listed(run: JobRun, site: str) -> ListedMatches:
    """Load tournaments exactly as listed, without repairing links or stopping at empty rounds.

    Rounds with a malformed row are dropped. Reports the dropped rounds and the lines that load no matches.
    """
    lines = links.lines(run.read("link_lists"))
    tournaments = links.with_title(links.tournaments(lines))
    result_rows = run.store(
        "steps/result_rows",
        rounds.extract_result_rows(run.read("round_pages"), site, tournaments),
    )
    run.export("reports/dropped_rounds", rounds.get_dropped_rounds(result_rows))
    matches = rounds.matches(result_rows, rounds.OnMalformed.SKIP_ROUND)

    match_counts = run.store(
        "steps/tournament_sizes",
        matches.groupBy("tournament_url").agg(F.count("*").alias("match_count")),
    )
    lines = lines.withColumnRenamed("url", "tournament_url").join(
        match_counts, "tournament_url", "left"
    )
    lines = lines.select("list_id", "line_no", "tournament_url", "match_count").fillna(
        0, ["match_count"]
    )
    run.export(
        "reports/unloaded_lines", lines.filter("match_count = 0").drop("match_count")
    )
    return ListedMatches(lines, matches)
