"""Column expressions for building and parsing coverage site URLs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tiltyard.functions.text import title_case

# URL layout: results for round n are at <site><COVERAGE_PATH><slug><RESULTS_SUFFIX><n>/.
DEFAULT_SITE = "https://cards.example"
COVERAGE_PATH = "/en/coverage/"
CALENDAR_PATH = "/en/organised-play/"
RESULTS_SUFFIX = "/results/"
MAX_ROUND = 20


def tournament_title(tournament_url: Column) -> Column:
    """Derive the tournament title from the slug before the trailing ``/results/``."""
    slug = F.substring_index(F.substring_index(tournament_url, "/", -3), "/", 1)
    return title_case(F.translate(slug, "-", " "))


def round_url(tournament_url: Column, round_num: Column) -> Column:
    """Build the results URL for one round."""
    return F.concat(tournament_url, round_num.cast("string"), F.lit("/"))


def is_round_url(url: Column) -> Column:
    """Check whether the URL points to a round from 1 to ``MAX_ROUND``, without zero padding."""
    round_pattern = "|".join(str(round_num) for round_num in range(1, MAX_ROUND + 1))
    return url.rlike(rf"{RESULTS_SUFFIX}(?:{round_pattern})/\z")


def parse_round_url(url: Column) -> dict[str, Column]:
    """The ``tournament_url`` and ``round_num`` that a round's address is made of."""
    return {
        "tournament_url": F.regexp_replace(url, r"[0-9]+/\z", ""),
        "round_num": F.regexp_extract(url, r"([0-9]+)/\z", 1).try_cast("int"),
    }


def results_url(coverage_url: Column) -> Column:
    """Build the English results URL from a tournament's coverage URL. Return null for null or empty input."""
    english_url = F.regexp_replace(coverage_url, r"\A([^/]*/[^/]*/[^/]*)", "$1/en")
    return F.when(
        coverage_url != "",
        F.concat(F.regexp_replace(english_url, r"/\z", ""), F.lit(RESULTS_SUFFIX)),
    )
