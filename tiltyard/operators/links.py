"""Parse and validate tournament link lists, which hold one URL per line of ``body``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiltyard.functions import urls
from tiltyard.functions.text import strip
from tiltyard.operators.pages import is_successful


def lines(link_lists: DataFrame) -> DataFrame:
    """Return each trimmed, non-blank line as ``url``; ``line_no`` also counts blank lines."""
    numbered_lines = link_lists.select("list_id", F.posexplode(F.split("body", "\n")))
    trimmed_lines = numbered_lines.select(
        "list_id", (F.col("pos") + 1).alias("line_no"), strip(F.col("col")).alias("url")
    )
    return trimmed_lines.filter(F.col("url") != "")


def check_link_format(links: DataFrame, site: str) -> DataFrame:
    """Append a missing trailing slash and set ``verdict`` for URLs that are not valid results links."""
    url = F.col("url")
    normalized_url = F.when(
        url.endswith(urls.RESULTS_SUFFIX.rstrip("/")), F.concat(url, F.lit("/"))
    ).otherwise(url)
    has_prefix = url.startswith(site + urls.COVERAGE_PATH)
    has_suffix = url.endswith(urls.RESULTS_SUFFIX)
    verdict = F.when(~has_prefix, "bad_prefix").when(~has_suffix, "bad_suffix")
    return links.withColumn("url", normalized_url).withColumn("verdict", verdict)


def validate(link_lists: DataFrame, round_pages: DataFrame, site: str) -> DataFrame:
    """Return each line with its ``verdict`` and, if that is ``ok``, its ``tournament`` title.

    A well-formed link is ``ok`` if its first round was ever fetched successfully, otherwise ``unreachable``.
    """
    first_rounds = round_pages.filter(
        is_successful() & F.col("url").endswith(f"{urls.RESULTS_SUFFIX}1/")
    )
    tournament_url = urls.parse_round_url(F.col("url"))["tournament_url"]
    reachable_urls = (
        first_rounds.select("url")
        .distinct()
        .select(tournament_url.alias("url"), F.lit("ok").alias("reached"))
    )
    checked_links = check_link_format(lines(link_lists), site).join(
        reachable_urls, "url", "left"
    )
    verdict = F.coalesce("verdict", "reached", F.lit("unreachable"))
    title = F.when(verdict == "ok", urls.tournament_title(F.col("url")))
    return checked_links.select(
        "list_id", "line_no", "url", verdict.alias("verdict"), title.alias("tournament")
    )


def tournaments(links: DataFrame) -> DataFrame:
    """The distinct URLs of the lines, as ``tournament_url``."""
    return links.select(F.col("url").alias("tournament_url")).distinct()


def well_formed_tournaments(link_lists: DataFrame, site: str) -> DataFrame:
    """Return the well-formed tournament URLs to fetch, whether or not they have been reachable so far."""
    return tournaments(
        check_link_format(lines(link_lists), site).filter("verdict IS NULL")
    )


def with_title(df: DataFrame) -> DataFrame:
    """Add the ``tournament`` title that ``tournament_url`` spells."""
    return df.withColumn("tournament", urls.tournament_title(F.col("tournament_url")))
