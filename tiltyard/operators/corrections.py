"""Incrementally apply rescraped matches to stored tables without reprocessing the archive."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tiltyard.operators.stats import MATCHUP_KEY, sum_results, with_win_rate
from tiltyard.sinks.keyed_table import KeyedTable, get_latest_records

# Sort order that determines a match's latest version. Match log rows have a null rescrape_id, so they lose ties.
VERSION_ORDER = ("scraped_at", "rescrape_id")

_RESULT_TYPE = "struct<winner: string, loser: string>"
_RESULTS_SCHEMA = f"match_id bigint, scraped_at timestamp, rescrape_id bigint, result {_RESULT_TYPE}, superseded {_RESULT_TYPE}"
_COUNTERS_SCHEMA = "hero string, opponent_hero string, wins bigint, losses bigint"


def get_initial_versions(match_log: DataFrame) -> DataFrame:
    """Add a null ``rescrape_id`` so the match log conforms to the rescrape schema."""
    return match_log.withColumn("rescrape_id", F.lit(None).cast("bigint"))


def get_latest_versions(match_log: DataFrame, rescrapes: DataFrame) -> DataFrame:
    """Return the latest version of each match, using the match log's schema."""
    return get_latest_records(
        get_initial_versions(match_log).unionByName(rescrapes),
        ["match_id"],
        VERSION_ORDER,
    ).select(match_log.columns)


def merge_versions(matches: KeyedTable, versions: DataFrame) -> None:
    """Upsert corrected and new matches, ignoring stale and duplicate versions."""
    matches.upsert(matches.next_version(), matches.newer(versions, VERSION_ORDER))


def split_into_batches(rescrapes: DataFrame, num_batches: int) -> Iterator[DataFrame]:
    """Yield the rescrapes in arrival order, in up to ``num_batches`` batches of similar size."""
    upper_bounds = rescrapes.agg(
        F.percentile_approx(
            "rescrape_id", [(i + 1) / num_batches for i in range(num_batches)]
        )
    ).first()[0]
    for upper_bound in sorted(set(upper_bounds or ())):
        yield rescrapes.filter(F.col("rescrape_id") <= upper_bound)
        rescrapes = rescrapes.filter(F.col("rescrape_id") > upper_bound)


class MatchupCounters:
    """Persistent win and loss counts per hero matchup, based on the latest version of each match.

    A ledger table stores the counted result of each match. Each batch first commits a new ledger version that
    records the superseded results, then updates the counters to that version. If the job is interrupted between
    the two steps, the next call completes the counter update.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._ledger = KeyedTable(
            spark,
            f"{path}/counted_results",
            ["match_id"],
            StructType.fromDDL(_RESULTS_SCHEMA),
        )
        self._counters = KeyedTable(
            spark,
            f"{path}/matchup_counters",
            MATCHUP_KEY,
            StructType.fromDDL(_COUNTERS_SCHEMA),
        )

    def apply(self, versions: DataFrame) -> None:
        """Add a batch of logged or rescraped matches to the counters and retract the results they supersede."""
        updates = self._ledger.newer(_extract_results(versions), VERSION_ORDER)
        self._ledger.upsert(
            self._ledger.next_version(),
            updates.withColumn("superseded", F.col("stored.result")),
        )
        self._catch_up()

    def read(self) -> DataFrame:
        """Apply any pending ledger versions and return the counters with their win rates."""
        self._catch_up()
        return with_win_rate(self._counters.read())

    def _catch_up(self) -> None:
        for version in range(
            self._counters.next_version(), self._ledger.next_version()
        ):
            signed_results = self._ledger.changes(version).selectExpr(
                "stack(2, result, 1L, superseded, -1L) AS (result, sign)"
            )
            deltas = signed_results.filter("result IS NOT NULL").selectExpr(
                "stack(2, result.winner, result.loser, sign, 0L, result.loser, result.winner, 0L, sign)"
                " AS (hero, opponent_hero, wins, losses)"
            )
            totals = (
                self._counters.read()
                .unionByName(deltas)
                .groupBy(*MATCHUP_KEY)
                .agg(*sum_results())
            )
            self._counters.replace(version, totals.filter("wins + losses > 0"))


def _extract_results(versions: DataFrame) -> DataFrame:
    return versions.selectExpr(
        "match_id",
        *VERSION_ORDER,
        """CASE winner
            WHEN p1_name THEN named_struct('winner', p1_hero, 'loser', p2_hero)
            WHEN p2_name THEN named_struct('winner', p2_hero, 'loser', p1_hero)
        END AS result""",
    )
