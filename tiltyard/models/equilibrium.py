"""Approximate the Nash equilibrium mix of heroes from their matchups."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiltyard.sinks.scratch import materialize_and_measure

# A candidate needs at least 1 / MAX_CANDIDATES of all match sides, which caps their number and keeps the matrix small.
MAX_CANDIDATES = 100
MAX_EXPLOITABILITY = 0.001


def compute_equilibrium_mix(matchups: DataFrame) -> DataFrame:
    """Return each candidate hero's ``sides``, its ``share`` of the mix and its expected payoff (``edge``) against it.

    ``matchups`` is a table of hero matchups, excluding mirror matches.
    """
    matchups, metrics = materialize_and_measure(matchups, sides=F.sum("total_matches"))
    heroes = matchups.groupBy("hero").agg(F.sum("total_matches").alias("sides"))
    candidates = dict(
        sorted(
            heroes.filter(
                F.col("sides") * MAX_CANDIDATES >= F.lit(metrics["sides"])
            ).collect()
        )
    )
    index = {hero: i for i, hero in enumerate(candidates)}

    payoffs = np.zeros((len(index), len(index)))
    for row in matchups.filter(
        F.col("hero").isin(list(index)) & F.col("opponent_hero").isin(list(index))
    ).collect():
        payoffs[index[row.hero], index[row.opponent_hero]] = (
            row.wins - row.losses
        ) / row.total_matches
    shares = solve_symmetric_game(payoffs) if index else np.zeros(0)
    columns = {
        "hero": pa.array(list(candidates), pa.string()),
        "sides": pa.array(list(candidates.values()), pa.int64()),
        "share": shares,
        "edge": payoffs @ shares,
    }
    return matchups.sparkSession.createDataFrame(pa.table(columns))


def solve_symmetric_game(payoffs: np.ndarray) -> np.ndarray:
    """Return a mixed strategy exploitable by at most ``MAX_EXPLOITABILITY``, for skew-symmetric payoffs in [-1, 1].

    Uses mirror-prox (Nemirovski, 2004): after T steps the average strategy is exploitable by at most ln(n) / T.
    """

    def softmax(logits: np.ndarray) -> np.ndarray:
        weights = np.exp(logits - logits.max())
        return weights / weights.sum()

    cumulative_payoffs = np.zeros(len(payoffs))
    strategy_sum = np.zeros(len(payoffs))
    for _ in range(math.ceil(math.log(len(payoffs)) / MAX_EXPLOITABILITY) + 1):
        lookahead = softmax(cumulative_payoffs + payoffs @ softmax(cumulative_payoffs))
        cumulative_payoffs += payoffs @ lookahead
        strategy_sum += lookahead
    return strategy_sum / strategy_sum.sum()
