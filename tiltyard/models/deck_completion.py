"""Suggest cards for an incomplete deck with a shallow autoencoder (EASE; Steck, 2019).

Each card has a ridge regression that predicts from a deck's other cards whether the deck contains it. Unlike a sum of
co-occurrences, it learns which cards are merely proxies for the hero and which indicate a specific deck archetype.

Spark computes the card co-occurrence counts, and all regressions are derived from the inverse of one Gram matrix of
those counts. The ``clue_cards`` most played cards are the features, which bounds the size of that matrix and of every
broadcast. Cards beyond that limit can still be suggested: they are scored block by block.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiltyard.functions.cards import all_cards, main_cards
from tiltyard.functions.evaluation import evaluate_once
from tiltyard.operators.ranking import top_n_per_group, with_global_row_number
from tiltyard.operators.skew import repartition_for_explode, repartition_small_scan
from tiltyard.sinks.scratch import materialize, materialize_and_measure

MAX_FEATURE_CARDS = 2048
L2_PENALTY = 100.0
NUM_SUGGESTIONS = 5
_SCORES_SCHEMA = pa.schema(
    {"decklist_url": pa.string(), "number": pa.int64(), "score": pa.float64()}
)


def filter_usable_decks(deck_lists: DataFrame) -> DataFrame:
    """Return ``decklist_url``, all ``cards`` and the ``main`` cards of decks with at least two main cards."""
    deck_struct = F.struct(
        all_cards(F.col("cards")).alias("cards"),
        main_cards(F.col("cards")).alias("main"),
    )
    decks = repartition_small_scan(deck_lists, "decklist_url").select(
        "decklist_url", evaluate_once(deck_struct).alias("deck")
    )
    return decks.select("decklist_url", "deck.*").filter(F.size("main") > 1)


def hold_out_one_card(decks: DataFrame) -> DataFrame:
    """Hold out one main card per deck as ``hidden_card``, chosen deterministically by a hash of URL and card."""
    hashed_cards = F.transform(
        "main",
        lambda card: F.struct(
            F.sha2(F.concat("decklist_url", card), 256), card.alias("card")
        ),
    )
    holdout = decks.select(
        "decklist_url",
        "cards",
        evaluate_once(F.array_min(hashed_cards)["card"]).alias("hidden_card"),
    )
    return holdout.withColumn("cards", F.array_remove("cards", F.col("hidden_card")))


def fit(
    decks: DataFrame, clue_cards: int = MAX_FEATURE_CARDS, penalty: float = L2_PENALTY
) -> DataFrame:
    """Fit a row per ``card``: its 0-based popularity rank ``number``, ``is_main`` in any deck, and ``weights``."""
    by_card = decks.select("main", F.explode("cards").alias("card")).groupBy("card")
    card_stats = by_card.agg(
        (-F.count("*")).alias("rarity"),
        F.expr("bool_or(array_contains(main, card)) AS is_main"),
    )
    ranked = with_global_row_number(card_stats, ["rarity", "card"], "place")
    indexed = ranked.selectExpr("card", "is_main", "place - 1 AS number")
    cards, metrics = materialize_and_measure(
        indexed, clues=F.count_if(F.col("number") < clue_cards)
    )
    if not (num_features := metrics["clues"]):
        return cards.withColumn("weights", F.array().cast("array<double>"))

    card_hashes = repartition_for_explode(decks, "decklist_url").select(
        F.transform("cards", lambda card: F.xxhash64(card)).alias("codes")
    )
    pairs = card_hashes.withColumn("code", F.explode("codes")).withColumn(
        "clue_code", F.explode("codes")
    )
    features = cards.filter(F.col("number") < num_features).selectExpr(
        "xxhash64(card) AS clue_code", "number AS clue"
    )
    by_hash = (
        pairs.groupBy("code", "clue_code")
        .count()
        .join(features, "clue_code")
        .groupBy("code")
    )
    cooccurrences = by_hash.agg(
        F.collect_list(F.struct("clue", "count")).alias("shared")
    )
    counts = materialize(cards.join(cooccurrences, F.xxhash64("card") == F.col("code")))

    feature_counts = (
        counts.filter(F.col("number") < num_features)
        .select("number", "shared")
        .toArrow()
        .sort_by("number")
    )
    gram = _to_dense_matrix(feature_counts["shared"].combine_chunks(), num_features)
    inverse = decks.sparkSession.sparkContext.broadcast(
        np.linalg.inv(gram + penalty * np.eye(num_features))
    )

    @F.arrow_udf("array<double>")
    def compute_weights(card_ids: pa.Array, sparse_counts: pa.Array) -> pa.Array:
        weights = _to_dense_matrix(sparse_counts, num_features) @ inverse.value
        rows = np.flatnonzero(card_ids.to_numpy() < num_features)
        # A card must not predict itself. This correction gives the solution with its own feature excluded.
        self_ids = card_ids.to_numpy()[rows]
        weights[rows] -= (
            inverse.value[self_ids]
            * (weights[rows, self_ids] / inverse.value[self_ids, self_ids])[:, None]
        )
        return pa.ListArray.from_arrays(
            num_features * np.arange(len(weights) + 1), weights.ravel()
        )

    return counts.select(
        *cards.columns, compute_weights("number", "shared").alias("weights")
    )


def suggest(
    model: DataFrame, decks: DataFrame, count: int = NUM_SUGGESTIONS
) -> DataFrame:
    """Return the top main cards per ``decklist_url`` that are not in its ``cards``, with ``place`` and ``score``.

    Ties are broken by popularity, so a deck with no known cards gets the most played ones.
    """
    num_cards, num_features = model.agg(F.count("*"), F.max(F.size("weights"))).first()
    if not num_cards:
        return decks.selectExpr(
            "decklist_url", "1 AS place", "'' AS card", "0D AS score"
        ).limit(0)
    broadcast = model.sparkSession.sparkContext.broadcast
    feature_index = broadcast(
        dict(
            model.filter(F.col("number") < num_features)
            .select("card", "number")
            .collect()
        )
    )

    def suggest_from_block(start: int) -> DataFrame:
        block = model.filter(
            F.col("number").between(start, start + num_features - 1) & F.col("is_main")
        )
        score_fn = partial(
            _score_block,
            feature_index,
            broadcast(block.toArrow().sort_by("number")),
            count,
        )
        return decks.select("decklist_url", "cards").mapInArrow(
            score_fn, "decklist_url string, number long, score double"
        )

    scores = reduce(
        DataFrame.union, map(suggest_from_block, range(0, num_cards, num_features))
    )
    top_cards = top_n_per_group(
        scores, count, [F.desc("score"), F.asc("number")], by=["decklist_url"]
    )
    return top_cards.join(model.select("number", "card"), "number").select(
        "decklist_url", "place", "card", "score"
    )


def hit_rate(holdout: DataFrame, suggestions: DataFrame) -> DataFrame:
    """Return one row with the fraction of decks whose ``hidden_card`` was suggested."""
    predictions = suggestions.selectExpr("decklist_url", "card AS hidden_card", "place")
    joined = holdout.join(predictions, ["decklist_url", "hidden_card"], "left")
    return joined.selectExpr(
        "count(*) AS decks",
        "count(place) AS hits",
        "try_divide(hits, decks) AS hit_rate",
    )


def _to_dense_matrix(sparse_rows: pa.ListArray, num_features: int) -> np.ndarray:
    matrix, (feature_ids, counts) = (
        np.zeros((len(sparse_rows), num_features)),
        sparse_rows.flatten().flatten(),
    )
    matrix[
        np.repeat(np.arange(len(sparse_rows)), sparse_rows.value_lengths().to_numpy()),
        feature_ids.to_numpy(),
    ] = counts.to_numpy()
    return matrix


def _score_block(
    clues: Broadcast, block: Broadcast, count: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each deck's top-scoring cards within one block of the model."""
    card_ids = block.value["number"].to_numpy()
    column_index = {card: i for i, card in enumerate(block.value["card"].to_pylist())}
    weights_by_card = (
        block.value["weights"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(card_ids), len(clues.value))
    )
    weights_by_feature = np.ascontiguousarray(weights_by_card.T)
    for batch in batches:
        rows = []
        for url, cards in zip(
            batch["decklist_url"].to_pylist(), batch["cards"].to_pylist()
        ):
            deck_cards = set(cards or ())
            # Round so that equally good cards tie regardless of floating-point summation order.
            scores = (
                weights_by_feature[
                    sorted(map(clues.value.get, deck_cards & clues.value.keys()))
                ]
                .sum(axis=0)
                .round(9)
            )
            scores[list(map(column_index.get, deck_cards & column_index.keys()))] = (
                -np.inf
            )
            top_indices = np.argsort(-scores, kind="stable")[:count]
            rows += [
                dict(zip(_SCORES_SCHEMA.names, (url, card_ids[i], scores[i])))
                for i in top_indices
                if scores[i] > -np.inf
            ]
        yield pa.RecordBatch.from_pylist(rows, _SCORES_SCHEMA)
