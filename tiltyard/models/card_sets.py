"""Mine frequent itemsets: sets of cards that appear together in many decks.

Spark's FP-growth has no maximum itemset size, and one widely copied deck would make it enumerate millions
of subsets of that deck. Instead, itemsets are extended one card at a time, and only from frequent itemsets.
The number of frequent itemsets depends on the support, not on the number of decks. While there are few, Spark
broadcasts them, and each itemset size costs one scan of the decks and a shuffle of partial counts.

Most of the work is joining on an itemset and a card. Both have ``int`` ids, because Spark joins on two ints several
times faster than on two longs.
"""

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiltyard.operators.skew import repartition_small_scan
from tiltyard.sinks.scratch import materialize, materialize_and_measure


def find_frequent_itemsets(
    decks: DataFrame, min_support: float, min_decks: int, max_size: int
) -> DataFrame:
    """Return the sorted ``cards``, number of ``decks`` and ``support`` of each frequent set of two or more cards."""
    if max_size < 2:
        raise ValueError(f"max_size must be at least 2, not {max_size}")
    decks, metrics = materialize_and_measure(decks, count=F.count("*"))
    is_frequent = F.col("decks") >= max(
        min_decks, math.ceil(metrics["count"] * Fraction(str(min_support)))
    )

    deck_cards = decks.select("decklist_url", F.explode("cards").alias("card"))
    frequent_cards = (
        deck_cards.groupBy("card").agg(F.count("*").alias("decks")).filter(is_frequent)
    )
    card_ids = materialize(_assign_ids(frequent_cards.select("card"), "card_id"))
    baskets = _build_baskets(deck_cards, card_ids)

    itemsets = {1: card_ids.selectExpr("card_id AS set_id", "array(card) AS cards")}
    for size in range(2, max_size + 1):
        candidates = _extend_itemsets(
            _match_itemsets(baskets, *itemsets.values()), pairs=itemsets.get(2)
        )
        counts = (
            candidates.groupBy("parent", "card_id")
            .agg(F.sum("copies").alias("decks"))
            .filter(is_frequent)
        )
        resolved = _resolve_card_names(counts, itemsets[size - 1], card_ids)
        itemsets[size] = materialize(
            _assign_ids(resolved, "set_id") if size < max_size else resolved
        )

    result = reduce(
        DataFrame.unionByName,
        [itemsets[size].select("cards", "decks") for size in range(2, max_size + 1)],
    )
    return result.withColumn("support", F.col("decks") / metrics["count"])


def _assign_ids(df: DataFrame, id_col: str) -> DataFrame:
    """Assign sequential ids to frequent cards or itemsets. One task suffices, as they don't grow with deck count."""
    return df.withColumn(
        id_col, F.row_number().over(Window.orderBy(F.monotonically_increasing_id()))
    )


def _build_baskets(deck_cards: DataFrame, card_ids: DataFrame) -> DataFrame:
    """Encode each deck as a sorted basket of frequent card ids, then deduplicate and count the ``copies``."""
    basket = F.sort_array(F.collect_list("card_id")).alias("basket")
    decks = deck_cards.join(card_ids, "card").groupBy("decklist_url").agg(basket)
    return repartition_small_scan(
        materialize(decks.groupBy("basket").agg(F.count("*").alias("copies"))), "basket"
    )


def _explode_baskets(baskets: DataFrame) -> DataFrame:
    return baskets.selectExpr("*", "posexplode(basket) AS (position, card_id)")


def _match_itemsets(baskets: DataFrame, *itemsets_by_size: DataFrame) -> DataFrame:
    """Return a row per basket and contained itemset of the largest size, ending in ``card_id`` at ``position``.

    Smaller itemsets are pruned unless they are a prefix of an itemset of the largest size.
    """
    *smaller, targets = itemsets_by_size
    if not smaller:
        return (
            _explode_baskets(baskets)
            .withColumn("set_id", F.col("card_id"))
            .join(targets, "set_id", "left_semi")
        )
    parents = smaller[-1].join(
        targets.selectExpr("parent AS set_id"), "set_id", "left_semi"
    )
    candidates = _extend_itemsets(
        _match_itemsets(baskets, *smaller[:-1], parents), pairs=None
    )
    return candidates.join(
        targets.select("parent", "card_id", "set_id"), ["parent", "card_id"]
    )


def _extend_itemsets(matched: DataFrame, pairs: DataFrame | None) -> DataFrame:
    """Extend each matched itemset (``parent``) with each later card in its basket, pruning by ``pairs`` if given."""
    parents = matched.selectExpr(
        "basket",
        "copies",
        "set_id AS parent",
        "card_id AS last_card",
        "position AS reached",
    )
    # Filtering out the earlier cards is cheaper than copying the rest of the basket for every itemset.
    candidates = _explode_baskets(parents).filter("position > reached")
    if pairs is None:
        return candidates
    return candidates.join(
        pairs.selectExpr("parent AS last_card", "card_id"),
        ["last_card", "card_id"],
        "left_semi",
    )


def _resolve_card_names(
    counts: DataFrame, parents: DataFrame, card_ids: DataFrame
) -> DataFrame:
    """Add the sorted card names to each counted itemset as ``cards``."""
    joined = counts.join(
        parents.selectExpr("set_id AS parent", "cards"), "parent"
    ).join(card_ids, "card_id")
    return joined.withColumn(
        "cards", F.sort_array(F.array_append("cards", F.col("card")))
    )
