"""Pattern mining, clustering and prediction jobs for decklists."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiltyard.functions.dates import DEFAULT_HOLDOUT_START, utc_midnight
from tiltyard.models import (
    archetypes,
    card_sets,
    deck_lineage,
    deck_similarity,
    hero_recognition,
)
from tiltyard.models import deck_completion as completion
from tiltyard.operators import cards
from tiltyard.operators.decklists import Selection
from tiltyard.operators.matches import explode_sides
from tiltyard.operators.skew import join_large_payload
from tiltyard.plans.run import JobRun
from tiltyard.sinks.formats import write_json
from tiltyard.sinks.scratch import materialize_result
from tiltyard.sources.tables import read_table


def frequent_card_sets(
    spark: SparkSession,
    data_dir: str,
    min_support: float = 0.02,
    min_decks: int = 5,
    max_size: int = 4,
) -> DataFrame:
    """Find frequent itemsets of main-deck cards."""
    decks = cards.main_decks(read_table(spark, data_dir, "deck_lists"))
    return card_sets.find_frequent_itemsets(decks, min_support, min_decks, max_size)


def similar_decks(
    spark: SparkSession, data_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Find pairs of decklists whose main decks are duplicates or near-duplicates."""
    decks = cards.main_decks(read_table(spark, data_dir, "deck_lists"))
    return materialize_result(spark, deck_similarity.similar_pairs, decks, threshold)


def deck_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group decklists into families: connected components linked by single-card changes to the main deck."""
    return materialize_result(
        spark,
        deck_lineage.families,
        cards.main_decks(read_table(spark, data_dir, "deck_lists")),
    )


def deck_archetypes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster each hero's decks into at most three archetypes.

    Writes ``archetypes`` with the size and the most representative cards of each cluster.
    """
    with JobRun(spark, "deck_archetypes", data_dir, output_dir) as run:
        hero_decks = cards.hero_decks(run.read("match_log"))
        decks = join_large_payload(
            hero_decks, cards.full_decks(run.read("deck_lists")), "decklist_url"
        )
        clustered_df = run.store_result("decks", archetypes.cluster, decks)
        run.export(
            "archetypes", archetypes.summarize_archetypes(clustered_df), write_json
        )
    return clustered_df.select(
        "hero", "decklist_url", F.size("cards").alias("card_count"), "archetype"
    )


def hero_from_deck(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    holdout_start: date = DEFAULT_HOLDOUT_START,
) -> DataFrame:
    """Train a classifier that predicts a deck's hero from its main-deck cards, to impute missing heroes.

    Trains on decks played with exactly one hero before ``holdout_start``, predicts the rest and reports accuracy.
    """
    with JobRun(
        spark, "hero_from_deck", data_dir, output_dir, holdout_start=holdout_start
    ) as run:
        match_log = run.read("match_log")
        train_labels = hero_recognition.get_unambiguous_heroes(
            match_log.filter(F.col("played_at") < utc_midnight(holdout_start))
        )
        decks = run.store(
            "steps/decks",
            cards.main_decks(run.read("deck_lists")).join(
                train_labels, "decklist_url", "left"
            ),
        )
        train_df = decks.filter("hero IS NOT NULL")
        unlabeled_df = decks.filter("hero IS NULL").drop("hero")
        predictions = run.store_result(
            "predictions", hero_recognition.predict_heroes, train_df, unlabeled_df
        )
        true_labels = hero_recognition.get_unambiguous_heroes(match_log)
        run.export(
            "reports/holdout_accuracy",
            hero_recognition.accuracy(predictions, true_labels),
        )
    return predictions.select(
        "decklist_url", F.size("cards").alias("card_count"), "predicted_hero"
    )


def deck_completion(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    holdout_start: date = DEFAULT_HOLDOUT_START,
    own_cards: Selection = None,
) -> DataFrame:
    """Train a card recommender on published decks and suggest five cards to complete a partial deck.

    Trains on decks played before ``holdout_start`` and stores the ``model``. One main-deck card is held out from every
    other deck, and ``reports/holdout_hit_rate`` shows how often it is suggested. Returns those suggestions, or the
    suggestions for ``own_cards`` if given. Use ``complete_decks`` for batch inference with the stored model.
    """
    with JobRun(
        spark, "deck_completion", data_dir, output_dir, holdout_start=holdout_start
    ) as run:
        train_rows = explode_sides(
            run.read("match_log").filter(
                F.col("played_at") < utc_midnight(holdout_start)
            )
        )
        train_urls = (
            train_rows.select("decklist_url")
            .distinct()
            .withColumn("is_training", F.lit(True))
        )
        decks = completion.filter_usable_decks(run.read("deck_lists")).join(
            train_urls, "decklist_url", "left"
        )
        decks = run.store("steps/decks", decks)
        model = run.store_result("model", completion.fit, decks.filter("is_training"))
        holdout_df = completion.hold_out_one_card(decks.filter("is_training IS NULL"))
        suggestions = run.store_result(
            "suggestions", completion.suggest, model, holdout_df
        )
        run.export(
            "reports/holdout_hit_rate", completion.hit_rate(holdout_df, suggestions)
        )
    if own_cards is not None:
        query_df = spark.createDataFrame(
            [("", list(own_cards))], "decklist_url string, cards array<string>"
        )
        return completion.suggest(model, query_df).drop("decklist_url").orderBy("place")
    return suggestions.join(holdout_df, "decklist_url").select(
        "decklist_url", "place", "card", "hidden_card"
    )


def complete_decks(
    spark: SparkSession,
    output_dir: str,
    unfinished: DataFrame,
    count: int = completion.NUM_SUGGESTIONS,
) -> DataFrame:
    """Suggest cards for each ``decklist_url`` and its ``cards``, using the model stored by ``deck_completion``."""
    return completion.suggest(
        spark.read.parquet(f"{output_dir}/model"), unfinished, count
    )
