"""Predict a deck's hero from its main cards with a naive Bayes classifier."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizer, IndexToString, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiltyard.operators.cards import hero_decks

# Keep well below 1, or smoothing would dominate the card counts of heroes with few decks.
SMOOTHING = 0.1


def get_unambiguous_heroes(matches: DataFrame) -> DataFrame:
    """Return the ``hero`` of each ``decklist_url`` that is associated with exactly one known hero."""
    heroes = (
        hero_decks(matches)
        .groupBy("decklist_url")
        .agg(F.min("hero").alias("hero"), F.count("*").alias("heroes"))
    )
    return heroes.filter("heroes = 1").drop("heroes")


def predict_heroes(labelled: DataFrame, unlabelled: DataFrame) -> DataFrame:
    """Train a classifier of ``hero`` from ``cards`` and add ``predicted_hero`` to the unlabelled decks.

    Returns no rows without training data. The model has one weight per hero and card, regardless of deck count.
    """
    if labelled.isEmpty():
        return unlabelled.withColumn(
            "predicted_hero", F.lit(None).cast("string")
        ).limit(0)
    stages = [
        StringIndexer(inputCol="hero", outputCol="label"),
        CountVectorizer(inputCol="cards", outputCol="features", binary=True),
        NaiveBayes(smoothing=SMOOTHING),
    ]
    indexer, vectorizer, classifier = Pipeline(stages=stages).fit(labelled).stages
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted_hero", labels=indexer.labels
    )
    predictions = classifier.transform(vectorizer.transform(unlabelled))
    return label_decoder.transform(predictions).select(
        *unlabelled.columns, "predicted_hero"
    )


def accuracy(predictions: DataFrame, labels: DataFrame) -> DataFrame:
    """Return one row with the fraction of correct predictions among the decks whose ``hero`` is known."""
    is_correct = (F.col("predicted_hero") == F.col("hero")).cast("int")
    return predictions.join(labels, "decklist_url").agg(
        F.count("*").alias("decks"), F.avg(is_correct).alias("accuracy")
    )
