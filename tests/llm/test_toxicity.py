"""Tests for toxicity scoring and filtering. The offensive words used here are made up."""

import math
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.samples import (
    to_multiset,
    documents,
    edge_case_rows,
    random_text,
    read_input_rows,
    documents_from_bytes,
    write_table,
)
from tiltyard.llm import queries, text_cnn, toxicity
from tiltyard.llm.cnn_training import train
from tiltyard.llm.toxicity import (
    calibrate,
    drop_toxic,
    judge_toxicity,
    sample_training_data,
)
from tiltyard.llm.words import WordHasher

INSULTS = ("zorblax", "zorblaxes", "qwixby", "vexjaw")
WORD_HASHER = WordHasher()


def make_labeled_examples(count, first_id=1_000):
    """Yield ``(doc_id, text, toxic)`` tuples; every fourth text has insults inserted at random positions."""
    for doc_id in range(first_id, first_id + count):
        rng = random.Random(doc_id)
        words = random_text(doc_id, 60).split()
        for insult in rng.sample(INSULTS, 2 * (doc_id % 4 == 0)):
            words.insert(rng.randrange(len(words)), insult)
        yield doc_id, " ".join(words), int(doc_id % 4 == 0)


def documents_with_language(spark, rows):
    return documents(spark, rows).withColumn(
        "lang", F.when(F.col("doc_id") % 3 > 0, "en")
    )


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model():
    _, texts, toxic = zip(*make_labeled_examples(200))
    return train([WORD_HASHER(pa.array([text])) for text in texts], toxic)


def test_score_uses_full_text_and_is_independent_of_batch(model):
    texts = [
        random_text("long", 40_000),
        "",
        random_text("long", 40_000) + " qwixby vexjaw",
        "fine",
        "Zorblax, qwixby!",
        "",
    ]
    batch_scores = model.scores(WORD_HASHER(pa.array(texts)))
    assert batch_scores == pytest.approx(
        [model.scores(WORD_HASHER(pa.array([text])))[0] for text in texts], abs=1e-5
    )
    assert (batch_scores >= 0.5).tolist() == [False, False, True, False, True, False]


def reference_score(model, text):
    """Score a text with a naive forward pass, one window and filter at a time."""
    word_ids, features = text_cnn.word_features(WORD_HASHER(pa.array([text])))
    padding = [(0, [0.0] * text_cnn.DIMENSIONS)] * 2
    indices_per_word = text_cnn.embedding_indices(features)[:, word_ids].T
    words = (
        padding
        + [
            (indices[0] % text_cnn.POOLS, sum(model.embeddings[indices]).tolist())
            for indices in indices_per_word
        ]
        + padding
    )
    logit = float(model.bias[0])
    for filter_idx, width in enumerate(
        np.repeat(text_cnn.WIDTHS, text_cnn.FILTERS_PER_WIDTH)
    ):
        max_by_pool = {}
        for start in range(len(words) - 2):
            inputs = [
                value for _, vector in words[start : start + width] for value in vector
            ]
            activation = (
                math.sumprod(inputs, model.filters[filter_idx, : len(inputs)].tolist())
                + model.filter_biases[filter_idx]
            )
            pool = words[start][0] if width == 1 else None
            max_by_pool[pool] = max(max_by_pool.get(pool, 0), activation)
        logit += model.weights[filter_idx] * sum(max_by_pool.values())
    return 1 / (1 + math.exp(-logit))


def test_scores_match_reference_forward_pass(model):
    texts = [
        "",
        "qwixby",
        random_text("long", 5_000) + " vexjaw",
        *(text for _, text, _ in make_labeled_examples(8, first_id=0)),
    ]
    expected = [reference_score(model, text) for text in texts]
    assert model.scores(WORD_HASHER(pa.array(texts))) == pytest.approx(
        expected, rel=1e-3
    )


@pytest.mark.parametrize(
    "name", ["embeddings", "filters", "filter_biases", "weights", "bias"]
)
def test_gradients_match_finite_differences(name):
    words = WORD_HASHER(
        pa.array([random_text(1, 30) + " again again", "", random_text(2, 9)])
    )
    targets = np.array([1, 0, 0])
    network = text_cnn.TextCnn.untrained(np.random.default_rng(1))
    network.embeddings *= 30
    network.filter_biases += 0.05
    word_ids, features = text_cnn.word_features(words)
    vector_grads, gradients = network.gradients(
        text_cnn.embedding_indices(features), word_ids, words.offsets, targets
    )
    gradients["embeddings"] = np.zeros_like(network.embeddings)
    for indices in text_cnn.embedding_indices(features):
        np.add.at(gradients["embeddings"], indices, vector_grads)

    initial_value = getattr(network, name)
    grad_norm = np.linalg.norm(gradients[name])
    losses = []
    for step in (-1e-3, 1e-3):
        setattr(network, name, initial_value + step * gradients[name] / grad_norm)
        tempered_likelihood = (
            abs(1 - targets - network.scores(words)) ** text_cnn.NOISE_TOLERANCE
        )
        losses.append(np.mean(1 - tempered_likelihood) / text_cnn.NOISE_TOLERANCE)
    assert (losses[1] - losses[0]) / 2e-3 == pytest.approx(grad_norm, rel=0.02)


def test_chunking_long_texts_preserves_gradients(model, monkeypatch):
    words = WORD_HASHER(
        pa.array([random_text(1, 3_000) + " qwixby", "", random_text(2, 900)])
    )
    word_ids, features = text_cnn.word_features(words)
    batch = (
        text_cnn.embedding_indices(features),
        word_ids,
        words.offsets,
        np.array([0, 0, 1]),
    )
    vector_grads, param_grads = model.gradients(*batch)
    monkeypatch.setattr(text_cnn, "_WINDOWS_PER_GRADIENT", 500)
    chunked_vector_grads, chunked_param_grads = model.gradients(*batch)
    assert vector_grads.any() and np.allclose(
        vector_grads, chunked_vector_grads, atol=1e-6
    )
    assert all(
        np.allclose(param_grads[name], chunked_param_grads[name], atol=1e-6)
        for name in param_grads
    )


@pytest.mark.parametrize("phrase", ["drop dead", "go get lost"])
def test_learns_toxic_phrase_of_neutral_words(spark, tmp_path, phrase):
    """Every text contains each word of the phrase once, so a bag-of-words model could not separate the classes."""
    rng = random.Random(phrase)
    vocabulary = random_text("vocabulary", 400).split()
    rows = []
    for doc_id in range(4_000):
        words = rng.choices(vocabulary, k=50)
        for part in [phrase] if doc_id % 2 else phrase.split():
            words.insert(rng.randrange(len(words)), part)
        rows.append((doc_id, " ".join(words)))
    true_labels = {doc_id: int(phrase in text) for doc_id, text in rows}
    write_table(documents_with_language(spark, rows), tmp_path, "documents")
    write_table(labels(spark, list(true_labels.items())), tmp_path, "labels")
    held_out = (
        queries.toxicity_scores(spark, str(tmp_path)).filter("held_out").collect()
    )
    assert (
        np.mean([row.predicted == true_labels[row.doc_id] for row in held_out]) >= 0.97
    )


def test_calibration_set_is_deduplicated_and_disjoint_from_training_set(
    spark, monkeypatch
):
    rows = list(make_labeled_examples(500))
    calibration_rows = []
    docs_df = documents_with_language(spark, [row[:2] for row in rows] * 2)
    labels_df = labels(spark, [row[::2] for row in rows])
    monkeypatch.setattr(
        toxicity,
        "calibrate",
        lambda scored_df: calibration_rows.extend(scored_df.collect())
        or calibrate(scored_df),
    )
    judge_toxicity(docs_df, labels_df)
    training_rows = sample_training_data(
        docs_df, labels_df, toxicity.SAMPLE_DOCUMENTS, toxicity.SAMPLE_BYTES
    ).collect()
    assert (
        len(training_rows),
        len(calibration_rows),
        len({row.text_hash for row in training_rows + calibration_rows}),
    ) == (400, 100, 500)


def test_invalid_bytes_separate_words(spark):
    rows = list(make_labeled_examples(200))
    # All texts are corrupted on purpose.
    docs_df = documents_from_bytes(
        spark,
        [(doc_id, text.encode().replace(b" ", b"\xff")) for doc_id, text, _ in rows],
    )
    result_df = judge_toxicity(
        docs_df.withColumn("lang", F.lit("en")),
        labels(spark, [row[::2] for row in rows[:150]]),
    )
    assert {row.doc_id: row.rejected for row in result_df.collect()} == {
        doc_id: toxic for doc_id, _, toxic in rows
    }


@pytest.mark.parametrize("texts", [["", ""], ["", "one"], ["one", ""], ["one", "two"]])
def test_training_handles_empty_and_single_word_texts(texts):
    words = [WORD_HASHER(pa.array([text])) for text in texts]
    assert all(0 <= train(words, [0, 1]).scores(text)[0] <= 1 for text in words)


def test_drops_toxic_rows_and_keeps_edge_case_rows(spark):
    labeled = list(make_labeled_examples(200))
    unlabeled = list(make_labeled_examples(40, first_id=2_000))
    label_rows = [(doc_id, toxic) for doc_id, _, toxic in labeled] + [
        (1_000, 0),
        (1_001, None),
        (None, 1),
        (5_555, 1),
    ]
    rows = (
        [row[:2] for row in labeled + unlabeled]
        + edge_case_rows()
        + [(None, "qwixby vexjaw"), (70, "zorblax qwixby")]
    )
    docs_df = documents_with_language(spark, rows)
    filtered_df = drop_toxic(docs_df, labels(spark, label_rows))
    non_toxic_rows = [
        (doc_id, text) for doc_id, text, toxic in labeled + unlabeled if not toxic
    ]
    assert filtered_df.columns == docs_df.columns
    assert to_multiset(filtered_df.select("doc_id", "text").collect()) == to_multiset(
        non_toxic_rows + edge_case_rows()
    )


@pytest.mark.parametrize("most_documents, most_bytes", [(20, 1 << 20), (1_000, 10_000)])
def test_training_sample_respects_size_limits(spark, most_documents, most_bytes):
    rows = list(make_labeled_examples(200))
    docs_df = documents(spark, [row[:2] for row in rows])
    labels_df = labels(spark, [row[::2] for row in rows])
    sample = sample_training_data(
        docs_df.union(docs_df), labels_df, most_documents, most_bytes
    ).collect()
    assert {row.toxic for row in sample} == {0, 1}
    assert (
        len(sample) <= most_documents
        and sum(len(row.text) for row in sample) <= most_bytes
    )


def test_calibrates_separating_threshold_per_language(spark):
    scores = {"shy": (0.105, 0.305), "loud": (0.705, 1.0), None: (0.0, 0.9)}
    rows = [
        (lang, pair[toxic], toxic) for lang, pair in scores.items() for toxic in (0, 1)
    ] * 20 + [("rare", 0.2, 1)]
    thresholds = calibrate(
        spark.createDataFrame(rows, "lang string, score double, toxic int")
    )
    assert dict(thresholds.collect()) == {"shy": 0.3, "loud": 0.71, None: 0.5}


def test_held_out_accuracy(spark, supplied_tables):
    data_dir = str(supplied_tables / "sf0.1")
    true_labels = dict(read_input_rows(data_dir, "labels", "doc_id", "toxic"))
    result = queries.toxicity_scores(spark, data_dir).collect()
    confusion_matrix = to_multiset(
        (true_labels[row.doc_id], row.predicted)
        for row in result
        if row.held_out and row.doc_id in true_labels
    )

    assert len(result) == len(read_input_rows(data_dir, "documents", "doc_id"))
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in result
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in result
    )
    assert (
        confusion_matrix[1, 1] >= 9 * confusion_matrix[1, 0]
        and confusion_matrix[1, 1] >= 9 * confusion_matrix[0, 1]
    )
    training_ids = {
        row.doc_id for row in queries.training_labels(spark, data_dir).collect()
    }
    assert training_ids.isdisjoint(row.doc_id for row in result if row.held_out)


def test_rejects_nothing_when_labels_or_documents_are_empty(spark):
    result_df = judge_toxicity(
        documents_with_language(spark, [(1, "qwixby"), (2, None)]), labels(spark, [])
    )
    assert [row.rejected for row in result_df.collect()] == [False, False]
    assert (
        judge_toxicity(
            documents_with_language(spark, []), labels(spark, [(1, 1)])
        ).collect()
        == []
    )
