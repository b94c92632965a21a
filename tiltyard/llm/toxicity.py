"""Toxicity scoring with a convolutional classifier and per-language rejection thresholds.

The model is trained on a bounded sample of labelled documents, then scores every document from its text alone,
without a shuffle. Thresholds are calibrated on all labelled documents held out from the training sample.
"""

from collections.abc import Iterator
from operator import itemgetter

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiltyard.llm.arrays import SLICE_BYTES, apply_in_slices, release_memory
from tiltyard.llm.cnn_training import train
from tiltyard.llm.corpus import (
    document_id,
    materialize_join_keys,
    text_hash,
    valid_utf8_text,
    row_struct,
    text_or_empty,
)
from tiltyard.llm.text_cnn import TextCnn
from tiltyard.llm.words import WordHasher
from tiltyard.operators.skew import join_skewed_lookup
from tiltyard.sinks.scratch import (
    release_materialized,
    materialize,
    materialize_and_measure,
)

SAMPLE_DOCUMENTS = 20_000
SAMPLE_BYTES = 20 << 20
DEFAULT_THRESHOLD = 0.5
MIN_CALIBRATION_EXAMPLES = 20
_CALIBRATION_PARTS = 5
_THRESHOLD_STEPS = 100


def judge_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    sample_documents: int = SAMPLE_DOCUMENTS,
    sample_bytes: int = SAMPLE_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``score``, the language's ``threshold`` and ``rejected`` for every input row.

    ``labels`` provides ``doc_id`` and ``toxic`` (0 or 1) for training. Null labels and labels with no matching document
    are ignored, and conflicting labels resolve to toxic. If there are no toxic examples, nothing is rejected. Null and
    empty texts are scored as having no words, long texts are not truncated, and invalid UTF-8 bytes act as word
    separators. A null ``lang`` is treated as a separate language. Duplicate rows and rows with null ids are preserved,
    extra columns are ignored, and empty input produces empty output.
    """
    return _classify_documents(documents, labels, sample_documents, sample_bytes).drop(
        "text_hash"
    )


def drop_toxic(
    documents: DataFrame,
    labels: DataFrame,
    sample_documents: int = SAMPLE_DOCUMENTS,
    sample_bytes: int = SAMPLE_BYTES,
) -> DataFrame:
    """Filter out the rows that ``judge_toxicity`` rejects, preserving all input columns."""
    join_key = F.struct("doc_id", "text_hash", "lang").alias("key")
    rejected = _classify_documents(
        documents, labels, sample_documents, sample_bytes
    ).filter("rejected")
    rows = documents.select(row_struct(), document_id(), text_hash(), _language())
    return (
        rows.select("row", join_key)
        .join(materialize_join_keys(rejected.select(join_key)), "key", "anti")
        .select("row.*")
    )


def sample_training_data(
    documents: DataFrame, labels: DataFrame, sample_documents: int, sample_bytes: int
) -> DataFrame:
    """Sample up to ``sample_documents`` distinct, untruncated texts totalling at most ``sample_bytes``.

    Each class gets half of both limits. Texts are selected in hash order, skipping any larger than a tenth of the
    class's byte budget. At least a fifth of each class is held out, unless that would be too few for calibration.
    """
    text_sizes = documents.select(
        document_id(), text_hash(), F.octet_length(text_or_empty()).alias("size")
    )
    by_text = text_sizes.join(labels, "doc_id").groupBy("text_hash")
    labelled, class_counts = materialize_and_measure(
        by_text.agg(
            (F.max("toxic") > 0).alias("is_toxic"), F.max("size").alias("size")
        ),
        clean=F.count_if(~F.col("is_toxic")),
        toxic=F.count_if("is_toxic"),
    )
    can_calibrate = (
        min(class_counts.values()) // _CALIBRATION_PARTS >= MIN_CALIBRATION_EXAMPLES
    )
    label_by_hash = {}
    for is_toxic, count in (
        (False, class_counts["clean"]),
        (True, class_counts["toxic"]),
    ):
        candidates = labelled.filter(
            (F.col("is_toxic") == is_toxic) & (F.col("size") <= sample_bytes // 20)
        )
        max_rows = min(
            count - can_calibrate * count // _CALIBRATION_PARTS, sample_documents // 2
        )
        remaining_bytes = sample_bytes // 2
        for row in candidates.orderBy("text_hash").limit(max_rows).collect():
            if (remaining_bytes := remaining_bytes - row.size) >= 0:
                label_by_hash[row.text_hash] = int(is_toxic)
    release_materialized(labelled)

    sample_labels = pa.table(
        {
            "text_hash": pa.array(label_by_hash.keys(), pa.int64()),
            "toxic": pa.array(label_by_hash.values(), pa.int8()),
        }
    )
    texts = documents.select(text_hash(), valid_utf8_text())
    return texts.join(
        F.broadcast(documents.sparkSession.createDataFrame(sample_labels)), "text_hash"
    ).distinct()


def fit_classifier(sample: DataFrame) -> bytes:
    """Train in a single task on the bounded output of ``sample_training_data`` and return the serialized model.

    Only the 16 MB model is collected. It stays serialized until the scoring tasks load it with ``TextCnn.from_bytes``.
    """

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        hash_words = WordHasher()
        rows = sorted(
            (row for batch in batches for row in batch.to_pylist()),
            key=itemgetter("text_hash"),
        )
        hashed_texts = (hash_words(pa.array([row.pop("text")])) for row in rows)
        model_bytes = train(hashed_texts, [row["toxic"] for row in rows]).to_bytes()
        release_memory()
        for offset in range(0, len(model_bytes), SLICE_BYTES):
            yield pa.record_batch(
                {"part": [model_bytes[offset : offset + SLICE_BYTES]]}
            )

    model_chunks = (
        sample.repartition(1).mapInArrow(train_partition, "part binary").collect()
    )
    return (
        b"".join(row.part for row in model_chunks)
        if model_chunks
        else train([], []).to_bytes()
    )


def toxicity_score(text: Column, broadcast_model: Broadcast) -> Column:
    """Compute a ``score`` from 0 to 1 for non-null, valid UTF-8 text, using the broadcast ``fit_classifier`` result."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = TextCnn.from_bytes(broadcast_model.value)
        hash_words = WordHasher()
        for texts in batches:
            yield apply_in_slices(
                lambda chunk: pa.array(model.scores(hash_words(chunk))), texts
            )

    # Mark as nondeterministic, or Spark would copy the UDF into inferred filters and score each text several times.
    return score.asNondeterministic()(text).alias("score")


def calibrate(
    examples: DataFrame, min_examples: int = MIN_CALIBRATION_EXAMPLES
) -> DataFrame:
    """For each ``lang``, find the ``threshold`` on ``score``, in steps of 0.01, that maximizes F1 for ``toxic``.

    Ties go to the threshold closest to 0.5. Languages with fewer than ``min_examples`` in either class are omitted.
    """
    histogram = examples.groupBy(
        "lang", F.floor(F.col("score") * _THRESHOLD_STEPS).alias("level")
    ).agg(
        F.count_if(F.col("toxic") > 0).alias("toxic"),
        F.count_if(F.col("toxic") <= 0).alias("clean"),
    )
    is_rejected = (F.col("level") >= F.col("step")).cast("int")
    confusion_counts = (
        histogram.withColumn(
            "step", F.explode(F.sequence(F.lit(1), F.lit(_THRESHOLD_STEPS - 1)))
        )
        .groupBy("lang", (F.col("step") / _THRESHOLD_STEPS).alias("threshold"))
        .agg(
            F.sum(F.col("toxic") * is_rejected).alias("caught"),
            F.sum(F.col("clean") * is_rejected).alias("wronged"),
            F.sum("toxic").alias("toxic"),
            F.sum("clean").alias("clean"),
        )
        .filter(F.least("toxic", "clean") >= max(min_examples, 1))
    )
    f1 = F.expr("2 * caught / (caught + wronged + toxic)")
    distance = F.abs(F.col("threshold") - DEFAULT_THRESHOLD)
    return confusion_counts.groupBy("lang").agg(
        F.min_by("threshold", F.struct(-f1, distance, "threshold")).alias("threshold")
    )


def _classify_documents(
    documents: DataFrame, labels: DataFrame, sample_documents: int, sample_bytes: int
) -> DataFrame:
    unique_labels = _deduplicate_labels(labels)
    sample = materialize(
        sample_training_data(documents, unique_labels, sample_documents, sample_bytes)
    )
    broadcast_model = documents.sparkSession.sparkContext.broadcast(
        fit_classifier(sample)
    )
    release_memory()
    score = toxicity_score(valid_utf8_text(), broadcast_model)
    scores = materialize(
        documents.select(document_id(), text_hash(), _language(), score)
    )
    broadcast_model.destroy()
    holdout = scores.join(unique_labels, "doc_id").join(
        F.broadcast(sample.select("text_hash")), "text_hash", "anti"
    )
    # Deduplicate texts so that a heavily duplicated one does not determine its language's threshold.
    return _apply_thresholds(scores, calibrate(holdout.drop("doc_id").distinct()))


def _deduplicate_labels(labels: DataFrame) -> DataFrame:
    toxic = F.col("toxic").cast("int")
    return (
        labels.filter(toxic.isNotNull())
        .groupBy(document_id())
        .agg(F.max(toxic).alias("toxic"))
    )


def _language() -> Column:
    return F.col("lang").cast("string").alias("lang")


def _apply_thresholds(scored: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Add ``threshold`` and ``rejected``. The join key is wrapped in a struct to make the join null-safe."""
    lookup = thresholds.select(F.struct("lang").alias("language"), "threshold")
    joined = join_skewed_lookup(
        scored.withColumn("language", F.struct("lang")), lookup, "language", "left"
    ).drop("language")
    return joined.fillna({"threshold": DEFAULT_THRESHOLD}).withColumn(
        "rejected", F.expr("score >= threshold")
    )
