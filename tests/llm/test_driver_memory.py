"""Check that models and vocabularies stay serialized on the Spark driver and are only deserialized in tasks."""

import json
import os
import tracemalloc

from tokenizers import Tokenizer

from tests.llm.test_toxicity import (
    make_labeled_examples,
    labels,
    documents_with_language,
)
from tiltyard.llm.tokenizer import SharedTokenizer
from tiltyard.llm.toxicity import judge_toxicity


def measure_peak_memory(func, *args):
    """Return the call's result and its peak Python memory usage in this process. A warm-up call excludes imports."""
    func(*args)
    tracemalloc.start()
    try:
        return func(*args), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_driver_holds_only_model_parts_and_archive(spark):
    rows = list(make_labeled_examples(120))
    docs = documents_with_language(spark, [row[:2] for row in rows])
    labels_df = labels(spark, [row[::2] for row in rows])

    scored_df, peak_bytes = measure_peak_memory(judge_toxicity, docs, labels_df)

    assert peak_bytes < 40 << 20
    assert {row.doc_id: row.rejected for row in scored_df.collect()} == {
        row[0]: bool(row[2]) for row in rows
    }


def test_driver_holds_only_serialized_tokenizer(spark, word_tokenizer):
    shared_tokenizer, peak_bytes = measure_peak_memory(
        SharedTokenizer, spark, word_tokenizer
    )

    assert peak_bytes < 2 * os.path.getsize(word_tokenizer)
    assert shared_tokenizer.largest_id == max(
        Tokenizer.from_file(word_tokenizer).get_vocab().values()
    )


def test_truncation_and_padding_are_disabled_on_load(spark, word_tokenizer, tmp_path):
    tokenizer = Tokenizer.from_file(word_tokenizer)
    expected_config = json.loads(tokenizer.to_str()) | {
        "truncation": None,
        "padding": None,
    }
    tokenizer.enable_truncation(2)
    tokenizer.enable_padding(length=50)
    tokenizer.save(path := str(tmp_path / "limited.json"))

    assert json.loads(SharedTokenizer(spark, path).load().to_str()) == expected_config
