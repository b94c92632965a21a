import re

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.samples import to_multiset, documents, get_executed_plan, random_text
from tests.llm.test_toxicity import make_labeled_examples
from tiltyard.llm.corpus import ARROW_BATCH_SETTING, prefer_small_batches

BENCHMARK_ITEM = random_text("item", 25)


def write_inputs(spark, data_dir, rows, labels):
    metadata_columns = {
        "lang": F.when(F.col("doc_id") > 3, "en"),
        "source": F.lit(None).cast("string"),
    }
    tables = {
        "documents": documents(spark, rows).withColumns(
            metadata_columns | {"n_chars": F.length("text").cast("long")}
        ),
        "labels": spark.createDataFrame(labels, "doc_id long, toxic int"),
        "benchmark": spark.createDataFrame(
            [(0, BENCHMARK_ITEM)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_pipeline_applies_every_stage(spark, tmp_path, word_tokenizer):
    labeled_rows = list(make_labeled_examples(120))
    long_text = random_text("long", 20_000)
    clean_rows = [row[:2] for row in labeled_rows if not row[2]] + [
        (1, long_text),
        (2, None),
        (None, random_text("no id", 40)),
    ]
    # The password is a dummy value for this test.
    secret_prefix = random_text("secret", 40) + " password="
    dirty_rows = [
        (3, long_text + " again"),
        (1, long_text),
        (4, ""),
        (5, f"so {BENCHMARK_ITEM} too"),
        (6, secret_prefix + "hunter22"),
    ]
    rows = (
        [row[:2] for row in labeled_rows if row[2]]
        + clean_rows
        + dirty_rows
        + [(0, long_text + " qwixby vexjaw")]
    )
    input_dir = write_inputs(spark, tmp_path, rows, [row[::2] for row in labeled_rows])

    token_ids_by_doc = {}
    for segment in (
        corpus_pipeline.run(spark, input_dir).orderBy("sequence_id", "offset").collect()
    ):
        token_ids_by_doc.setdefault(segment.doc_id, []).extend(
            np.frombuffer(segment.ids, "<u4").tolist()
        )
    tokenizer = Tokenizer.from_file(word_tokenizer)
    assert token_ids_by_doc == {
        doc_id: tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        for doc_id, text in [*clean_rows, (6, secret_prefix + "[REDACTED]")]
    }


@pytest.mark.parametrize("rows", [[], [(None, None), (1, "text")]])
def test_stages_preserve_schema_and_clean_rows(spark, tmp_path, rows):
    input_dir = write_inputs(spark, tmp_path, rows, [])
    docs = spark.read.parquet(f"{input_dir}/documents.parquet")
    *filter_stages, (_, packing_stage) = corpus_pipeline.STAGES
    for _, stage in filter_stages:
        result_df = stage(spark, docs, input_dir)
        assert result_df.dtypes == docs.dtypes
        assert to_multiset(result_df.collect()) == to_multiset(docs.collect())
    assert packing_stage(spark, docs, input_dir).count() == len(rows)


@pytest.mark.parametrize(
    "name", ["toxicity", "benchmark_decontamination", "secret_scans"]
)
def test_per_document_stage_evaluates_udf_once_without_shuffling_documents(
    spark, small_tables, monkeypatch, name
):
    recorded_writes = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args, **kwargs):
        recorded_writes.append((writer._df.inputFiles(), get_executed_plan(writer._df)))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    docs = spark.read.parquet(f"{small_tables}/documents.parquet")
    result_plan = get_executed_plan(
        dict(corpus_pipeline.STAGES)[name](spark, docs, small_tables)
    )
    document_plans = (
        "".join(
            plan for files, plan in recorded_writes if docs.inputFiles()[0] in files
        )
        + result_plan
    )
    assert len(re.findall("ArrowEvalPython|MapInArrow", document_plans)) == 1
    assert "Exchange hashpartitioning" not in result_plan


def test_configured_arrow_batch_size_is_not_overridden(spark):
    spark.conf.set(ARROW_BATCH_SETTING, "9m")
    prefer_small_batches(spark)
    assert spark.conf.get(ARROW_BATCH_SETTING) == "9m"
    spark.conf.unset(ARROW_BATCH_SETTING)
    prefer_small_batches(spark)
    assert spark.conf.get(ARROW_BATCH_SETTING) == "3m"
