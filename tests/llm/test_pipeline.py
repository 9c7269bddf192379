"""Per-stage and end-to-end tests for the corpus pipeline. Toxic terms and addresses are synthetic test data."""

from collections import Counter
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.texts import (
    replace_random_words,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support.failures import simulate_executor_loss
from tests.support.results import column, rows
from tillhouse.llm.corpus import DOCUMENT_COLUMNS, read_table, stored

DOCUMENT_COLUMN_TYPES = (pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64())
TOXIC_DOC_IDS = range(0, 150, 5)
COPY, NEAR_COPY, PRIVATE, NO_TEXT, BLANK, LONG = range(200, 206)


def write_corpus(output_dir, docs, labels_by_id):
    schema = pa.schema(zip(DOCUMENT_COLUMNS, DOCUMENT_COLUMN_TYPES, strict=True))
    records = [dict(zip(DOCUMENT_COLUMNS, row, strict=True)) for row in docs]
    pq.write_table(
        pa.Table.from_pylist(records, schema), output_dir / "documents.parquet"
    )
    labels = {
        "doc_id": pa.array(labels_by_id, pa.int64()),
        "toxic": pa.array(labels_by_id.values(), pa.int32()),
    }
    pq.write_table(pa.table(labels), output_dir / "labels.parquet")
    return str(output_dir)


@pytest.fixture(scope="module")
def corpus(tmp_path_factory):
    rng = Random(0)
    texts = {
        doc_id: generate_text(rng, 100) + " grob snarf" * (doc_id in TOXIC_DOC_IDS)
        for doc_id in range(150)
    }
    texts |= {
        COPY: texts[1],
        NEAR_COPY: replace_random_words(rng, texts[2], 1),
        PRIVATE: "write to jo@mail.example now",
    }
    texts |= {NO_TEXT: None, BLANK: "", LONG: generate_text(rng, 3000), None: "no id"}
    docs = [
        (doc_id, text, None, ("a", "b", None)[(doc_id or 0) % 3], -1)
        for doc_id, text in texts.items()
    ]
    labels_by_id = {doc_id: int(doc_id in TOXIC_DOC_IDS) for doc_id in range(120)}
    return write_corpus(
        tmp_path_factory.mktemp("corpus"), [*docs, docs[3]], labels_by_id
    )


@pytest.fixture(scope="module")
def outputs(spark, corpus):
    """Return each stage's output, adding conflicting input columns and simulating executor loss before each write."""
    docs = read_table(spark, corpus, "documents")
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, with_conflicting_columns(docs), corpus)
        simulate_executor_loss(spark)
        docs = stored(result)
        stage_outputs[name] = docs.toArrow()
    return stage_outputs


def test_intermediate_stages_return_document_schema(outputs):
    for result in list(outputs.values())[:-1]:
        assert (tuple(result.schema.names), tuple(result.schema.types)) == (
            DOCUMENT_COLUMNS,
            DOCUMENT_COLUMN_TYPES,
        )


def test_removes_toxic_documents_then_near_duplicates(outputs):
    non_toxic_ids = [doc_id for doc_id in range(150) if doc_id not in TOXIC_DOC_IDS]
    assert column(outputs["toxicity"], "doc_id") == [
        None,
        *sorted([*non_toxic_ids, 3]),
        *range(COPY, LONG + 1),
    ]
    assert column(outputs["near_duplicates"], "doc_id") == [
        *non_toxic_ids,
        PRIVATE,
        NO_TEXT,
        BLANK,
        LONG,
    ]


def test_redaction_changes_only_personal_data(outputs):
    before = rows(outputs["near_duplicates"])
    after = rows(outputs["personal_data"])
    changed = [new for old, new in zip(before, after, strict=True) if old != new]
    assert changed == [(PRIVATE, "write to [EMAIL] now", None, "b", 20)]


def test_mixing_meets_targets_and_all_sampled_rows_are_packed(outputs):
    word_counts = Counter()
    for source, text in rows(outputs["mixing"], "source", "text"):
        word_counts[source] += len(text.split())
    assert word_counts["a"] == word_counts[None] == 2 * 4000
    assert word_counts["b"] == pytest.approx(1.5 * 15_004 - 16_000, abs=1500)
    packed_doc_ids = [
        doc_id
        for doc_id, piece in rows(outputs["packing"], "doc_id", "piece")
        if piece == 0
    ]
    assert packed_doc_ids == column(outputs["mixing"], "doc_id")


def test_end_to_end_run_matches_stage_by_stage_output(spark, corpus, outputs):
    piece_cols = ("doc_id", "piece", "start", "length", "ids_crc32")
    assert rows(corpus_pipeline.run(spark, corpus), *piece_cols) == rows(
        outputs["packing"], *piece_cols
    )


def test_sequences_preserve_document_write_order(spark, corpus):
    order = Random(4).sample(range(30), 30)
    docs = table(spark, enumerate(order), at=pa.int64(), doc_id=pa.int64())
    sorted_docs = (
        docs.repartitionByRange(3, "at")
        .sortWithinPartitions("at")
        .withColumn("text", F.lit("a " * 3000))
    )
    packed = corpus_pipeline.pack_sequences(
        spark, with_conflicting_columns(stored(sorted_docs)), corpus
    )
    assert [doc_id for _, doc_id in rows(packed, "sequence_id", "doc_id")] == order


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert rows(corpus_pipeline.run(spark, write_corpus(tmp_path, [], {}))) == []
