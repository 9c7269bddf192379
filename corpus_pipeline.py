"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory. All stages except the
last return only the columns of `documents`. Empty input produces empty output at every stage, and text is never
truncated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import mixing
from tillhouse.llm.corpus import (
    DOCUMENT_COLUMNS,
    read_table,
    scratch,
    stored,
    write_order_key,
)
from tillhouse.llm.near_duplicates import drop_near_duplicates
from tillhouse.llm.personal_data import find_personal_data, redact
from tillhouse.llm.queries import sequence_layout, training_labels
from tillhouse.llm.toxicity import drop_toxic, fit_toxicity


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows classified as toxic by a model trained on the `labels` table.

    Classification uses only the text, treating null as empty. Duplicate rows and null ids get no special handling.
    """
    return drop_toxic(
        docs.select(*DOCUMENT_COLUMNS),
        fit_toxicity(docs, training_labels(spark, sf_dir)),
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest `doc_id` in each near-duplicate cluster (80% similarity over five-word shingles).

    Rows with null or blank text are kept. Rows with a null id are dropped; for duplicate ids, the maximum row is kept.
    """
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars` for redacted rows. Other rows pass through unchanged."""
    spans_df = find_personal_data(docs.select(*DOCUMENT_COLUMNS))
    redacted_df = spans_df.withColumn("text", redact(F.col("text"), F.col("spans")))
    n_chars = F.when(F.size("spans") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return redacted_df.withColumn("n_chars", n_chars).drop("spans")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document 0-2 times, in training order, with source weights 3, 1, 2 assigned round-robin.

    A document sampled twice yields two rows with the same id. Null is treated as a separate source. Rows with no words
    or a null id are dropped; for duplicate ids, the maximum row is used.
    """
    doc_sizes = mixing.compute_document_sizes(docs)
    mix_plan = mixing.plan_mix(
        doc_sizes, mixing.assign_schedules_round_robin(doc_sizes)
    )
    return mixing.apply_mix_plan(docs.select(*DOCUMENT_COLUMNS), mix_plan).drop(
        "position"
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including those with duplicate or null ids, into 4,096-token sequences.

    Sequences are filled from contiguous ranges of rows in write order, and sequence ids follow that order. Null text
    is treated as empty.
    """
    return sequence_layout(docs, write_order_key(docs))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("personal_data", redact_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    with scratch(spark) as materialize:
        for _, stage in upstream_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return stored(final_stage(spark, docs, sf_dir))
