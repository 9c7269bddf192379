"""Tests that operators returning whole rows preserve extra columns with unusual names and types."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.texts import table
from tillhouse.llm import mixing
from tillhouse.llm.near_duplicates import drop_near_duplicates


@pytest.fixture(params=["unique ids", "repeated ids", "repeated ids and a map"])
def docs(spark, request):
    records = [("one two", 1, "web"), ("one two", 2, "web"), ("three four", 3, "web")]
    records += [("a lesser text", 1, "web"), records[2]] * request.param.startswith(
        "repeated"
    )
    tags = (
        F.create_map(F.lit("topic"), F.col("text"))
        if request.param.endswith("map")
        else F.array("text")
    )
    extra_cols = [
        F.col("text").alias("page.title"),
        F.lit(1).alias("row"),
        F.lit(2).alias("row"),
        tags.alias("a`b"),
    ]
    return table(
        spark, records, text=pa.string(), doc_id=pa.int64(), source=pa.string()
    ).select("*", *extra_cols)


def assert_rows_preserved(docs, result, doc_ids):
    originals = {
        row.doc_id: row for row in docs.collect() if row.text != "a lesser text"
    }
    assert result.dtypes == docs.dtypes
    assert sorted(result.collect(), key=lambda row: row.doc_id) == [
        originals[doc_id] for doc_id in doc_ids
    ]


def test_drop_near_duplicates_preserves_all_columns(docs):
    assert_rows_preserved(docs, drop_near_duplicates(docs), [1, 3])


def test_apply_mix_plan_preserves_all_columns(docs):
    plan = docs.sparkSession.range(1, 3).select(
        F.col("id").alias("doc_id"), F.lit([0.25, 0.75]).alias("positions")
    )
    assert_rows_preserved(
        docs, mixing.apply_mix_plan(docs, plan).drop("position"), [1, 1, 2, 2]
    )
