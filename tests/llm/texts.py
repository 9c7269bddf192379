"""Helpers for building synthetic test texts and DataFrames."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "block bucket count digest end family found ids kept key label length number part piece position rank row score "
    "shard size spans start toxic value"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "a",
    "Ünï cödé 😀 文字 x y",
    "nul\x00byte",
    "tab\tand\x0bform\x0cfeed ",
]


def words(rng: Random, count: int) -> list[str]:
    """Generate words from random letters. Duplicates are rare."""
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzéß", k=rng.randint(3, 9)))
        for _ in range(count)
    ]


def generate_text(rng: Random, num_words: int) -> str:
    """Generate a text of `num_words` random words."""
    return " ".join(words(rng, num_words))


def replace_random_words(rng: Random, text: str, num_words: int) -> str:
    """Return the text with `num_words` randomly chosen words replaced."""
    tokens = text.split(" ")
    for index, word in zip(
        rng.sample(range(len(tokens)), num_words), words(rng, num_words), strict=True
    ):
        tokens[index] = word
    return " ".join(tokens)


def table(
    spark: SparkSession, rows: Iterable[Sequence[object]], **column_types: pa.DataType
) -> DataFrame:
    """Create a three-partition DataFrame from the given rows and column types."""
    records = [dict(zip(column_types, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, pa.schema(column_types))
    ).repartition(3)


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame with `doc_id`, `text` and extra columns that conflict with the operators' internal names."""
    return with_conflicting_columns(
        table(spark, rows, doc_id=pa.int64(), text=pa.string())
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a constant column for each name in `CONFLICTING_COLUMN_NAMES`."""
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def read_texts_by_id(data_dir: str) -> dict[int, str]:
    """Read a sample dataset's documents as a mapping from `doc_id` to text."""
    columns = pq.read_table(f"{data_dir}/documents.parquet").to_pydict()
    return dict(zip(columns["doc_id"], columns["text"], strict=True))
