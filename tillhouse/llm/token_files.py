"""Read and write a corpus as files of Simple-8b encoded token ids, sorted by ascending `doc_id`.

`tokens/` contains one file per `doc_id` range partition, with one row per document:

    doc_id, n_tokens      the document id and its token count, including the end token
    part, start_in_part   the partition id and the document's token offset within the partition
    words                 little-endian Simple-8b words, in blocks of `BLOCK_IDS` token ids
    block_offsets         the word offset of each block, followed by the total word count

`parts/` contains each partition's global token offset. It is written last, so a directory without it is incomplete.
Parquet is only a container format: it lets Spark commit the files on any file system, even when tasks are retried.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import simple8b
from tillhouse.llm.batches import (
    to_binary_array,
    to_list_array,
    map_arrow_slices,
    map_text_slices,
    lengths_to_offsets,
    ranges,
    get_bytes_and_offsets,
    slices,
)
from tillhouse.llm.compression import compress, decompress
from tillhouse.llm.corpus import deduplicate_by_key
from tillhouse.llm.tokenizing import Encoder
from tillhouse.operators.joins import join_dimension
from tillhouse.operators.ordered import running_sum, with_running_aggregates
from tillhouse.session import get_shuffle_partitions

BLOCK_IDS = 256

_TOKENS_SCHEMA = "doc_id long, n_tokens long, part int, start_in_part long, words binary, block_offsets array<int>"
_PARTS_SCHEMA = "part int, part_start long"
# The words are already bit-packed, so skip compression. Small row groups keep reader and writer buffers small.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 * 2**20),
}


def write_tokens(docs: DataFrame, path: str, encoder: Encoder) -> None:
    """Tokenize each text without truncation and write its token ids, followed by the end token, to `path`.

    `path` must not already contain token files. A null or empty text produces only the end token, and an empty table
    produces empty files. Rows with a null `doc_id` are dropped, duplicate ids keep the greatest text, and other columns
    are ignored.
    """
    sorted_texts = _range_partition_texts(
        deduplicate_by_key(docs, "doc_id", "text"),
        get_shuffle_partitions(docs.sparkSession),
    )
    encoded = sorted_texts.mapInArrow(
        partial(_encode_partition, encoder=encoder), _TOKENS_SCHEMA
    )
    encoded.write.options(**_PARQUET_OPTIONS).parquet(f"{path}/tokens")
    tokens = docs.sparkSession.read.schema(_TOKENS_SCHEMA).parquet(f"{path}/tokens")
    partition_totals = tokens.groupBy("part").agg(F.sum("n_tokens").alias("n_tokens"))
    running_totals = with_running_aggregates(
        partition_totals, [], ["part"], through=running_sum(F.col("n_tokens"))
    )
    running_totals.select(
        "part", (F.col("through") - F.col("n_tokens")).alias("part_start")
    ).write.parquet(f"{path}/parts")


def read_tokens(
    spark: SparkSession, path: str, start: int = 0, end: int = 2**63 - 1
) -> DataFrame:
    """Return `doc_id`, `start`, `n_tokens` and `ids` (little-endian uint32 values) for each stored document.

    The `start` column is the row's token offset in the corpus. The `start` and `end` arguments restrict the result to
    the token range [start, end), and only blocks that overlap this range are decoded.
    """
    partition_offsets = spark.read.schema(_PARTS_SCHEMA).parquet(f"{path}/parts")
    tokens = join_dimension(
        spark.read.schema(_TOKENS_SCHEMA).parquet(f"{path}/tokens"),
        partition_offsets,
        "part",
        broadcast=True,
    )
    doc_offset = F.col("part_start") + F.col("start_in_part")
    slice_start = F.greatest(start - doc_offset, F.lit(0))
    slice_end = F.least(end - doc_offset, F.col("n_tokens"))
    word_start = F.col("block_offsets")[F.floor(slice_start / BLOCK_IDS).cast("int")]
    word_end = F.col("block_offsets")[F.ceil(slice_end / BLOCK_IDS).cast("int")]
    sliced = tokens.filter(slice_start < slice_end).select(
        "doc_id",
        (doc_offset + slice_start).alias("start"),
        (slice_end - slice_start).alias("n_tokens"),
        (slice_start % BLOCK_IDS).alias("skipped"),
        F.substring("words", 8 * word_start + 1, 8 * (word_end - word_start)).alias(
            "words"
        ),
    )
    return map_arrow_slices(
        sliced,
        "words",
        partial(map, _decode_batch),
        "doc_id long, start long, n_tokens long, ids binary",
    )


def _range_partition_texts(texts: DataFrame, num_partitions: int) -> DataFrame:
    """Compress and evenly range-partition texts by `doc_id`. Bounds use only the ids, so the texts are read once."""
    bounds = np.array(
        texts.approxQuantile(
            "doc_id",
            [i / num_partitions for i in range(num_partitions)],
            0.01 / num_partitions,
        )[1:]
    )

    def compress_and_assign_partitions(batch: pa.RecordBatch) -> pa.RecordBatch:
        partition_ids = np.searchsorted(bounds, batch["doc_id"].to_numpy()).astype(
            np.int32
        )
        sizes = pc.binary_length(batch["text"]).cast(pa.int32())
        frames = compress(batch["text"])
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "part": partition_ids,
                "size": sizes,
                "frame": frames,
            }
        )

    compressed = map_text_slices(
        texts,
        partial(map, compress_and_assign_partitions),
        "doc_id long, part int, size int, frame binary",
    )
    return compressed.repartitionById(num_partitions, "part").sortWithinPartitions(
        "doc_id"
    )


def _encode_partition(
    batches: Iterable[pa.RecordBatch], encoder: Encoder
) -> Iterator[pa.RecordBatch]:
    tokens_written = 0
    for batch in (
        input_batch[rows]
        for input_batch in batches
        for rows in slices(lengths_to_offsets(input_batch["size"].to_numpy()))
    ):
        ids, offsets = encoder.encode(decompress(batch["frame"]))
        block_counts = -(-np.diff(offsets) // BLOCK_IDS)
        doc_block_offsets = lengths_to_offsets(block_counts)
        block_starts = np.repeat(offsets[:-1], block_counts) + BLOCK_IDS * ranges(
            np.zeros_like(block_counts), block_counts
        )
        words, word_offsets = simple8b.encode(ids, np.append(block_starts, len(ids)))
        doc_word_offsets = word_offsets[doc_block_offsets]
        block_offsets = word_offsets[
            ranges(doc_block_offsets[:-1], doc_block_offsets[1:] + 1)
        ] - np.repeat(doc_word_offsets[:-1], block_counts + 1)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": np.diff(offsets),
                "part": batch["part"],
                "start_in_part": tokens_written + offsets[:-1],
                "words": to_binary_array(words, doc_word_offsets),
                "block_offsets": to_list_array(
                    block_offsets.astype(np.int32), lengths_to_offsets(block_counts + 1)
                ),
            }
        )
        tokens_written += len(ids)


def _decode_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    data, byte_offsets = get_bytes_and_offsets(batch["words"])
    ids, offsets = simple8b.decode(data.view("<u8"), byte_offsets // 8)
    counts = batch["n_tokens"].to_numpy()
    starts = offsets[:-1] + batch["skipped"].to_numpy()
    if (starts + counts > offsets[1:]).any():
        raise ValueError(
            "The token files are damaged: a document has fewer ids than it claims"
        )
    if counts.sum() < len(ids):
        ids = ids[ranges(starts, starts + counts)]
    metadata = batch.select(["doc_id", "start", "n_tokens"])
    return metadata.append_column(
        "ids", to_binary_array(ids.astype("<u4"), lengths_to_offsets(counts))
    )
