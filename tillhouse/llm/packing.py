"""Pack documents into as few training sequences as possible, splitting only those that exceed the sequence length."""

from __future__ import annotations

from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import (
    to_binary_array,
    map_text_slices,
    lengths_to_offsets,
    prepare_workers,
    ranges,
)
from tillhouse.llm.bin_search import best_fit_decreasing, improve_packing
from tillhouse.llm.corpus import bucket, stored
from tillhouse.llm.tokenizing import Encoder
from tillhouse.operators.ordered import row_number, with_running_aggregates

SEQUENCE_TOKENS = 4096
SHARD_PIECES = 16_384

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_IDS_PER_SHARD = 2**32


def tokenize_into_pieces(
    docs: DataFrame,
    encoder: Encoder,
    capacity: int = SEQUENCE_TOKENS,
    position: Column | None = None,
) -> DataFrame:
    """Tokenize each text, append the EOS token, and split the result into pieces every `capacity` tokens.

    Returns `doc_id`, `piece` (zero-based), `start`, `length` and `ids` (little-endian uint32 token ids). A null or
    empty text produces only the EOS token. Every row is treated as a document, even if its `doc_id` is null or
    duplicated, as happens after mixing. Other columns are ignored. If given, a document's training `position` is
    propagated to its pieces under that name.
    """
    passthrough_cols = [] if position is None else [position.alias("position")]
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), "text", *passthrough_cols
    )
    schema = ", ".join(
        [
            _PIECE_SCHEMA,
            *(f"{name} {dtype}" for name, dtype in texts.drop("doc_id", "text").dtypes),
        ]
    )
    return map_text_slices(
        texts,
        partial(
            map, partial(_tokenize_and_split_batch, encoder=encoder, capacity=capacity)
        ),
        schema,
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    shard_pieces: int = SHARD_PIECES,
    order_by: str | None = None,
) -> DataFrame:
    """Assign each piece a `sequence_id` and a contiguous, zero-based `offset`, replacing any columns of those names.

    Pieces are hash-partitioned into shards of about `shard_pieces`, and one task packs each shard using only the
    lengths. Sharding adds at most about one sequence per shard. Every row, including duplicates, is assigned exactly
    once, and empty input gives an empty result. A `length` that is null or outside 1 to `capacity` raises an error.

    With `order_by`, pieces are instead range-partitioned by that column, nulls first, splitting ties across shards
    as needed. Pieces stay within their range and sequence ids increase with it, so packing preserves the curriculum.
    """
    pieces = pieces.drop("sequence_id", "offset")
    # The generated row ids depend on partitioning, so materialize them before any downstream use.
    indexed_pieces = stored(
        pieces.select(
            F.monotonically_increasing_id().alias("number"),
            F.struct("*").alias("piece"),
        )
    )
    prepare_workers(pieces.sparkSession)
    assignments = (
        _assign_shards(indexed_pieces, shard_pieces, order_by)
        .groupBy("shard")
        .applyInArrow(
            lambda shard: _pack_shard(shard, capacity),
            "number long, sequence_id long, offset long",
        )
    )
    return indexed_pieces.join(assignments, "number").select(
        "piece.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Build one training row per `sequence_id`, with the concatenated `ids` and the pieces' `doc_ids` and `offsets`."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids",
                F.lit(b""),
                lambda acc, token_ids: F.concat(acc, token_ids),
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _tokenize_and_split_batch(
    batch: pa.RecordBatch, encoder: Encoder, capacity: int
) -> pa.RecordBatch:
    token_ids, offsets = encoder.encode(batch["text"])
    piece_counts = -(-np.diff(offsets) // capacity)
    doc_indices = np.repeat(np.arange(len(batch)), piece_counts)
    piece_indices = ranges(np.zeros_like(piece_counts), piece_counts)
    piece_offsets = np.append(
        offsets[doc_indices] + piece_indices * capacity, len(token_ids)
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * capacity,
            "length": np.diff(piece_offsets),
            "ids": to_binary_array(token_ids, piece_offsets),
            **{
                name: batch[name].take(doc_indices)
                for name in batch.drop_columns(["doc_id", "text"]).column_names
            },
        }
    )


def _assign_shards(
    indexed_pieces: DataFrame, shard_pieces: int, order_by: str | None
) -> DataFrame:
    """Return each piece's row id (`number`), `length`, `shard` and global sort key (`place`)."""
    num_pieces = max(1, indexed_pieces.count())
    num_shards = ceil(num_pieces / shard_pieces)
    if order_by is None:
        lengths = indexed_pieces.select("number", "piece.length")
        return lengths.withColumns(
            {"place": F.col("number"), "shard": bucket(num_shards, "number")}
        )
    lengths = indexed_pieces.select(
        "number", "piece.length", F.col("piece")[order_by].alias("position")
    )
    ranked = with_running_aggregates(
        lengths, [], ["position", "number"], place=row_number()
    ).drop("position")
    return ranked.withColumn(
        "shard", F.floor((F.col("place") - 1) / ceil(num_pieces / num_shards))
    )


def _pack_shard(shard: pa.Table, capacity: int) -> pa.Table:
    """Bin-pack one shard and number its sequences by the token-weighted mean rank of their pieces."""
    # Sort to keep packing deterministic: a retried task may receive its rows in a different order.
    shard = shard.sort_by("place")
    sizes = shard["length"].fill_null(0).to_numpy().astype(np.int64)
    if sizes.min() < 1 or sizes.max() > capacity:
        raise ValueError(f"Every piece needs a length from 1 to {capacity}")
    bins = improve_packing(sizes, best_fit_decreasing(sizes, capacity), capacity)
    mean_ranks = np.bincount(bins, sizes * np.arange(len(sizes))) / np.bincount(
        bins, sizes
    )
    bins = np.argsort(np.argsort(mean_ranks, kind="stable"))[bins]
    order = np.argsort(bins, kind="stable")
    bins = bins[order]
    shard_offsets = lengths_to_offsets(sizes[order])[:-1]
    return pa.table(
        {
            "number": shard["number"].take(order),
            "sequence_id": shard["shard"][0].as_py() * _IDS_PER_SHARD + bins,
            "offset": shard_offsets - shard_offsets[np.searchsorted(bins, bins)],
        }
    )
