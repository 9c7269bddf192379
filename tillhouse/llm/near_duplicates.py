"""Near-duplicate clustering using an inverted-index join on MinHash signatures.

1. Deduplicate documents with identical shingle sets, keeping one representative.
2. Index each representative by every (coordinate, value) of its signature and compute the posting list lengths. Two
   signatures that meet the collision threshold must share one of their shortest lists (the prefix). Lists with the
   same minimum document id form a neighbourhood, and each document is assigned to the neighbourhoods of its prefix.
   Most documents belong to none.
3. Count collisions within each block of a neighbourhood and verify candidates against the full shingle sets. A task
   emits at most one edge per document in a block, never all pairs.
4. Hash-partition any neighbourhood too large for one block twice, which connects most of it. Only documents outside
   its largest component are then compared against every block, so no edge that affects the components is lost.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tillhouse.llm.batches import map_text_slices
from tillhouse.llm.components import connected_components
from tillhouse.llm.corpus import (
    CheckpointFunction,
    bucket,
    deduplicate_by_key,
    deduplicate_rows_by_key,
    scratch,
    stored,
)
from tillhouse.llm.minhash import CollisionIndex, MinHash
from tillhouse.operators.joins import join_dimension
from tillhouse.session import get_shuffle_partitions

BLOCK_DOCUMENTS = 512

# A document occupies one block slot per this many shingles, rounded up.
_SHINGLES_PER_BLOCK_SLOT = 2048
_EDGES_PER_BATCH = 10_000


def near_duplicate_groups(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Cluster near-duplicates, returning `doc_id`, `n_shingles`, `component_id` and `kept` for each document.

    `component_id` is the smallest id in the connected component, and `kept` flags the document with that id.

    Words are split on ASCII whitespace, with A-Z lowercased. Texts are never truncated. A null or blank text has no
    shingles and matches nothing. Rows with a null `doc_id` are dropped, duplicate ids keep the greatest text, and
    other columns are ignored. `block_documents` bounds task memory and does not affect the result.
    """
    texts = deduplicate_by_key(docs, "doc_id", "text")
    with scratch(docs.sparkSession) as checkpoint:
        schema = "doc_id long, n_shingles long, digest binary, signature array<long>"
        sketches = checkpoint(
            map_text_slices(texts, partial(_compute_sketches, minhash=minhash), schema)
        )
        representative_ids = (
            sketches.filter(F.col("n_shingles") > 0)
            .groupBy("digest")
            .agg(F.min("doc_id").alias("first_id"))
        )
        representatives = sketches.join(
            representative_ids, F.col("doc_id") == F.col("first_id"), "left_semi"
        )
        candidates = checkpoint(
            join_dimension(
                texts,
                checkpoint(_find_candidates(representatives, minhash)),
                "doc_id",
                broadcast=True,
            )
        )
        components = _find_components(
            candidates, minhash, block_documents, checkpoint
        ).withColumnRenamed("doc_id", "first_id")
        labelled = join_dimension(
            join_dimension(sketches, representative_ids, "digest", "left"),
            components,
            "first_id",
            "left",
        )
        component_id = F.coalesce("linked_id", "first_id", "doc_id")
        is_canonical = component_id == F.col("doc_id")
        return stored(
            labelled.select(
                "doc_id",
                "n_shingles",
                component_id.alias("component_id"),
                is_canonical.alias("kept"),
            )
        )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep the row with the smallest `doc_id` in each group from `near_duplicate_groups`, preserving all columns."""
    unique_docs = deduplicate_rows_by_key(docs, "doc_id", "text")
    duplicate_ids = (
        near_duplicate_groups(unique_docs, minhash)
        .filter(~F.col("kept"))
        .select("doc_id")
    )
    keyed_rows = unique_docs.select("doc_id", F.struct("*").alias("row"))
    return join_dimension(
        keyed_rows, duplicate_ids, "doc_id", "left_anti", broadcast=True
    ).select("row.*")


def _compute_sketches(
    batches: Iterable[pa.RecordBatch], minhash: MinHash
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        shingle_sets = list(minhash.shingle_sets(batch["text"]))
        signatures = [
            minhash.signature(shingles) if len(shingles) else None
            for shingles in shingle_sets
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": [len(shingles) for shingles in shingle_sets],
                "digest": [
                    xxh3_128_digest(shingles.tobytes()) for shingles in shingle_sets
                ],
                "signature": pa.array(signatures, pa.list_(pa.int64())),
            }
        )


def _find_candidates(sketches: DataFrame, minhash: MinHash) -> DataFrame:
    """Return documents with enough shared keys to have a match, along with the `neighbourhoods` of their prefixes."""
    postings = sketches.select("doc_id", F.explode("signature").alias("key"))
    key_stats = postings.groupBy("key").agg(
        F.count("*").alias("length"), F.min("doc_id").alias("first_id")
    )
    # Drop keys unique to one document: they would sort first in the prefix but cannot produce a match.
    shared_postings = join_dimension(
        postings, key_stats.filter(F.col("length") > 1), "key"
    )
    rarest_first = F.sort_array(F.collect_list(F.struct("length", "key", "first_id")))
    prefix_length = F.size("lists") - minhash.min_collisions + 1
    return (
        shared_postings.groupBy("doc_id")
        .agg(rarest_first.alias("lists"))
        .filter(prefix_length > 0)
        .select(
            "doc_id",
            F.array_distinct(F.slice("lists.first_id", 1, prefix_length)).alias(
                "neighbourhoods"
            ),
        )
        .join(sketches.select("doc_id", "n_shingles"), "doc_id")
    )


def _find_components(
    candidates: DataFrame,
    minhash: MinHash,
    block_documents: int,
    checkpoint: CheckpointFunction,
) -> DataFrame:
    """Map candidates to the smallest id in their connected component."""
    members = candidates.select(
        "doc_id",
        "n_shingles",
        "text",
        F.explode("neighbourhoods").alias("neighbourhood"),
    )
    members = join_dimension(
        members,
        checkpoint(_count_blocks(members, "blocks", block_documents)),
        "neighbourhood",
        broadcast=True,
    )
    salted = members.withColumn(
        "deal", F.explode(_index_range(F.least("blocks", F.lit(2))))
    )
    blocks = _build_block_rows(
        salted,
        F.col("deal"),
        bucket(F.col("blocks"), "deal", "doc_id"),
        F.col("doc_id"),
        probes=True,
    )
    components = connected_components(_find_edges(blocks, minhash), checkpoint)

    multi_block_members = members.filter(F.col("blocks") > 1)
    if multi_block_members.select("doc_id").count() == 0:
        return components
    labelled = checkpoint(
        multi_block_members.join(components, "doc_id", "left").withColumn(
            "label", F.coalesce("linked_id", "doc_id")
        )
    )
    return connected_components(
        components.unionByName(
            _find_edges(
                _build_residual_blocks(labelled, block_documents, checkpoint), minhash
            )
        ),
        checkpoint,
    )


def _build_residual_blocks(
    members: DataFrame, block_documents: int, checkpoint: CheckpointFunction
) -> DataFrame:
    """Build blocks that pair each member outside its neighbourhood's largest component with every member once."""
    component_sizes = members.groupBy("neighbourhood", "label").count()
    largest_components = component_sizes.groupBy("neighbourhood").agg(
        F.max(F.struct("count", "label"))["label"].alias("main_label")
    )
    residuals = join_dimension(
        members, checkpoint(largest_components), "neighbourhood"
    ).filter(F.col("label") != F.col("main_label"))
    block_counts = checkpoint(_count_blocks(residuals, "stray_blocks", block_documents))
    probe_side = join_dimension(residuals, block_counts, "neighbourhood").withColumn(
        "other", F.explode(_index_range(F.col("blocks")))
    )
    build_side = join_dimension(members, block_counts, "neighbourhood").withColumn(
        "other", F.explode(_index_range(F.col("stray_blocks")))
    )
    other_block = F.col("other")
    label = F.col("label")
    return _build_block_rows(
        probe_side,
        bucket(F.col("stray_blocks"), "doc_id"),
        other_block,
        label,
        probes=True,
    ).unionByName(
        _build_block_rows(
            build_side,
            other_block,
            bucket(F.col("blocks"), "doc_id"),
            label,
            probes=False,
        )
    )


def _count_blocks(
    members: DataFrame, output_col: str, block_documents: int
) -> DataFrame:
    num_slots = F.sum(F.ceil(F.col("n_shingles") / _SHINGLES_PER_BLOCK_SLOT))
    return members.groupBy("neighbourhood").agg(
        F.least(F.ceil(num_slots / block_documents), F.count("*")).alias(output_col)
    )


def _index_range(count: Column) -> Column:
    return F.sequence(F.lit(0), count - 1)


def _build_block_rows(
    members: DataFrame,
    first_index: Column,
    second_index: Column,
    label: Column,
    probes: bool,
) -> DataFrame:
    block_key = F.concat_ws("/", "neighbourhood", first_index, second_index)
    return members.select(
        block_key.alias("block"),
        F.lit(probes).alias("probes"),
        label.alias("label"),
        "text",
    )


def _find_edges(blocks: DataFrame, minhash: MinHash) -> DataFrame:
    """Return edges between labels that connect the near-duplicates within each block."""
    partitioned = blocks.repartition(
        get_shuffle_partitions(blocks.sparkSession), "block"
    )
    sorted_blocks = partitioned.sortWithinPartitions("block", "probes", "label")
    return map_text_slices(
        sorted_blocks,
        partial(_generate_edge_batches, minhash=minhash),
        "doc_id long, linked_id long",
    )


def _generate_edge_batches(
    batches: Iterable[pa.RecordBatch], minhash: MinHash
) -> Iterator[pa.RecordBatch]:
    def iter_rows() -> Iterator[tuple[str, bool, int, np.ndarray]]:
        for batch in batches:
            columns = [batch[name].to_pylist() for name in ("block", "probes", "label")]
            yield from zip(*columns, minhash.shingle_sets(batch["text"]), strict=True)

    def iter_edges() -> Iterator[tuple[int, int]]:
        for _, block in groupby(iter_rows(), itemgetter(0)):
            _, probes, labels, shingle_sets = zip(*block, strict=True)
            if any(probes) and len(set(labels)) > 1:
                merged = CollisionIndex(shingle_sets, minhash).merge_labels(
                    np.array(labels), split=probes.index(True)
                )
                yield from {
                    (old, new)
                    for old, new in zip(labels, merged.tolist(), strict=True)
                    if old != new
                }

    edges = iter_edges()
    while edge_batch := list(islice(edges, _EDGES_PER_BATCH)):
        yield pa.record_batch(
            list(np.array(edge_batch).T), names=["doc_id", "linked_id"]
        )
