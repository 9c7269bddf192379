"""Order MinHash (Marçais et al., 2019): locality-sensitive fingerprints for edit distance.

Standard MinHash treats a text as a set of k-mers, ignoring repetition and order. Here each k-mer is tagged with its
occurrence number, and each fingerprint slot hashes the lowest-ranked k-mers of one random permutation, in text order.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.llm.batches import (
    sliding_uint64_view,
    is_run_start,
    permutation_multipliers,
    splitmix64,
    map_text_column,
)
from tillhouse.llm.expressions import let

_SLOT_BYTES = 4
_KMER_BATCH_SIZE = 4096
# This byte never occurs in UTF-8. It pads the trailing k-mers, so even an empty text produces some.
_PADDING_BYTE = b"\xff"


@dataclass(frozen=True)
class OrderMinHash:
    """Compute fingerprints of `slots` slots, each hashing `tuple_size` k-mers of `kmer_bytes` (1 to 8) UTF-8 bytes."""

    kmer_bytes: int = 8
    tuple_size: int = 2
    slots: int = 64

    def __post_init__(self) -> None:
        if not 1 <= self.kmer_bytes <= 8 or self.tuple_size < 1 or self.slots < 1:
            raise ValueError(f"{self} needs k-mers of 1 to 8 bytes, and positive sizes")

    def of_bytes(self, text: bytes) -> bytes:
        """Compute the fingerprint of a single text."""
        kmers = self._numbered_kmers(text)
        chunk_size = _KMER_BATCH_SIZE + self.slots * self.tuple_size
        while len(kmers) >= 2 * chunk_size:
            chunks = np.array_split(kmers, len(kmers) // chunk_size)
            kmers = np.concatenate(
                [chunk[np.unique(self._first_in_each_order(chunk))] for chunk in chunks]
            )
        signature = np.zeros(self.slots, np.uint64)
        for positions in np.sort(self._first_in_each_order(kmers), axis=0):
            signature = splitmix64(signature + kmers[positions])
        return signature.astype("<u4").tobytes()

    def _numbered_kmers(self, text: bytes) -> np.ndarray:
        """Hash each k-mer together with its occurrence number, in text order."""
        padded = np.frombuffer(
            text + _PADDING_BYTE * (7 + max(self.tuple_size - len(text), 0)), np.uint8
        )
        hashes = splitmix64(
            sliding_uint64_view(padded) & np.uint64(256**self.kmer_bytes - 1)
        )
        # Pack the position into the low bits, so a single sort groups equal k-mers in text order.
        indices = np.arange(len(hashes), dtype=np.uint64)
        index_bits = len(hashes).bit_length()
        keys = np.sort(hashes >> index_bits << index_bits | indices)
        occurrences = indices - np.maximum.accumulate(
            indices * is_run_start(keys >> index_bits)
        )
        duplicates = np.flatnonzero(occurrences)
        positions = keys[duplicates] & np.uint64(2**index_bits - 1)
        hashes[positions] = splitmix64(hashes[positions] + occurrences[duplicates])
        return hashes

    @cached_property
    def _orders(self) -> np.ndarray:
        return permutation_multipliers(self.slots)

    def _first_in_each_order(self, kmers: np.ndarray) -> np.ndarray:
        """Return the positions of the `tuple_size` lowest-ranked k-mers, with one column per slot's permutation."""
        ranks = self._orders * kmers.astype(np.uint32)
        slots = np.arange(self.slots)
        positions = np.empty((self.tuple_size, self.slots), np.int64)
        for min_positions in positions:
            ranks.argmin(axis=1, out=min_positions)
            ranks[slots, min_positions] = np.iinfo(np.uint32).max
        return positions


def fingerprint(text: Column | str, hasher: OrderMinHash = OrderMinHash()) -> Column:
    """Compute the binary fingerprint of a whole text of any length. Nulls are treated as empty strings.

    The result depends only on the text, so equal texts have equal fingerprints regardless of other rows or columns.
    """

    def hash_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(hasher.of_bytes, texts.cast(pa.binary()).to_pylist()), pa.binary()
        )

    return map_text_column(text, hash_texts, "binary")


def likeness(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching slots in two fingerprints from the same hasher, or null if either is null."""

    def compute_similarity(pair: Column) -> Column:
        starts = F.sequence(F.lit(1), F.length(pair[0]), F.lit(_SLOT_BYTES))
        width = F.lit(_SLOT_BYTES)
        matches = F.filter(
            starts,
            lambda pos: F.substring(pair[0], pos, width)
            == F.substring(pair[1], pos, width),
        )
        return F.when(pair[1].isNotNull(), F.array_size(matches) / F.array_size(starts))

    return let(F.array(left, right), compute_similarity)
