"""Shingling, MinHash signatures, and the collision-counting similarity join that each task runs on one block."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, pairwise
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from tillhouse.llm.batches import (
    lengths_to_offsets,
    is_run_start,
    permutation_multipliers,
    ranges,
    splitmix64,
    split_words,
)

_SHINGLE_BATCH_SIZE = 2048
_LISTS_PER_SKIP = 27


@dataclass(frozen=True)
class MinHash:
    """MinHash parameters and signature computation for near-duplicate detection.

    Two texts are near-duplicates if their sets of `shingle_words`-word shingles have a Jaccard similarity of at least
    `percent`. The false negative rate is at most `miss_rate` at that threshold, and far lower for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 80
    coordinates: int = 128
    miss_rate: float = 1e-7

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.percent <= 100
            or self.min_collisions < 1
        ):
            raise ValueError(
                f"{self} needs a positive shingle size and similarity, and enough coordinates for them"
            )

    @cached_property
    def min_collisions(self) -> int:
        """The collision threshold: the most matching coordinates that can be required without exceeding `miss_rate`."""
        n, p = self.coordinates, self.percent / 100
        binomial_cdf = accumulate(
            comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        )
        return sum(probability <= self.miss_rate for probability in binomial_cdf)

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's distinct shingles as sorted 64-bit hashes.

        If a text has fewer than `shingle_words` words, they form a single shingle.
        """
        words, offsets = split_words(pc.ascii_lower(texts))
        vocabulary = words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64)[
            words.indices.to_numpy()
        ]
        # ngram_hashes[n] holds the hash of the (n + 1)-gram starting at each position.
        ngram_hashes = [word_hashes]
        for shift in range(1, self.shingle_words):
            ngram_hashes.append(splitmix64(ngram_hashes[-1][:-1]) + word_hashes[shift:])
        for start, end in pairwise(offsets.tolist()):
            width = max(1, min(end - start, self.shingle_words))
            shingles = np.sort(ngram_hashes[width - 1][start : end - width + 1])
            yield shingles[is_run_start(shingles)]

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return one key per coordinate, combining its index with the minimum shingle under its permutation."""
        while len(shingles) > _SHINGLE_BATCH_SIZE + self.coordinates:
            chunks = np.array_split(
                shingles, len(shingles) // (_SHINGLE_BATCH_SIZE + self.coordinates)
            )
            shingles = np.concatenate(
                [self._first_in_each_order(chunk) for chunk in chunks]
            )
        return (
            self._first_in_each_order(shingles)
            + np.arange(self.coordinates, dtype=np.uint64)
        ).view(np.int64)

    @cached_property
    def _orders(self) -> np.ndarray:
        return permutation_multipliers(self.coordinates)

    def _first_in_each_order(self, shingles: np.ndarray) -> np.ndarray:
        return shingles[(self._orders * shingles.astype(np.uint32)).argmin(axis=1)]


class CollisionIndex:
    """An inverted index from signature keys to set indices, built over one block of non-empty shingle sets."""

    def __init__(self, shingle_sets: Sequence[np.ndarray], minhash: MinHash) -> None:
        self._minhash = minhash
        self._count = len(shingle_sets)
        signatures = np.stack(
            [minhash.signature(shingles) for shingles in shingle_sets]
        )
        # Encode each posting as its list's base plus the set index, so one sorted array holds every posting list in order.
        self._bases = (
            np.unique(signatures, return_inverse=True)[1].reshape(signatures.shape)
            * self._count
        )
        self._postings = np.sort(
            self._bases + np.arange(self._count)[:, None], axis=None
        )
        unique_shingles, self._shingles = np.unique(
            np.concatenate(shingle_sets), return_inverse=True
        )
        self._offsets = lengths_to_offsets(
            np.array([len(shingles) for shingles in shingle_sets])
        )
        self._in_probe = np.zeros(len(unique_shingles), bool)

    def colliding(self, probe: int, eligible_mask: np.ndarray) -> np.ndarray:
        """Return the indices of eligible sets that meet the collision threshold with `probe`, most collisions first.

        Uses prefix filtering: a match can miss only so many of the probe's posting lists, so it must appear in one of
        the shortest. Only that prefix is merged. The longer lists are binary-searched for the candidates that can
        still meet the threshold.
        """
        min_collisions = self._minhash.min_collisions
        postings = self._postings
        bases = self._bases[probe]
        starts, ends = np.searchsorted(postings, [bases, bases + len(eligible_mask)])
        prefix, long_lists = np.split(
            np.argsort(ends - starts), [len(bases) - min_collisions + 1]
        )
        counts = np.bincount(
            postings[ranges(starts[prefix], ends[prefix])] % self._count,
            minlength=len(eligible_mask),
        )
        candidates = np.flatnonzero(eligible_mask & (counts > 0))
        counts = counts[candidates]
        while len(long_lists) and len(candidates):
            search_keys = bases[long_lists[:_LISTS_PER_SKIP], None] + candidates
            counts += (
                postings.take(np.searchsorted(postings, search_keys), mode="clip")
                == search_keys
            ).sum(axis=0)
            long_lists = long_lists[_LISTS_PER_SKIP:]
            can_meet_threshold = counts + len(long_lists) >= min_collisions
            candidates = candidates[can_meet_threshold]
            counts = counts[can_meet_threshold]
        return candidates[np.argsort(-counts, kind="stable")]

    def confirmed(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        """Return the candidates whose exact Jaccard similarity with `probe` meets the similarity threshold."""
        probe_shingles = self._shingles[self._offsets[probe] : self._offsets[probe + 1]]
        starts = self._offsets[candidates]
        ends = self._offsets[candidates + 1]
        self._in_probe[probe_shingles] = True
        hits = self._in_probe[self._shingles[ranges(starts, ends)]]
        self._in_probe[probe_shingles] = False
        overlap = np.add.reduceat(
            hits, lengths_to_offsets(ends - starts)[:-1], dtype=np.int64
        )
        return candidates[
            100 * overlap
            >= self._minhash.percent * (len(probe_shingles) + ends - starts - overlap)
        ]

    def merge_labels(self, labels: np.ndarray, split: int = 0) -> np.ndarray:
        """Merge the component labels of near-duplicate sets, keeping the smallest label.

        Sets that already share a label are not compared. If `split` is nonzero, only pairs with one set before that
        index and the other at or after it are compared.
        """
        labels = labels.copy()
        for probe in range(split or 1, self._count):
            candidates = self.colliding(
                probe, labels[: split or probe] != labels[probe]
            )
            # Verify the top candidate first: after that merge, the rest usually share the probe's label and are skipped.
            for to_verify in (candidates[:1], candidates[1:]):
                to_verify = to_verify[labels[to_verify] != labels[probe]]
                if len(to_verify):
                    matched_labels = labels[
                        np.append(self.confirmed(probe, to_verify), probe)
                    ]
                    labels[np.isin(labels, matched_labels, kind="sort")] = (
                        matched_labels.min()
                    )
        return labels
