"""Toxicity scoring with a weighted k-nearest-neighbour classifier.

Toxicity comes from a few words regardless of topic, so over the full vocabulary the nearest neighbours would only match
on topic. The TF-IDF space is therefore limited to the words and stems that are predictive of the label. A block-max
inverted index finds the exact top-k examples by cosine similarity. They cast similarity-weighted votes and are returned
as evidence. Platt scaling, fitted on leave-one-out votes, converts the vote into a probability.

With few labels, some toxic examples contain no selected term and cannot receive a vote. They are indexed by their
full-text shingles instead, so that they and their near-duplicates are still detected.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import (
    to_list_array,
    map_text_slices,
    lengths_to_offsets,
    run_offsets,
    split_words,
    map_text_column,
)
from tillhouse.llm.block_max import BlockMaxIndex
from tillhouse.llm.corpus import CheckpointFunction, scratch
from tillhouse.llm.minhash import MinHash
from tillhouse.llm.near_duplicates import near_duplicate_groups
from tillhouse.operators.joins import join_dimension

THRESHOLD = 0.7

_ASSESSMENT_SCHEMA = "struct<score: double, evidence: array<struct<doc_id: long, cosine: double, toxic: boolean>>>"
_STEM_LENGTH = 5
# Weight of a clean pseudo-neighbour. It limits the influence of distant examples even when they are the only matches.
_PRIOR_VOTE = 0.5
# Minimum cosine similarity between shingle sets for a text to count as a near-duplicate of an example.
_NEAR_DUPLICATE_COSINE = 0.8


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. The example count bounds the model size, and thus the data collected and broadcast.

    If more than `max_examples` remain after deduplication, a deterministic random sample is used. A term is selected
    if it is at least `min_lift` times as frequent in toxic examples as in clean ones and its G statistic is at least
    `min_significance`; the default corresponds to p = 0.0001.
    """

    neighbours: int = 15
    max_examples: int = 50_000
    min_lift: float = 20.0
    min_significance: float = 15.1


@dataclass(frozen=True)
class TermSpace:
    """The selected terms and their inverse document frequencies over the full corpus."""

    terms: pa.Array
    idf: np.ndarray

    def vectors(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return L2-normalised TF-IDF vectors as sparse (row, term, weight) arrays. Term counts are log-scaled."""
        rows, terms, counts = _count_terms(texts, self.terms)
        weights = (1 + np.log(counts)) * self.idf[terms]
        return (
            rows,
            terms,
            weights / np.sqrt(np.bincount(rows, weights * weights))[rows],
        )


class NearDuplicateIndex:
    """An inverted index from shingles to the indices of the examples that contain them."""

    def __init__(self, example_indices: np.ndarray, texts: pa.Array) -> None:
        shingle_sets = list(MinHash().shingle_sets(texts))
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        self._shingles, terms = np.unique(
            np.concatenate(shingle_sets), return_inverse=True
        )
        self._index = BlockMaxIndex(
            np.repeat(example_indices, sizes), terms, np.repeat(sizes, sizes) ** -0.5
        )

    def originals(self, texts: pa.Array) -> Iterator[tuple[int, int, float]]:
        """Yield (row, nearest example, cosine similarity) for each text that is a near-duplicate of an example."""
        for row, shingles in enumerate(MinHash().shingle_sets(texts)):
            starts, ends = (
                np.searchsorted(self._shingles, shingles, side)
                for side in ("left", "right")
            )
            terms = starts[starts < ends]
            # With fewer matching shingles, no example can reach the similarity threshold.
            if len(terms) >= _NEAR_DUPLICATE_COSINE**2 * len(shingles) > 0:
                (example,), (cosine,) = self._index.search(
                    terms, np.full(len(terms), len(shingles) ** -0.5), 1
                )
                if cosine >= _NEAR_DUPLICATE_COSINE:
                    yield row, example, min(cosine, 1.0)


@dataclass(frozen=True)
class ToxicityModel:
    """A k-NN classifier over examples indexed in `doc_ids` order, with votes calibrated by `slope` and `intercept`."""

    space: TermSpace
    index: BlockMaxIndex
    doc_ids: np.ndarray
    toxic: np.ndarray
    neighbours: int
    copies: NearDuplicateIndex | None = None
    slope: float = 0.0
    intercept: float = 0.0

    def assess(self, text: Column | str) -> Column:
        """Return a struct of `score` (0 to 1) and `evidence` (the nearest examples, with ties broken by smaller id).

        Both depend only on the full text, whatever its length, so duplicate rows and other columns have no effect.
        A text with no selected term, including a null or empty one, has no evidence and gets the baseline score.
        The exception is a near-duplicate of a toxic example with no selected terms: that example is its evidence and
        their cosine similarity is its score, unless the vote scores higher.
        """
        return map_text_column(text, self._assess_texts, _ASSESSMENT_SCHEMA)

    def vote(self, example_indices: np.ndarray, cosines: np.ndarray) -> float:
        """Return the toxic fraction of the examples' votes, weighted by squared cosine similarity."""
        weights = cosines * cosines
        return weights[self.toxic[example_indices]].sum() / (
            weights.sum() + _PRIOR_VOTE
        )

    def _assess_texts(self, texts: pa.Array) -> pa.Array:
        no_matches = (np.zeros(0, np.int64), np.zeros(0))
        matches = [no_matches] * len(texts)
        votes = np.zeros(len(texts))
        for row, terms, weights in _group_by_row(*self.space.vectors(texts)):
            matches[row] = self.index.search(terms, weights, self.neighbours)
            votes[row] = self.vote(*matches[row])
        scores = _sigmoid(self.slope * votes + self.intercept)
        for row, example, cosine in self.copies.originals(texts) if self.copies else ():
            if self.toxic[example] and cosine > scores[row]:
                matches[row], scores[row] = (
                    np.array([example]),
                    np.array([cosine]),
                ), cosine
        examples, cosines = (
            np.concatenate(column) for column in zip(*matches, strict=True)
        )
        fields = {
            "doc_id": self.doc_ids[examples],
            "cosine": cosines,
            "toxic": self.toxic[examples],
        }
        offsets = lengths_to_offsets(np.array([len(nearest) for nearest, _ in matches]))
        evidence = to_list_array(pa.record_batch(fields).to_struct_array(), offsets)
        return pa.record_batch(
            {"score": scores, "evidence": evidence}
        ).to_struct_array()


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a model on the documents listed in `labels` (`doc_id`, `toxic` 0 or 1), with IDF computed over all `docs`.

    Labels with a null in either column are ignored, as are other columns. Duplicate texts become one example, which is
    toxic if any of its labels is. Near-duplicate groups keep one example per class, since a small edit can be toxic.
    With no examples, every text scores 0.5; with only one class, every text scores close to that class's label.
    """
    with scratch(docs.sparkSession) as checkpoint:
        examples = checkpoint(
            _sample_training_examples(docs, labels, config.max_examples, checkpoint)
        )
        label_table = examples.select("doc_id", "toxic").toArrow().sort_by("doc_id")
        doc_ids = label_table["doc_id"].to_numpy()
        is_toxic = label_table["toxic"].to_numpy()
        space = _build_term_space(
            docs,
            _select_terms(
                examples, int(is_toxic.sum()), int((~is_toxic).sum()), config
            ),
        )
        schema = "doc_id long, term long, weight double"
        postings = checkpoint(
            map_text_slices(
                examples, partial(map, partial(_build_postings, space=space)), schema
            )
        )
        postings_table = postings.toArrow()
        toxic_without_terms = is_toxic & ~np.isin(
            doc_ids, postings_table["doc_id"].to_numpy()
        )
        duplicate_index = (
            _build_near_duplicate_index(examples, postings, doc_ids)
            if toxic_without_terms.any() and not is_toxic.all()
            else None
        )
    if duplicate_index and not len(space.terms):
        warnings.warn(
            "The labels single out no term, so only copies of toxic examples are found",
            stacklevel=2,
        )
    postings_table = postings_table.sort_by(
        [("doc_id", "ascending"), ("term", "ascending")]
    )
    rows = np.searchsorted(doc_ids, postings_table["doc_id"].to_numpy())
    vectors = (
        rows,
        postings_table["term"].to_numpy(),
        postings_table["weight"].to_numpy(),
    )
    model = ToxicityModel(
        space,
        BlockMaxIndex(*vectors),
        doc_ids,
        is_toxic,
        config.neighbours,
        duplicate_index,
    )

    votes = np.zeros(len(doc_ids))
    for row, terms, weights in _group_by_row(*vectors):
        nearest, cosines = model.index.search(terms, weights, config.neighbours + 1)
        non_self = np.flatnonzero(nearest != row)[: config.neighbours]
        votes[row] = model.vote(nearest[non_self], cosines[non_self])
    slope, intercept = _fit_platt_scaling(votes, is_toxic)
    return replace(model, slope=slope, intercept=intercept)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows whose toxicity score is below `threshold`, unchanged."""
    return docs.filter(model.assess("text")["score"] < threshold)


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, limit: int, checkpoint: CheckpointFunction
) -> DataFrame:
    """Sample up to `limit` rows of `doc_id`, `text`, `toxic` and `component_id`, one per class and near-duplicate group.

    Groups are deduplicated first. A large one would dominate the sample and make its ordinary words look predictive.
    """
    labelled = checkpoint(_get_labelled_texts(docs, labels, checkpoint))
    grouped = near_duplicate_groups(labelled).join(
        labelled.select("doc_id", "toxic"), "doc_id"
    )
    representatives = grouped.groupBy("component_id", "toxic").agg(
        F.min("doc_id").alias("doc_id")
    )
    sample = (
        representatives.select("doc_id", "component_id")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(limit)
    )
    return labelled.join(F.broadcast(sample), "doc_id")


def _get_labelled_texts(
    docs: DataFrame, labels: DataFrame, checkpoint: CheckpointFunction
) -> DataFrame:
    """Return `doc_id`, `text` and `toxic` for the labelled documents, deduplicated by id and by text."""
    valid_labels = labels.select(
        F.col("doc_id").cast("long").alias("doc_id"), "toxic"
    ).dropna()
    doc_labels = checkpoint(
        valid_labels.groupBy("doc_id").agg(
            F.max(F.col("toxic").cast("int") == 1).alias("toxic")
        )
    )
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    joined = join_dimension(texts, doc_labels, "doc_id", broadcast=True)
    labelled = joined.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
    return labelled.groupBy("text").agg(
        F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic")
    )


def _build_near_duplicate_index(
    examples: DataFrame, postings: DataFrame, doc_ids: np.ndarray
) -> NearDuplicateIndex:
    """Index the toxic examples that have no postings, plus their clean near-duplicates to avoid false positives."""
    groups = (
        examples.filter("toxic")
        .join(postings, "doc_id", "left_anti")
        .select("component_id")
    )
    members = (
        examples.join(F.broadcast(groups), "component_id", "left_semi")
        .toArrow()
        .sort_by("doc_id")
    )
    return NearDuplicateIndex(
        np.searchsorted(doc_ids, members["doc_id"].to_numpy()),
        members["text"].combine_chunks(),
    )


def _tokenize_and_stem(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, list[pa.Array]]:
    """Return each lowercased word's row and dictionary index, plus the distinct words and their nullable stems."""
    words, offsets = split_words(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM\pN ]+", " ")
    )
    distinct_words = words.dictionary
    stems = pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(distinct_words, 0, _STEM_LENGTH), "*", ""
    )
    stems = pc.if_else(
        pc.greater_equal(pc.utf8_length(distinct_words), _STEM_LENGTH), stems, None
    )
    return (
        np.repeat(np.arange(len(texts)), np.diff(offsets)),
        words.indices.to_numpy(),
        [distinct_words, stems],
    )


def _count_word_forms(
    rows: np.ndarray,
    word_indices: np.ndarray,
    forms: list[pa.Array],
    vocabulary: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    pair_keys = []
    vocab_size = max(len(vocabulary), 1)
    for form in forms:
        terms = pc.index_in(form, vocabulary).fill_null(-1).to_numpy()[word_indices]
        pair_keys.append(rows[terms >= 0] * vocab_size + terms[terms >= 0])
    distinct_keys, counts = np.unique(np.concatenate(pair_keys), return_counts=True)
    return *np.divmod(distinct_keys, vocab_size), counts


def _count_terms(
    texts: pa.Array, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count the vocabulary terms in each text and return sparse (row, term index, count) arrays."""
    return _count_word_forms(*_tokenize_and_stem(texts), vocabulary)


def _count_class_frequencies(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Count the toxic and clean examples in a batch that contain each term."""
    rows, word_indices, forms = _tokenize_and_stem(batch["text"])
    vocabulary = pc.unique(pa.concat_arrays(forms)).drop_null()
    rows, terms, _ = _count_word_forms(rows, word_indices, forms, vocabulary)
    is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[rows]
    in_toxic, in_clean = (
        np.bincount(terms[mask], minlength=len(vocabulary))
        for mask in (is_toxic, ~is_toxic)
    )
    return pa.record_batch(
        {"term": vocabulary, "in_toxic": in_toxic, "in_clean": in_clean}
    )


def _select_terms(
    examples: DataFrame, num_toxic: int, num_clean: int, config: TrainingConfig
) -> pa.Array:
    if not num_toxic or not num_clean:
        return pa.array([], pa.string())
    partial_counts = map_text_slices(
        examples,
        partial(map, _count_class_frequencies),
        "term string, in_toxic long, in_clean long",
    )
    counts = partial_counts.groupBy("term").agg(
        *[F.sum(name).alias(name) for name in ("in_toxic", "in_clean")]
    )
    in_toxic = F.col("in_toxic")
    in_clean = F.col("in_clean")
    pooled_rate = (in_toxic + in_clean) / (num_toxic + num_clean)
    observed_and_expected = [
        (in_toxic, num_toxic * pooled_rate),
        (in_clean, num_clean * pooled_rate),
        (num_toxic - in_toxic, num_toxic * (1 - pooled_rate)),
        (num_clean - in_clean, num_clean * (1 - pooled_rate)),
    ]
    g_statistic = 2 * sum(
        F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0.0)
        for observed, expected in observed_and_expected
    )
    is_predictive = (in_toxic / num_toxic >= config.min_lift * in_clean / num_clean) & (
        g_statistic >= config.min_significance
    )
    selected = counts.filter(is_predictive).select("term").toArrow().sort_by("term")
    return selected["term"].combine_chunks().cast(pa.string())


def _build_term_space(docs: DataFrame, terms: pa.Array) -> TermSpace:
    """Compute each term's IDF over the full corpus. An extra slot after the last term holds the total document count."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(terms) + 1, np.int64)
        for batch in batches:
            counts += np.append(
                np.bincount(
                    _count_terms(batch["text"], terms)[1], minlength=len(terms)
                ),
                len(batch),
            )
        yield pa.record_batch(
            {"term": np.flatnonzero(counts), "documents": counts[counts > 0]}
        )

    partial_counts = map_text_slices(
        docs.select("text"), count_doc_frequencies, "term long, documents long"
    )
    totals = (
        partial_counts.groupBy("term")
        .agg(F.sum("documents").alias("documents"))
        .toArrow()
    )
    doc_counts = np.bincount(
        totals["term"].to_numpy(), totals["documents"].to_numpy(), len(terms) + 1
    )
    return TermSpace(terms, 1 + np.log((1 + doc_counts[-1]) / (1 + doc_counts[:-1])))


def _build_postings(batch: pa.RecordBatch, space: TermSpace) -> pa.RecordBatch:
    rows, terms, weights = space.vectors(batch["text"])
    return pa.record_batch(
        {"doc_id": batch["doc_id"].take(rows), "term": terms, "weight": weights}
    )


def _group_by_row(
    rows: np.ndarray, terms: np.ndarray, weights: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    return (
        (rows[start], terms[start:end], weights[start:end])
        for start, end in pairwise(run_offsets(rows))
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _fit_platt_scaling(votes: np.ndarray, is_toxic: np.ndarray) -> np.ndarray:
    """Fit the Platt slope and intercept by Newton's method with step halving. Smoothed targets keep both finite."""
    targets = np.where(
        is_toxic,
        (is_toxic.sum() + 1) / (is_toxic.sum() + 2),
        1 / ((~is_toxic).sum() + 2),
    )
    inputs = np.column_stack([votes, np.ones(len(votes))])

    def loss(parameters: np.ndarray) -> float:
        logits = inputs @ parameters
        return (np.logaddexp(0, logits) - targets * logits).sum()

    coefficients, step = np.zeros(2), np.ones(2)
    while np.abs(step).max() > 1e-8:
        probabilities = _sigmoid(inputs @ coefficients)
        hessian = (
            inputs.T * probabilities * (1 - probabilities)
        ) @ inputs + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, inputs.T @ (targets - probabilities))
        while np.abs(step).max() > 1e-8 and loss(coefficients + step) >= loss(
            coefficients
        ):
            step /= 2
        coefficients += step
    return coefficients
