"""Tests for toxicity scoring: exact neighbours, held-out accuracy and edge cases. The toxic words are synthetic."""

import zlib
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    read_texts_by_id,
    table,
    words,
)
from tests.support.results import column, rows
from tillhouse.llm import queries
from tillhouse.llm.block_max import BlockMaxIndex
from tillhouse.llm.corpus import read_table
from tillhouse.llm.toxicity import TrainingConfig, drop_toxic, fit_toxicity

TOXIC_WORDS = ["grob", "snarf", "blighter", "würg", "zonk", "dolt"]


def labels(spark, records):
    return table(spark, records, doc_id=pa.int64(), toxic=pa.int32())


def generate_comment(rng, is_toxic):
    return " ".join(
        rng.choices(words(Random(0), 300), k=60)
        + rng.choices(TOXIC_WORDS, k=3 * is_toxic)
    )


@pytest.fixture(scope="module")
def examples():
    rng = Random(1)
    return {doc_id: generate_comment(rng, doc_id % 5 == 0) for doc_id in range(300)}


@pytest.fixture(scope="module")
def model(spark, examples):
    label_rows = [(doc_id, int(doc_id % 5 == 0)) for doc_id in examples] + [
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    docs = documents(
        spark,
        [*examples.items(), (5, examples[5]), (6, None), (None, "grob"), (300, None)],
    )
    return fit_toxicity(docs, labels(spark, label_rows))


def test_toxicity_scores_are_accurate_on_held_out_labels(spark, sample):
    true_labels = {
        row["doc_id"]: row["toxic"]
        for row in pq.read_table(f"{sample}/labels.parquet").to_pylist()
    }
    results = rows(
        queries.toxicity_scores(spark, sample),
        "doc_id",
        "held_out",
        "score",
        "predicted",
    )
    assert [doc_id for doc_id, *_ in results] == sorted(read_texts_by_id(sample))
    for doc_id, held_out, score, predicted in results:
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        assert 0 <= score <= 1 and predicted == (score >= 0.7)
    eval_rows = [
        (true_labels[doc_id], *prediction)
        for doc_id, held_out, *prediction in results
        if held_out and doc_id in true_labels
    ]
    toxic, scores, predicted = np.array(eval_rows).T
    assert predicted[toxic == 1].mean() >= 0.7 and toxic[predicted == 1].mean() >= 0.9
    assert np.mean((scores - toxic) ** 2) < 0.4 * toxic.var()


@pytest.mark.parametrize("block_rows", [1, 8, 1000])
def test_block_max_index_returns_exact_top_k_with_ties(block_rows):
    rng = np.random.default_rng(block_rows)
    matrix = rng.integers(1, 4, (500, 30)) * (rng.random((500, 30)) < 0.1) / 4
    index = BlockMaxIndex(*np.nonzero(matrix), matrix[matrix > 0], block_rows)
    for query in rng.integers(1, 4, (60, 30)) * (rng.random((60, 30)) < 0.1) / 4:
        scores = matrix @ query
        expected_rows = [
            row for row in np.argsort(-scores, kind="stable")[:9] if scores[row] > 0
        ]
        actual_rows, actual_scores = index.search(
            np.flatnonzero(query), query[query > 0], 9
        )
        assert (actual_rows.tolist(), actual_scores.tolist()) == (
            expected_rows,
            scores[expected_rows].tolist(),
        )


def test_evidence_lists_nearest_examples_by_tf_idf_cosine(spark, model, examples):
    terms = model.space.terms.to_pylist()
    text = "zonk zonk snarfing dolt"
    assert {term for term in terms if not term.endswith("*")} == set(TOXIC_WORDS)

    def count_terms(text):
        tokens = text.split() + [
            f"{word[:5]}*" for word in text.split() if len(word) >= 5
        ]
        return [tokens.count(term) for term in terms]

    corpus_counts = np.array(
        [count_terms(doc) for doc in (*examples.values(), examples[5], "", "grob", "")]
    )
    idf = 1 + np.log((1 + len(corpus_counts)) / (1 + (corpus_counts > 0).sum(axis=0)))
    frequencies = np.vstack([corpus_counts[: len(examples)], count_terms(text)])
    vectors = (frequencies > 0) * (1 + np.log(np.maximum(frequencies, 1))) * idf
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    cosines = vectors[:-1] @ vectors[-1]
    evidence = (
        documents(spark, [(1, text)])
        .select(model.assess("text")["evidence"])
        .first()[0]
    )
    assert [neighbour.cosine for neighbour in evidence] == pytest.approx(
        sorted(cosines, reverse=True)[:15]
    )
    assert all(
        neighbour.toxic and neighbour.cosine == pytest.approx(cosines[neighbour.doc_id])
        for neighbour in evidence
    )


def test_drops_only_toxic_rows_with_edge_case_input(spark, model):
    rng = Random(2)
    long_text = generate_text(rng, 100_000)
    clean_texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        *(generate_comment(rng, False) for _ in range(50)),
    ]
    toxic_texts = [
        f"{long_text} GROB, Würg!",
        *(generate_comment(rng, True) for _ in range(50)),
    ]
    docs = documents(
        spark,
        [*enumerate(clean_texts + toxic_texts), (3, "a"), (None, "a"), (None, "zonk")],
    )
    filtered_df = drop_toxic(docs, model)
    assert filtered_df.columns == docs.columns
    assert column(filtered_df, "doc_id") == [
        None,
        *sorted([3, *range(len(clean_texts))]),
    ]
    assert rows(drop_toxic(documents(spark, []), model)) == []


def test_sampling_respects_max_examples_and_retains_all_toxic_terms(spark, examples):
    labels_df = labels(spark, [(doc_id, int(doc_id % 5 == 0)) for doc_id in examples])
    sampled_model = fit_toxicity(
        documents(spark, examples.items()), labels_df, TrainingConfig(max_examples=200)
    )
    assert len(sampled_model.doc_ids) == 200
    assert {
        term for term in sampled_model.space.terms.to_pylist() if not term.endswith("*")
    } == set(TOXIC_WORDS)


def test_large_cluster_of_toxic_near_duplicates_collapses_to_one_example(
    spark, examples
):
    rng = Random(3)
    clean_text = generate_text(rng, 4000)
    duplicates = {
        doc_id: f"{replace_random_words(rng, clean_text, 2)} grob"
        for doc_id in range(1000, 1150)
    }
    label_rows = [
        (doc_id, int(doc_id % 5 == 0 or doc_id in duplicates))
        for doc_id in (*examples, 999, *duplicates)
    ]
    docs = documents(spark, [*examples.items(), (999, clean_text), *duplicates.items()])
    fitted_model = fit_toxicity(
        docs, labels(spark, label_rows), TrainingConfig(max_examples=400)
    )
    held_out_docs = documents(
        spark, [(doc_id, generate_comment(rng, doc_id >= 20)) for doc_id in range(40)]
    )
    assert column(drop_toxic(held_out_docs, fitted_model), "doc_id") == list(range(20))
    assert column(drop_toxic(docs, fitted_model), "doc_id") == [
        doc_id for doc_id, toxic in label_rows if not toxic
    ]
    assert fitted_model.doc_ids.tolist() == [*examples, 999, 1000]


def test_large_vocabulary_retains_all_discriminative_terms(spark):
    rng = Random(4)
    toxic_terms = [f"{i:04x}" for i in range(51_000)]
    texts = [" ".join(rng.sample(toxic_terms, len(toxic_terms))) for _ in range(21)] + [
        f"fine {i}" for i in range(21)
    ]
    labels_df = labels(
        spark, [(doc_id, int(doc_id < 21)) for doc_id in range(len(texts))]
    )
    assert (
        sorted(
            fit_toxicity(
                documents(spark, enumerate(texts)), labels_df
            ).space.terms.to_pylist()
        )
        == toxic_terms
    )


def test_flags_toxic_examples_and_near_duplicates_without_discriminative_terms(spark):
    rng = Random(5)
    texts = [generate_text(rng, 100) for _ in range(8)]
    texts += [f"{texts[0]} grob", f"{generate_text(rng, 100)} snarf", "zonk"]
    labels_df = labels(
        spark, [(doc_id, int(doc_id >= 8)) for doc_id in range(len(texts))]
    )
    docs = documents(
        spark,
        enumerate(
            [
                *texts,
                replace_random_words(rng, texts[9], 1),
                generate_text(rng, 100),
                *EDGE_CASE_TEXTS,
            ]
        ),
    )
    with pytest.warns(UserWarning, match="no term"):
        fitted_model = fit_toxicity(docs, labels_df)
    flagged_df = docs.select(
        "doc_id", fitted_model.assess("text").alias("found")
    ).filter("found.score >= 0.7")
    nearest_df = flagged_df.selectExpr("doc_id", "found.evidence[0].doc_id AS example")
    assert rows(nearest_df, "doc_id", "example") == [(8, 8), (9, 9), (10, 10), (11, 9)]


def test_drops_all_toxic_training_documents_in_sample(spark, sample):
    docs = read_table(spark, sample, "documents")
    labels_df = queries.training_labels(spark, sample)
    filtered_df = drop_toxic(docs, fit_toxicity(docs, labels_df))
    assert (
        column(filtered_df.join(labels_df.filter("toxic = 1"), "doc_id"), "doc_id")
        == []
    )


@pytest.mark.parametrize(
    ("marks", "score"), [([], 0.5), ([(1, 0), (2, 0)], 0.25), ([(1, 1), (2, 1)], 0.75)]
)
def test_empty_or_single_class_labels_give_constant_score(spark, marks, score):
    docs = documents(spark, [(1, "a"), (2, "b"), (3, None)])
    scores = docs.select(
        fit_toxicity(docs, labels(spark, marks)).assess("text")["score"].alias("score")
    )
    assert column(scores, "score") == pytest.approx([score] * 3)
