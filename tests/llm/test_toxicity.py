from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.llm.arrays import counts_to_offsets
from shelfcast.llm.block_max import BlockMaxIndex, SparseRows
from shelfcast.llm.queries import document_toxicity
from shelfcast.llm.toxicity import (
    ToxicitySettings,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    get_expensive_plan_nodes,
    generate_text,
    load_sample_table,
    with_conflicting_columns,
)
from tests.support import data_dir, make_df

# Synthetic toxic terms for testing.
INSULTS = ["zork", "quux", "xyzzy", "wumpus"]
TEXTS = [
    f"{generate_text(i, 60)} {' '.join(random.Random(i).sample(INSULTS, 2 * (i % 4 == 0)))}"
    for i in range(160)
]
LABELS = [(i, int(i % 4 == 0)) for i in range(160)]


def make_labels(spark, rows):
    return make_df(spark, "doc_id long, toxic int", rows)


def predict_toxicity(spark, model, texts):
    return [
        row[0]
        for row in make_documents(spark, texts)
        .select(score_toxicity(model, "text"))
        .collect()
    ]


def build_index(dense: np.ndarray, block_size: int) -> BlockMaxIndex:
    rows = SparseRows(
        counts_to_offsets(np.count_nonzero(dense, axis=1)),
        np.nonzero(dense)[1],
        dense[dense > 0],
    )
    return BlockMaxIndex.of(rows, dense.shape[1], block_size)


@pytest.fixture(scope="module")
def model(spark):
    docs = with_conflicting_columns(make_documents(spark, TEXTS + EDGE_CASE_TEXTS))
    return fit_toxicity(
        docs,
        make_labels(
            spark, [*LABELS, *LABELS[:9], (160, 0), (1, None), (None, 1), (999, 1)]
        ),
    )


@pytest.mark.parametrize("block_size, count", [(1, 1), (8, 5), (64, 10), (1000, 700)])
def test_index_search_matches_brute_force_including_ties(block_size, count):
    rng = np.random.default_rng(block_size)
    dense, queries = (
        rng.integers(1, 4, (num_rows, 30)) * (rng.random((num_rows, 30)) < 0.1) / 4
        for num_rows in (600, 60)
    )
    index = build_index(dense, block_size)
    for query in queries:
        dot_products = dense @ query
        expected = [
            row
            for row in np.argsort(-dot_products, kind="stable")[:count]
            if dot_products[row] > 0
        ]
        rows, scores = index.nearest(np.flatnonzero(query), query[query > 0], count)
        assert (
            rows.tolist() == expected
            and scores.tolist() == dot_products[expected].tolist()
        )


def test_index_search_prunes_low_scoring_blocks():
    index = build_index(np.linspace(1, 0.1, 1000)[:, None], 10)
    index.weights[100:] = 99.0
    assert index.nearest(np.array([0]), np.array([1.0]), 3)[0].tolist() == [0, 1, 2]


def test_toxic_texts_score_high_and_report_terms_and_neighbours(spark, model):
    toxic, clean = predict_toxicity(
        spark,
        model,
        [f"{generate_text(900, 30_000)} ZORK, quux!", generate_text(901, 500)],
    )
    assert (
        clean.score < 0.1 and toxic.score > 0.9 and {"zork", "quux"} <= set(toxic.terms)
    )
    sort_keys = [
        (-neighbour.similarity, neighbour.doc_id) for neighbour in toxic.neighbours
    ]
    assert sort_keys == sorted(sort_keys) and all(
        neighbour.toxic for neighbour in toxic.neighbours
    )
    assert {doc_id for _, doc_id in sort_keys} >= {
        i for i, text in enumerate(TEXTS) if "zork" in text or "quux" in text
    }


def test_near_duplicate_toxic_examples_do_not_bias_benign_terms(spark):
    benign_text = generate_text(7, 80, "hjkvw")
    near_duplicates = [f"{benign_text} zork quux {i}" for i in range(30)]
    labels = [*LABELS, *((len(TEXTS) + i, 1) for i in range(len(near_duplicates)))]
    fitted_model = fit_toxicity(
        make_documents(spark, TEXTS + near_duplicates), make_labels(spark, labels)
    )
    assert fitted_model.doc_ids.tolist() == list(range(len(TEXTS) + 1))
    clean, toxic = predict_toxicity(
        spark, fitted_model, [benign_text, near_duplicates[-1]]
    )
    assert clean.terms == [] and clean.score < 0.1 and toxic.score > 0.9


def test_score_increases_with_toxic_terms_and_ignores_document_length(spark, model):
    padding = "la " * ToxicitySettings().passage_words
    one_term, two_terms, long_doc = predict_toxicity(
        spark,
        model,
        [f"{padding}zork", f"{padding}zork quux", f"{padding * 500}zork quux"],
    )
    assert (
        one_term.neighbours[0].similarity < two_terms.neighbours[0].similarity
        and one_term.score < two_terms.score
    )
    assert long_doc == two_terms


def test_drop_toxic_preserves_edge_case_texts_and_columns(spark, model):
    docs = with_conflicting_columns(
        make_documents(spark, [*EDGE_CASE_TEXTS, "wumpus xyzzy"])
    )
    filtered = drop_toxic(docs, model)
    assert (
        filtered.columns == docs.columns
        and [row.text for row in filtered.collect()] == EDGE_CASE_TEXTS
    )
    assert predict_toxicity(spark, model, []) == [] and get_expensive_plan_nodes(
        filtered
    ) == ["ArrowEvalPython"]


def test_fit_handles_empty_and_single_class_labels(spark):
    docs = make_documents(spark, TEXTS)
    assert (
        predict_toxicity(
            spark,
            fit_toxicity(make_documents(spark, []), make_labels(spark, [])),
            ["zork"],
        )[0].score
        == 0
    )
    single_class_model = fit_toxicity(
        docs,
        make_labels(spark, [(i, 1) for i in range(160)]),
        ToxicitySettings(max_examples=30),
    )
    assert (
        len(single_class_model.doc_ids) == 30
        and predict_toxicity(spark, single_class_model, ["anything"])[0].score > 0.9
    )


def test_held_out_accuracy_and_calibration(spark):
    predictions = document_toxicity(spark, data_dir("sf0.1")).join(
        load_sample_table(spark, "labels", "sf0.1"), "doc_id"
    )
    errors = (
        F.abs(F.col("predicted") - F.col("toxic")),
        (F.col("score") - F.col("toxic")) ** 2,
    )
    assert max(predictions.filter("held_out").agg(*map(F.avg, errors)).first()) < 0.02
    # Some low-quality documents are labelled toxic but contain no toxic terms, so per-class metrics use only high-quality ones.
    high_quality = predictions.filter("held_out AND quality = 1")
    for _, error_rate, squared_error in (
        high_quality.groupBy("toxic").agg(*map(F.avg, errors)).collect()
    ):
        assert error_rate < 0.05 and squared_error < 0.05
