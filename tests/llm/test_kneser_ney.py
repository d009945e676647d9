from __future__ import annotations

import math
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from shelfcast.errors import InputError
from shelfcast.llm import hash_tables, kneser_ney
from shelfcast.llm.hash_tables import distinct_hashes, find_hashes
from shelfcast.llm.kneser_ney import (
    NgramSettings,
    fit_ngrams,
    load_ngrams,
    perplexity,
    score_documents,
)
from shelfcast.llm.queries import document_perplexity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    whitespace_tokenize,
    load_sample_table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, data_dir

START, END = " start", " end"


class ReferenceKneserNey:
    """Pure-Python reference implementation of modified Kneser-Ney, using dictionaries keyed by n-gram tuples."""

    def __init__(self, texts, order):
        self.order = order
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        self.levels = []
        for _ in range(order):
            n = Counter(counts.values())
            discounts = [0, 0.5, 1, 1.5]
            if all(n[k] for k in range(1, 5)):
                estimates = [
                    k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                    for k in (1, 2, 3)
                ]
                discounts = [0, *estimates] if min(estimates) > 0 else discounts
            context_totals = defaultdict(int)
            backoff_masses = defaultdict(float)
            for ngram, count in counts.items():
                context_totals[ngram[:-1]] += count
                backoff_masses[ngram[:-1]] += discounts[min(count, 3)]
            self.levels.insert(0, (counts, discounts, context_totals, backoff_masses))
            counts = Counter(ngram[1:] for ngram in counts)

    def grams(self, text):
        tokens = [START] * (self.order - 1) + whitespace_tokenize(text) + [END]
        return zip(*(tokens[i:] for i in range(self.order)))

    def probability(self, full_ngram):
        probability = 1 / (len(self.levels[0][0]) + 1)
        for length, (counts, discounts, context_totals, backoff_masses) in enumerate(
            self.levels, 1
        ):
            ngram = full_ngram[-length:]
            if context_totals[ngram[:-1]]:
                discounted_count = counts[ngram] - discounts[min(counts[ngram], 3)]
                probability = (
                    discounted_count + backoff_masses[ngram[:-1]] * probability
                ) / context_totals[ngram[:-1]]
        return probability

    def score(self, text):
        return sum(math.log10(self.probability(ngram)) for ngram in self.grams(text))


@given(*[st.lists(st.integers(0, 200) | st.integers(0, 2**64 - 1), max_size=150)] * 2)
def test_hash_deduplication_and_lookup_handle_skewed_keys(hashes, probe_hashes):
    keys, inverse_indices = distinct_hashes(np.array(hashes, np.uint64))
    assert (
        keys.tolist() == sorted(set(hashes))
        and keys[inverse_indices].tolist() == hashes
    )
    keys = np.union1d(keys, np.arange(50, 150, dtype=np.uint64))
    queries = [*hashes, *probe_hashes, *range(100)]
    query_indices, key_indices = find_hashes(keys, np.array(queries, np.uint64))
    assert dict(zip(query_indices, keys[key_indices])) == {
        i: key for i, key in enumerate(queries) if key in keys.tolist()
    }


def test_reference_probabilities_sum_to_one():
    texts = [generate_text(seed, 30, vocabulary=40) for seed in range(30)]
    model = ReferenceKneserNey(texts, 3)
    vocabulary = {word for text in texts for word in text.split()} | {END, " unknown"}
    for context in ((START, START), tuple(texts[0].split()[:2]), ("never", "seen")):
        assert sum(
            model.probability((*context, word)) for word in vocabulary
        ) == pytest.approx(1)


@pytest.mark.parametrize("order", [1, 2, 4])
def test_scores_match_reference_across_chunks_and_shards(spark, order):
    train_texts = [
        generate_text(seed % 70, seed % 90, vocabulary=300) for seed in range(200)
    ] + EDGE_CASE_TEXTS
    texts = [
        *train_texts,
        "never seen before",
        *(generate_text(seed, 50).upper() for seed in range(500, 520)),
    ]
    settings = NgramSettings(order, shard_tokens=20_000, piece_bytes=3000)
    model = fit_ngrams(
        with_conflicting_columns(make_documents(spark, train_texts)).repartition(3),
        settings,
    )
    scores = [
        row[0]
        for row in make_documents(spark, texts)
        .select(perplexity(model, "text"))
        .collect()
    ]
    expected = list(map(ReferenceKneserNey(train_texts, order).score, texts))
    assert [score.log10_probability for score in scores] == pytest.approx(
        expected, rel=1e-9
    )
    assert all(
        score.perplexity
        == pytest.approx(10 ** (-score.log10_probability / score.n_tokens))
        for score in scores
    )


def test_model_too_large_to_memory_map_gives_same_scores(spark, tmp_path):
    docs = make_documents(
        spark,
        [generate_text(seed % 50, seed, vocabulary=200) for seed in range(90)]
        + EDGE_CASE_TEXTS[:6],
    )
    settings = NgramSettings(shard_tokens=1000, piece_bytes=5000, max_mapped_bytes=0)
    fit_ngrams(docs, settings, f"{tmp_path}/model")
    large_model = load_ngrams(spark, f"{tmp_path}/model")
    assert_same_rows(
        score_documents(with_conflicting_columns(docs), large_model),
        score_documents(docs, fit_ngrams(docs)),
    )
    assert score_documents(make_documents(spark, []), large_model).isEmpty()
    with pytest.raises(InputError):
        perplexity(large_model, "text")
    with pytest.raises(InputError):
        fit_ngrams(docs, settings, f"{tmp_path}/model")


def test_tables_are_copied_or_read_without_shared_mount(spark, monkeypatch):
    docs = make_documents(spark, [generate_text(0, 300)])
    settings = NgramSettings(order=2, shard_tokens=100)
    mounted_model = fit_ngrams(docs, settings)
    monkeypatch.setattr(kneser_ney, "mounted_path", lambda uri: None)
    copied_model = fit_ngrams(docs, settings)
    assert all(order.table.copied for order in copied_model.orders)
    assert_same_rows(
        score_documents(docs, copied_model), score_documents(docs, mounted_model)
    )

    table = mounted_model.orders[0].table
    keys = np.concatenate(
        [keys for shard in range(table.shards) for keys in table._arrays(shard)[:2]]
    )
    expected = table.look_up(keys)
    monkeypatch.setattr(hash_tables, "mounted_path", lambda uri: None)
    assert (replace(table).look_up(keys) == expected).all() and expected[0].all()


def test_tables_are_memory_mapped_without_copying(spark):
    table = (
        fit_ngrams(
            make_documents(spark, ["a b a b c"]), NgramSettings(order=2, shard_tokens=1)
        )
        .orders[0]
        .table
    )
    arrays = [array for shard in range(table.shards) for array in table._arrays(shard)]
    assert table.shards > 1 and all(
        array.flags.aligned and not array.flags.owndata for array in arrays
    )


def test_handles_empty_inputs(spark):
    model = fit_ngrams(make_documents(spark, []))
    assert model.train_tokens == 0 and score_documents(
        make_documents(spark, ["a b"]), model
    ).first() == (0, 3, 0, 0, 1, 0)
    assert make_documents(spark, []).select(perplexity(model, "text")).isEmpty()


def test_document_perplexity_matches_reference_on_sample_data(spark):
    docs = load_sample_table(spark, "documents", "sf0.001")
    rows = (
        document_perplexity(spark, data_dir("sf0.001")).join(docs, "doc_id").collect()
    )
    train_texts = [row.text for row in rows if not row.held_out]
    counts = Counter(
        token for text in train_texts for token in (*whitespace_tokenize(text), END)
    )
    model = ReferenceKneserNey(train_texts, 3)
    for row in rows:
        token_counts = [
            counts[token] for token in (*whitespace_tokenize(row.text), END)
        ]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (
            len(token_counts),
            sum(map(bool, token_counts)),
            counts.total(),
        )
        base_score = sum(
            math.log10((count + 1) / (counts.total() + len(counts) + 1))
            for count in token_counts
        )
        assert (row.base_score, row.score) == pytest.approx(
            (base_score, model.score(row.text)), rel=1e-9
        )
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0
