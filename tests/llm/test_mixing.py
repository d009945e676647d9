from __future__ import annotations

import random
from collections import Counter

import pytest

from shelfcast.errors import InputError
from shelfcast.llm.mixing import (
    MixPlan,
    MixSettings,
    compute_document_sizes,
    weights_by_source,
    cyclic_weights,
    water_fill,
)
from shelfcast.llm.queries import source_mix
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    get_expensive_plan_nodes,
    whitespace_tokenize,
    load_sample_table,
    with_conflicting_columns,
)
from tests.support import LARGE_DATA_OPTIONS, data_dir, make_df, session_options

DOCS_SCHEMA = "doc_id long, text string, source string"


def reference_targets(source_sizes: dict) -> dict:
    names = sorted(source_sizes, key=lambda name: (name is None, name))
    weights, targets = {name: (5, 2, 1)[i % 3] for i, name in enumerate(names)}, {}
    while weights:
        tokens_per_weight = (
            1.5 * sum(source_sizes.values()) - sum(targets.values())
        ) / sum(weights.values())
        capped_targets = {
            name: 2 * source_sizes[name]
            for name in weights
            if weights[name] * tokens_per_weight > 2 * source_sizes[name]
        }
        targets |= capped_targets or {
            name: weight * tokens_per_weight for name, weight in weights.items()
        }
        weights = {
            name: weight for name, weight in weights.items() if name not in targets
        }
    return targets


def assert_mixed(rows: list[tuple]) -> None:
    """Check ``(source, text, repeats, source target)`` rows against the reference token target for each source."""
    source_sizes = Counter()
    sampled_tokens = Counter()
    max_doc_sizes = Counter()
    for source, text, repeats, _ in rows:
        size = len(whitespace_tokenize(text))
        source_sizes[source] += size
        sampled_tokens[source] += size * repeats
        max_doc_sizes[source] = max(max_doc_sizes[source], size)
    targets = reference_targets(source_sizes)
    assert all(
        0 <= repeats <= 2 and target == pytest.approx(targets[source])
        for source, _, repeats, target in rows
    )
    assert all(
        abs(sampled_tokens[source] - targets[source]) <= max_doc_sizes[source] / 2 + 1
        for source in source_sizes
    )


def test_water_fill_redistributes_excess_from_capped_sources(spark):
    rows = [("a", 10, 5.0), ("b", 100, 2.0), ("c", 290, 1.0), ("d", 0, None)]
    sources = make_df(spark, "source string, source_size long, weight double", rows)
    assert [row.target for row in water_fill(sources, MixSettings()).collect()] == [
        20,
        200,
        380,
        0,
    ]
    assert [
        row.target for row in water_fill(sources, MixSettings(budget=9)).collect()
    ] == [20, 200, 580, 0]
    with pytest.raises(InputError):
        water_fill(sources, MixSettings(budget=-1))


def test_source_mix_meets_targets_on_sample_data(spark):
    mixed = source_mix(spark, data_dir("sf0.01")).join(
        load_sample_table(spark, "documents"), "doc_id"
    )
    assert mixed.filter("taken != size * repeats").isEmpty()
    assert_mixed(mixed.select("source", "text", "repeats", "target").collect())


def test_mix_with_edge_cases_and_skew_is_independent_of_partitioning(spark):
    rng = random.Random(0)
    source_names = ["hot"] * 4 + [None, "", "Z", "é", "😀", "\uffff"]
    rows = [
        (i, "w " * rng.randrange(200), rng.choice(source_names)) for i in range(400)
    ]
    rows += [(None, text, "odd") for text in EDGE_CASE_TEXTS[:2]] + [
        (500, "", "mute"),
        (500, "", "mute"),
    ]
    rows += [(600 + i, text, "odd") for i, text in enumerate(EDGE_CASE_TEXTS)]
    docs = with_conflicting_columns(make_df(spark, DOCS_SCHEMA, rows))
    mix = MixPlan.plan(compute_document_sizes(docs), cyclic_weights((5, 2, 1)))
    repeats = (
        mix.repeats(docs)
        .select("row.source", "row.text", "repeats", "target")
        .collect()
    )
    assert len(repeats) == len(rows)
    assert_mixed(repeats)
    assert mix.sample(docs).count() == sum(row.repeats for row in repeats)
    assert sorted(mix.sample(docs).columns) == sorted(docs.columns)
    with session_options(spark, LARGE_DATA_OPTIONS):
        repartitioned_mix = MixPlan.plan(
            compute_document_sizes(docs.repartition(5)), cyclic_weights((5, 2, 1))
        )
    assert set(repartitioned_mix.sources.collect()) == set(mix.sources.collect())


def test_sampling_avoids_shuffles_and_python_udfs(spark):
    docs = load_sample_table(spark, "documents")
    assert (
        get_expensive_plan_nodes(
            MixPlan.plan(
                compute_document_sizes(docs), cyclic_weights((5, 2, 1))
            ).sample(docs)
        )
        == []
    )


def test_weights_by_source_excludes_unlisted_sources(spark):
    docs = make_df(spark, DOCS_SCHEMA, [(0, "a b", "kept"), (1, "c d", "other")])
    mixed = MixPlan.plan(
        compute_document_sizes(docs), weights_by_source({"kept": 1})
    ).sample(docs)
    assert sorted((row.doc_id, row.epoch) for row in mixed.collect()) == [
        (0, 1),
        (0, 2),
    ]


def test_empty_input_returns_empty_mix(spark):
    docs = make_df(spark, DOCS_SCHEMA, [])
    assert (
        MixPlan.plan(compute_document_sizes(docs), cyclic_weights((1,)))
        .sample(docs)
        .isEmpty()
    )
