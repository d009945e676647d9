from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from shelfcast.errors import InputError
from shelfcast.llm.components import connected_components
from shelfcast.llm.golay import fuzzy_indices, fuzzy_keys
from shelfcast.llm.queries import duplicate_groups
from shelfcast.llm.simhash import (
    SimHashSettings,
    build_similarity_edges,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    whitespace_tokenize,
    load_sample_table,
    with_conflicting_columns,
)
from tests.support import data_dir, make_df


def by_definition(text: str | None) -> int:
    words = whitespace_tokenize(text)
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_clusters(fingerprints: dict, max_distance: int = 2) -> dict:
    pairs = combinations(fingerprints, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    ]
    return reference_connected_components(fingerprints, edges)


def test_each_word_has_one_or_six_fuzzy_indices():
    counts = [len(set(row)) for row in fuzzy_indices(np.arange(2048))]
    assert (counts.count(1), counts.count(6)) == (1 + 23 + 253, 1771)


@pytest.mark.parametrize("distance", [2, 3])
def test_fingerprints_within_hamming_distance_share_a_key(distance):
    masks = [
        sum(1 << bit for bit in bits)
        for count in range(distance + 1)
        for bits in combinations(range(64), count)
    ]
    for fingerprint in np.random.default_rng(distance).integers(
        0, 2**64, 60 if distance == 2 else 2, np.uint64
    ):
        keys = fuzzy_keys(
            (np.array(masks, np.uint64) ^ fingerprint).view(np.int64), distance
        )
        assert np.isin(keys, keys[0]).any(axis=1).all()


@pytest.mark.parametrize(
    "distance, max_bucket", [(1, 3), (2, 1), (2, 4), (2, 1000), (3, 6)]
)
def test_similarity_edges_yield_same_clusters_as_brute_force(
    spark, distance, max_bucket
):
    rng = random.Random(distance)
    centres = [rng.getrandbits(64) for _ in range(8)]
    masks = [
        sum(1 << bit for bit in rng.sample(range(64), rng.randrange(5)))
        for _ in range(400)
    ]
    values = (
        np.array([rng.choice(centres) ^ mask for mask in masks], np.uint64)
        .view(np.int64)
        .tolist()
    )
    settings = SimHashSettings(max_distance=distance, max_bucket=max_bucket)
    edges = build_similarity_edges(
        make_df(spark, "fingerprint long", zip(values)), settings
    ).collect()
    assert reference_connected_components(values, edges) == brute_force_clusters(
        dict(zip(values, values)), distance
    )


def test_connected_components_handles_chains_and_stars_across_tasks(spark):
    nodes = random.Random(0).sample(range(-500, 500), 300)
    edges = [
        *zip(nodes[:120], nodes[1:121]),
        *((nodes[150], node) for node in nodes[150:250]),
    ]
    edges += [tuple(nodes[-2:])] * 2
    actual = connected_components(
        make_df(spark, "a long, b long", [*edges, (nodes[260], None)]),
        links_per_task=60,
    )
    expected = [
        (node, root)
        for node, root in reference_connected_components(nodes, edges).items()
        if node != root
    ]
    assert sorted(actual.collect()) == sorted(expected)


def test_near_duplicates_match_brute_force_on_edge_cases_and_edited_texts(spark):
    original = generate_text(0, 900)
    texts = [
        *EDGE_CASE_TEXTS,
        "A b",
        "a  B",
        original.upper(),
        *(f"{original} {generate_text(seed, 4)}" for seed in range(60)),
    ]
    expected = dict(enumerate(map(by_definition, texts)))
    rows = find_near_duplicates(
        with_conflicting_columns(make_documents(spark, texts))
    ).collect()
    assert {row.doc_id: row.fingerprint % 2**64 for row in rows} == expected
    assert {row.doc_id: row.component_id for row in rows} == brute_force_clusters(
        expected
    )


def test_duplicate_groups_match_brute_force_on_sample_data(spark):
    expected = {
        row.doc_id: by_definition(row.text)
        for row in load_sample_table(spark, "documents").collect()
    }
    components = brute_force_clusters(expected)
    rows = duplicate_groups(spark, data_dir("sf0.01")).collect()
    assert sorted(rows) == sorted(
        (doc_id, f"{value:016x}", components[doc_id])
        for doc_id, value in expected.items()
    )


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark):
    rows = [
        (5, "a b c"),
        (3, "A B C"),
        (3, "A B C"),
        (None, "a b c"),
        (8, None),
        (9, ""),
        (7, "other words"),
    ]
    docs = with_conflicting_columns(make_df(spark, "doc_id long, text string", rows))
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns and sorted(
        row.doc_id for row in deduplicated.collect()
    ) == [3, 7, 8]


def test_handles_empty_input_and_rejects_unsupported_distance(spark):
    assert find_near_duplicates(make_documents(spark, [])).isEmpty()
    with pytest.raises(InputError):
        build_similarity_edges(
            make_df(spark, "fingerprint long", []), SimHashSettings(max_distance=4)
        )
