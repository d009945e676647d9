from __future__ import annotations

import numpy as np
import pytest

from shelfcast.llm.multi_index import Codebooks
from shelfcast.llm.neighbours import SearchSettings, build_index, search
from shelfcast.llm.queries import nearest_embeddings
from tests.llm.corpus import load_sample_table, with_conflicting_columns
from tests.support import data_dir, make_df


def table(spark, rows):
    return make_df(spark, "vec_id long, embedding array<float>", rows)


def recall(neighbours, vectors: np.ndarray, k: int = 20) -> float:
    """Return mean recall@k against brute-force search, and assert that the scores and ranking are correct."""
    dot_products = vectors.astype(float) @ vectors.astype(float).T
    recalls = []
    for query_id, rows in neighbours.toPandas().sort_values("rank").groupby("query_id"):
        assert rows["rank"].tolist() == list(range(1, k + 1)) and query_id not in set(
            rows.vec_id
        )
        assert rows.score.tolist() == pytest.approx(
            dot_products[query_id, rows.vec_id], abs=1e-12
        )
        assert list(zip(-rows.score, rows.vec_id)) == sorted(
            zip(-rows.score, rows.vec_id)
        )
        exact_top_k = [
            i
            for i in np.argsort(-dot_products[query_id].round(11), kind="stable")
            if i != query_id
        ][:k]
        recalls.append(len(set(exact_top_k) & set(rows.vec_id)) / k)
    assert len(recalls) == len(vectors[::20])
    return np.mean(recalls)


def test_walk_visits_all_cells_in_distance_order():
    rng = np.random.default_rng(0)
    codebooks = Codebooks(rng.normal(size=(5, 3)), rng.normal(size=(7, 2)))
    query = rng.normal(size=5)
    assert (
        list(codebooks.walk(query))
        == np.argsort(np.add.outer(*codebooks.distances(query)).ravel()).tolist()
    )


def test_recall_on_sample_embeddings(spark):
    vectors = np.stack(
        load_sample_table(spark, "embeddings", "sf0.1")
        .orderBy("vec_id")
        .toPandas()
        .embedding
    )
    assert recall(nearest_embeddings(spark, data_dir("sf0.1")), vectors) >= 0.9


def test_recall_with_varying_norms_many_shards_and_duplicate_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(3000, 9)) * rng.lognormal(0, 0.5, (3000, 1))).astype(
        np.float32
    )
    vectors[::3] = 2.0
    embeddings = with_conflicting_columns(table(spark, enumerate(vectors.tolist())))
    index = build_index(embeddings)
    assert index.entries.count() == len(vectors)
    assert (
        recall(
            search(
                index,
                embeddings.where("vec_id % 20 = 0"),
                SearchSettings(shard_rows=300),
            ),
            vectors,
        )
        >= 0.9
    )


def test_skips_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [np.nan, 1.0], [-np.inf, 1.0]]
    valid_rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (3, [2.0, 1.0]),
        (2, [2.0, -1.0]),
        (1, [-1.0]),
    ]
    embeddings = table(
        spark, [*valid_rows, *enumerate(invalid_vectors, 10), (None, [9.0, 9.0])]
    )
    neighbours = search(
        build_index(embeddings), embeddings.where("vec_id = 0 OR vec_id >= 10")
    ).orderBy("rank")
    assert list(map(tuple, neighbours.collect())) == [
        (0, 1, 2, 2.0),
        (0, 2, 3, 2.0),
        (0, 3, 1, -1.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_no_neighbours_without_other_vectors(spark, rows):
    assert search(build_index(table(spark, rows)), table(spark, [(0, [1.0])])).isEmpty()
