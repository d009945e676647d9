from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from shelfcast.llm.decontamination import (
    DecontaminationSettings,
    align,
    find_benchmark_matches,
    contamination,
    drop_contaminated,
)
from shelfcast.llm.queries import benchmark_contamination
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    load_sample_table,
    with_conflicting_columns,
)
from tests.support import data_dir, make_df

BENCHMARK_ITEMS = [generate_text(1000 + i, 40) for i in range(6)]
SEQUENCES = st.lists(st.integers(0, 3), max_size=12)


def items(spark, texts=BENCHMARK_ITEMS):
    return make_df(spark, "item_id long, text string", enumerate(texts))


def embed_passage(passage: str, seed: int = 0, after: int = 100) -> str:
    return f"{generate_text(seed, after)} {passage} {generate_text(seed + 500, 100)}"


def reference_alignment_score(left, right) -> int:
    scores = np.zeros((len(left) + 1, len(right) + 1), int)
    for i, j in np.ndindex(len(left), len(right)):
        diagonal = scores[i, j] + (2 if left[i] == right[j] else -1)
        scores[i + 1, j + 1] = max(
            0, diagonal, scores[i, j + 1] - 1, scores[i + 1, j] - 1
        )
    return scores.max()


@given(SEQUENCES, SEQUENCES)
def test_alignment_matches_smith_waterman_reference(item, passage):
    score, start, end = align(np.array(item), np.array(passage))
    assert (
        2 * score
        == reference_alignment_score(item, passage)
        == reference_alignment_score(item, passage[start:end])
    )


def test_flags_verbatim_and_edited_copies_but_not_clean_texts(spark):
    words = [item.split() for item in BENCHMARK_ITEMS]
    copies = [
        embed_passage(BENCHMARK_ITEMS[0], after=30_000),
        embed_passage("!! ".join(words[1]).upper()),
        embed_passage(
            " ".join("other" if i % 4 == 3 else word for i, word in enumerate(words[2]))
        ),
        embed_passage(" ".join(word for i, word in enumerate(words[3]) if i % 5)),
        embed_passage(
            " ".join(
                f"{word} indeed" if i % 4 == 0 else word
                for i, word in enumerate(words[4])
            )
        ),
        embed_passage(" ".join(words[5][20:] + words[5][:20])),
    ]
    clean = [
        embed_passage(" ".join(words[0][:6])),
        *(generate_text(seed, 400) for seed in range(40)),
        *EDGE_CASE_TEXTS,
    ]
    docs = with_conflicting_columns(make_documents(spark, copies + clean))
    benchmark = items(spark, [*BENCHMARK_ITEMS, BENCHMARK_ITEMS[0], None, "", "x"])
    results = contamination(docs, benchmark).orderBy("doc_id").collect()
    assert [row.item_id for row in results] == [*range(6), *[None] * len(clean)]
    assert (
        [row.contaminated for row in results]
        == [row.score > 0 for row in results]
        == [True] * 6 + [False] * len(clean)
    )
    filtered = drop_contaminated(
        docs, benchmark, DecontaminationSettings(block_bytes=800)
    )
    assert filtered.columns == docs.columns and sorted(
        row.doc_id for row in filtered.collect()
    ) == list(range(6, len(results)))


def test_detects_item_copied_into_a_third_of_the_corpus(spark):
    texts = [
        embed_passage(BENCHMARK_ITEMS[0] if seed % 3 == 0 else "", seed)
        for seed in range(150)
    ]
    matches = find_benchmark_matches(
        make_documents(spark, texts), items(spark)
    ).collect()
    assert sorted(map(tuple, matches)) == [
        (doc_id, 0, 40, 1, 100, 140) for doc_id in range(0, 150, 3)
    ]


def test_detects_edited_copy_when_copy_or_original_is_heavily_duplicated(spark):
    # Synthetic data: 18-word items, and copies edited so that only two trigrams still match.
    originals = [" ".join(f"{prefix}{i}" for i in range(1, 19)) for prefix in "ab"]
    edited = [
        " ".join(
            "other" if i in (3, 6, 10, 14, 17) else f"{prefix}{i}" for i in range(1, 19)
        )
        for prefix in "ab"
    ]
    texts = [
        *[embed_passage(edited[0])] * 30,
        embed_passage(edited[1]),
        *(embed_passage(originals[1], seed) for seed in range(30)),
    ]
    matches = (
        find_benchmark_matches(make_documents(spark, texts), items(spark, originals))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.item_id, row.aligned_words) for row in matches] == [
        *[(0, 10.5)] * 30,
        (1, 10.5),
        *[(1, 18)] * 30,
    ]


def test_shared_item_template_is_not_contamination(spark):
    template = generate_text(7, 15)
    benchmark = items(
        spark, [f"{template} {generate_text(seed, 20)}" for seed in range(2000, 2020)]
    )
    docs = make_documents(
        spark,
        [
            embed_passage(template),
            embed_passage(f"{template} {generate_text(2003, 20)}"),
        ],
    )
    results = contamination(docs, benchmark).orderBy("doc_id").collect()
    assert [(row.item_id, row.score) for row in results] == [(None, 0), (3, 1)]


@pytest.mark.parametrize("block_bytes", [DecontaminationSettings.block_bytes, 4000])
def test_shared_text_matches_are_independent_of_block_size(spark, block_bytes):
    # The questions and the edited copy are synthetic.
    passage = generate_text(8, 100)
    template = generate_text(7, 15)
    answer = generate_text(2003, 20).split()
    questions = [f"{passage} what{i} is{i} said{i} here{i} then{i}" for i in range(12)]
    benchmark = items(
        spark,
        [
            *questions,
            *(f"{template} {generate_text(seed, 20)}" for seed in range(2000, 2009)),
        ],
    )
    edited = " ".join(word if i % 3 else "other" for i, word in enumerate(answer))
    docs = make_documents(
        spark,
        [
            embed_passage(passage),
            embed_passage(template),
            embed_passage(f"{template} {edited}"),
        ],
    )
    matches = find_benchmark_matches(
        docs, benchmark, DecontaminationSettings(block_bytes=block_bytes)
    ).collect()
    expected = [
        *((0, item_id, 100, 100 / 105, 100, 200) for item_id in range(12)),
        (2, 15, 24.5, 24.5 / 35, 100, 135),
    ]
    assert sorted(map(tuple, matches)) == expected


def test_handles_null_and_duplicate_ids(spark):
    docs = make_df(
        spark,
        "doc_id long, text string",
        [(None, BENCHMARK_ITEMS[0]), *[(1, BENCHMARK_ITEMS[1]), (2, "a")] * 2],
    )
    assert [row.doc_id for row in drop_contaminated(docs, items(spark)).collect()] == [
        2,
        2,
    ]


def test_handles_empty_inputs(spark):
    assert contamination(make_documents(spark, []), items(spark)).isEmpty()
    assert (
        not contamination(make_documents(spark, BENCHMARK_ITEMS), items(spark, []))
        .first()
        .contaminated
    )


def test_detects_contamination_in_sample_data(spark):
    passages = [
        " ".join(row.text.split())
        for row in load_sample_table(spark, "benchmark").collect()
    ]
    rows = (
        benchmark_contamination(spark, data_dir("sf0.01"))
        .join(load_sample_table(spark, "documents"), "doc_id")
        .collect()
    )
    verbatim_ids = {
        row.doc_id
        for row in rows
        if any(passage in " ".join(row.text.split()) for passage in passages)
    }
    flagged_ids = {row.doc_id for row in rows if row.contaminated}
    assert (
        verbatim_ids
        and verbatim_ids <= flagged_ids
        and len(flagged_ids) <= 1.2 * len(verbatim_ids)
    )
