from __future__ import annotations

import pytest

import corpus_pipeline
from shelfcast.sources.folders import materialize
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns
from tests.support import make_df

BENCHMARK_ITEM = generate_text(5000, 30)
CLEAN = [generate_text(seed, 150) for seed in range(60)]

# The toxic words and the email address are synthetic.
TOXIC = [f"{generate_text(seed, 150)} zork quux" for seed in range(100, 120)]
TEXTS = [
    *CLEAN,
    *TOXIC,
    CLEAN[0].upper(),
    f"{generate_text(200, 90)} {BENCHMARK_ITEM}",
    "write to jo@example.org",
    *EDGE_CASE_TEXTS,
]
COPY, LEAK, PRIVATE, NULL = 80, 81, 82, 83


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    docs = [
        (doc_id, text, None, ("a", "b", None)[doc_id % 3], len(text or ""))
        for doc_id, text in enumerate(TEXTS)
    ]
    tables = {
        "documents": with_conflicting_columns(
            make_df(
                spark,
                "doc_id long, text string, lang string, source string, n_chars long",
                [*docs, docs[1]],
            )
        ),
        "labels": make_df(
            spark,
            "doc_id long, toxic int",
            [(doc_id, int(doc_id >= 60)) for doc_id in range(76)],
        ),
        "benchmark": make_df(spark, "item_id long, text string", [(1, BENCHMARK_ITEM)]),
    }
    for name, df in tables.items():
        df.write.parquet(str(corpus_dir / f"{name}.parquet"))
    return str(corpus_dir)


def test_each_stage_processes_previous_stage_output(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    expected_dtypes, expected_ids = docs.dtypes, set(range(len(TEXTS)))
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, (range(60, 80), (COPY, NULL + 1, NULL + 2), (LEAK,), ())
    ):
        docs, expected_ids = materialize(
            stage(spark, docs, folder)
        ), expected_ids - set(dropped_ids)
        assert (
            docs.dtypes == expected_dtypes
            and {row.doc_id for row in docs.collect()} == expected_ids
        )
    expected_texts = {doc_id: TEXTS[doc_id] for doc_id in expected_ids} | {
        PRIVATE: "write to [EMAIL]"
    }
    rows = docs.select("doc_id", "text", "n_chars").collect()
    assert sorted(rows) == sorted(
        (doc_id, text, len(text or "")) for doc_id, text in expected_texts.items()
    )

    mixed = corpus_pipeline.run(spark, folder).collect()
    assert {row.epoch for row in mixed} == {1, 2} and all(
        row.text == expected_texts[row.doc_id] for row in mixed
    )


def test_every_stage_handles_empty_input(spark, folder):
    docs = materialize(
        spark.read.parquet(f"{folder}/documents.parquet").filter("doc_id < 0")
    )
    assert all(
        stage(spark, docs, folder).isEmpty() for _, stage in corpus_pipeline.STAGES
    )
