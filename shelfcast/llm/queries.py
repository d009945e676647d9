"""Queries that run each corpus operator with default settings on its full input table in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.decontamination import contamination
from shelfcast.llm.kneser_ney import fit_ngrams, score_documents
from shelfcast.llm.language import UNDETERMINED, fit_languages, identify_language
from shelfcast.llm.mixing import MixPlan, compute_document_sizes, cyclic_weights
from shelfcast.llm.neighbours import build_index, search
from shelfcast.llm.pii import fit_pii, detect_pii_spans
from shelfcast.llm.pii_labelers import STRICT_PATTERNS
from shelfcast.llm.simhash import find_near_duplicates
from shelfcast.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from shelfcast.llm.warc import read_warc, resolve_revisits, write_warc
from shelfcast.sources.folders import make_scratch_folder
from shelfcast.sources.tables import read_raw_table, repartition_small_scan

SOURCE_WEIGHTS = (5, 2, 1)

# DuckDB reference query that computes the result of ``archived_pages`` without writing an archive.
ARCHIVED_PAGES_SQL = """
SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
       if(strlen(payload) >= 100 AND first_id < page_id, 'revisit', 'response') AS record_type,
       if(record_type = 'revisit', first_id, NULL) AS refers_to
FROM (SELECT page_id, coalesce(html, '') AS payload, min(page_id) OVER (PARTITION BY payload) AS first_id FROM pages)
"""


def _is_held_out(folds: int = 5, fold: int = 0) -> Column:
    """Flag documents in the held-out fold, which is excluded from training and used for evaluation."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds == fold).alias("held_out")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(read_raw_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language, its confidence score, and whether it was rejected for a low margin."""
    docs = _read_documents(spark, data_dir)
    prediction = identify_language(fit_languages(docs.filter(~_is_held_out())), "text")
    return docs.select("doc_id", _is_held_out(), prediction.alias("found")).select(
        "doc_id",
        "held_out",
        F.col("found.closest").alias("lang_pred"),
        "found.score",
        (F.col("found.language") == UNDETERMINED).alias("rejected"),
    )


def document_pii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-kind counts and a SHA-256 of each document's ``certain`` spans, plus all spans as "kind:start:end"."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def count_certain_spans(kind: str) -> Column:
        return (
            F.size(F.filter(certain_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    docs = _read_documents(spark, data_dir)
    certain_spans = F.filter("found", lambda span: span["certain"])
    return docs.select(
        "doc_id", detect_pii_spans(fit_pii(docs), "text").alias("found")
    ).select(
        "doc_id",
        *map(count_certain_spans, STRICT_PATTERNS),
        F.sha2(format_spans(certain_spans), 256).alias("base_sha256"),
        format_spans(F.col("found")).alias("spans"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest neighbours, excluding self-matches, of each embedding whose id is divisible by 20."""
    vectors = read_raw_table(spark, data_dir, "embeddings")
    return search(build_index(vectors), vectors.filter(F.col("vec_id") % 20 == 0))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and its source's target, for a mix of 1.5 times the corpus size."""
    sizes = compute_document_sizes(read_raw_table(spark, data_dir, "documents"))
    repeats = MixPlan.plan(sizes, cyclic_weights(SOURCE_WEIGHTS)).repeats(sizes)
    sampled_words = (F.col("row.size") * F.col("repeats")).alias("taken")
    return repeats.select(
        "row.doc_id", "row.size", "source_size", "target", sampled_words, "repeats"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each document contains a copy of a benchmark item, along with its best match."""
    return contamination(
        _read_documents(spark, data_dir), read_raw_table(spark, data_dir, "benchmark")
    )


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicates(_read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def document_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model of the corpus and under the add-one baseline."""
    docs = _read_documents(spark, data_dir)
    held_out = _is_held_out(folds=7, fold=2)
    model = fit_ngrams(docs.filter(~held_out))
    return score_documents(docs, model).select(
        "doc_id",
        held_out,
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        F.col("unigram_log10_probability").alias("base_score"),
        F.col("log10_probability").alias("score"),
        "perplexity",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all pages through WARC and return each payload's size and SHA-256, plus the target of each revisit."""
    records = read_warc(
        write_warc(read_raw_table(spark, data_dir, "pages"), make_scratch_folder(spark))
    )
    payload_cols = {
        "payload_bytes": F.octet_length("payload").cast("long"),
        "payload_digest": F.sha2("payload", 256),
    }
    resolved = resolve_revisits(
        records.withColumns(payload_cols).drop("payload", "url", "archive")
    )
    return resolved.select(
        "page_id",
        "original.payload_bytes",
        "original.payload_digest",
        "record_type",
        F.when(F.col("record_type") == "revisit", F.col("original.page_id")).alias(
            "refers_to"
        ),
    )


def load_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model on the labelled documents in ``data_dir``, excluding the held-out fold."""
    return fit_toxicity(
        _read_documents(spark, data_dir),
        read_raw_table(spark, data_dir, "labels").filter(~_is_held_out()),
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, with its top-weighted terms and nearest example as evidence."""
    prediction = score_toxicity(load_toxicity_model(spark, data_dir), "text")
    return (
        _read_documents(spark, data_dir)
        .select("doc_id", _is_held_out(), prediction.alias("judged"))
        .select(
            "doc_id",
            "held_out",
            "judged.score",
            (F.col("judged.score") >= 0.5).cast("int").alias("predicted"),
            F.array_join("judged.terms", " ").alias("terms"),
            F.get("judged.neighbours", 0)["doc_id"].alias("nearest_example"),
        )
    )
