"""Build a training mix from raw documents: filter toxicity, deduplicate, decontaminate, redact PII, and mix sources.

Each stage consumes the output of the previous stage. All but the last preserve their input columns, including any
extra ones, and empty input produces empty output. The data directory must also contain ``labels`` and ``benchmark``.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA OUT
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.decontamination import drop_contaminated
from shelfcast.llm.mixing import MixPlan, compute_document_sizes, cyclic_weights
from shelfcast.llm.pii import fit_pii, redact_pii
from shelfcast.llm.queries import SOURCE_WEIGHTS, load_toxicity_model
from shelfcast.llm.simhash import drop_near_duplicates
from shelfcast.llm.toxicity import drop_toxic
from shelfcast.session import build_session
from shelfcast.sources.folders import materialize
from shelfcast.sources.tables import read_raw_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the ``sf_dir`` labels. Null text is treated as empty."""
    return drop_toxic(docs, load_toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Null and empty texts form a single cluster."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing an exact or fuzzy match of a benchmark item. Rows with null or empty text are kept."""
    return drop_contaminated(docs, read_raw_table(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` for modified rows. No rows are dropped."""
    redacted_df = redact_pii(
        docs.select(F.struct("*").alias("row"), "text"), fit_pii(docs)
    )
    updated_row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
        )
    output_row = F.when(F.col("text") != F.col("row.text"), updated_row).otherwise(
        F.col("row")
    )
    return redacted_df.select(output_row.alias("row")).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight. ``epoch`` indexes the copies of each document."""
    return MixPlan.plan(
        compute_document_sizes(docs), cyclic_weights(SOURCE_WEIGHTS)
    ).sample(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("pii", redact_personal_data),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training mix from the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_raw_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("input", help="the data folder")
    parser.add_argument("output", help="a new folder for the mix")
    folders = parser.parse_args()
    run(build_session(), folders.input).write.parquet(folders.output)
