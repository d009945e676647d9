"""Test helpers for building small synthetic corpora."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import data_dir, make_df

LONG_WORD = "a" * 200_000
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "12 34",
    "ÄÖ\u00a0ü 漢字 😀\x00z",
    LONG_WORD,
    "la " * 70_000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    row place score count size repeats target weight draw epoch fingerprint component_id key root rank cell digest
    payload host path label features same_source source_size toxic item_id original
""".split()

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(
    seed: int,
    num_words: int,
    alphabet: str = "bcdfglmnprstaeiou",
    vocabulary: int = 3000,
) -> str:
    """Generate random text, heavily skewed toward low word IDs. The vocabulary depends on the alphabet, not the seed."""
    rng = random.Random(seed)

    def make_word(word_id: int) -> str:
        return "".join(random.Random(word_id).choices(alphabet, k=3 + word_id % 5))

    return " ".join(
        make_word(int(vocabulary ** rng.random())) for _ in range(num_words)
    )


def whitespace_tokenize(text: str | None) -> list[str]:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame with sequential IDs starting at 0."""
    return make_df(spark, "doc_id long, text string", enumerate(texts))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    return df.withColumns(
        {
            name: F.lit("extra")
            for name in (*CONFLICTING_COLUMNS, "with.dot")
            if name not in df.columns
        }
    )


def load_sample_table(
    spark: SparkSession, table_name: str, scale: str = "sf0.01"
) -> DataFrame:
    """Read a table from the sample dataset at the given scale factor."""
    return spark.read.parquet(f"{data_dir(scale)}/{table_name}.parquet")


def get_expensive_plan_nodes(df: DataFrame) -> list[str]:
    """Return the shuffle, Cartesian product, nested loop join and Python UDF nodes in the physical plan."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.findall(
        r"\bExchange|Cartesian|NestedLoop|\w*(?:EvalPython|InArrow|InPandas)", plan
    )
