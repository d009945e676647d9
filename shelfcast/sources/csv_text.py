"""Split CSV text into records in parallel, even within a single large file.

Spark reads each multiline CSV file in a single task. This module uses regular line-based input splits instead.
Whether a line starts inside a quoted field is derived from the preceding lines: each one preserves the quote state,
toggles it, or resets it to a fixed value. Each line includes its leading line breaks, which may be LF, CRLF or CR.
The same logic applies to a run of complete lines, so files delivered in blocks are never exploded into single lines.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.errors import InputError
from shelfcast.functions.text import parse_csv_fields, csv_records, has_unclosed_quote
from shelfcast.operators.running import OrderedGroups
from shelfcast.sources.folders import materialize

_LINE_BREAKS = "\r\n"


def _split_lines(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(r"[\r\n]++[^\r\n]*+|[^\r\n]++"), 0)


def _concat_lines(order_by: Sequence[str]) -> Column:
    return F.array_join(
        F.sort_array(F.collect_list(F.struct(*order_by, "line")))["line"], ""
    )


def _starts_in_quotes() -> Column:
    return F.expr("(zeroifnull(settled) + flips) % 2 = 1")


def _track_quote_state(
    lines: DataFrame, file_key: Sequence[str], order_by: Sequence[str]
) -> OrderedGroups:
    """Add the running quote state columns used by ``_starts_in_quotes``.

    The input columns ``if_begun_outside`` and ``if_begun_inside`` indicate whether a line ends inside a quoted field
    for each possible start state.
    """
    return (
        OrderedGroups.of(lines, file_key, order_by)
        .scan(sums={"flips": F.expr("int(if_begun_outside and not if_begun_inside)")})
        .scan(
            lasts={
                "settled": F.expr(
                    "if(if_begun_outside = if_begun_inside, int(if_begun_inside) + flips, null)"
                )
            }
        )
    )


def _records(
    lines: DataFrame, file_key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Assemble lines into ``record_no``, ``record_text`` and an ``unclosed`` quote flag, skipping blank records."""
    content = F.ltrim("line", F.lit(_LINE_BREAKS))
    line_flags = {
        "if_begun_outside": has_unclosed_quote(content),
        "if_begun_inside": has_unclosed_quote(F.concat(F.lit('"'), content)),
        "blank": F.ltrim(content, F.lit(" \t")) == "",
    }
    is_continuation = _starts_in_quotes()
    is_start = ~is_continuation & ~F.col("blank")
    numbered = _track_quote_state(
        lines.withColumns(line_flags), file_key, order_by
    ).scan(sums={"begun": is_start.cast("int")})
    return (
        numbered.rows.filter(is_start | is_continuation)
        .groupBy(
            *file_key, (F.col("begun") - is_continuation.cast("int")).alias("record_no")
        )
        .agg(F.ltrim(_concat_lines(order_by), F.lit(_LINE_BREAKS)).alias("record_text"))
        .withColumn("unclosed", has_unclosed_quote(F.col("record_text")))
    )


def _align_blocks_to_lines(blocks: DataFrame, file_key: Sequence[str]) -> DataFrame:
    """Re-split the text at each block's first line break into runs of complete ``lines``, numbered by ``run_no``."""
    text = F.col("block_text")
    block_key = [*file_key, "block_no"]
    break_flags = blocks.select(
        *block_key, text.rlike(r"[\r\n]").cast("int").alias("cuts")
    ).distinct()
    run_offsets = (
        OrderedGroups.of(break_flags, file_key, ["block_no"])
        .scan(sums={"cuts_before": F.col("cuts")})
        .rows
    )
    segments = F.regexp_extract_all(text, F.lit(r"(?s)\A[^\r\n]++|.++"), 0)
    run_no = F.col("cuts_before") + F.col("line").rlike(r"\A[\r\n]").cast("int")
    return (
        blocks.join(materialize(run_offsets), block_key, "left")
        .withColumn("line", F.explode(segments))
        .select(*block_key, run_no.alias("run_no"), "line")
        .repartition(*file_key, "run_no")
        .distinct()
        .groupBy(*file_key, "run_no")
        .agg(_concat_lines(["block_no"]).alias("lines"))
    )


def _split_records(in_quotes: Column) -> Column:
    """Split ``lines`` into records, prepending a quote to reopen the field if the text starts ``in_quotes``."""
    return csv_records(F.concat(F.when(in_quotes, '"').otherwise(""), "lines"))


def _compute_run_start_states(runs: DataFrame, file_key: Sequence[str]) -> DataFrame:
    """Compute whether each run of lines starts ``inside`` a quoted field, and its ``first_record`` number."""
    split_runs = runs.select(
        *file_key,
        "run_no",
        _split_records(F.lit(False)).alias("fresh"),
        _split_records(F.lit(True)).alias("resumed"),
    )
    run_stats = split_runs.select(
        *file_key,
        "run_no",
        has_unclosed_quote(
            F.coalesce(F.try_element_at("fresh", F.lit(-1)), F.lit(""))
        ).alias("if_begun_outside"),
        has_unclosed_quote(F.element_at("resumed", -1)).alias("if_begun_inside"),
        F.size("fresh").alias("new_if_outside"),
        (F.size("resumed") - 1).alias("new_if_inside"),
    )
    in_quotes = _starts_in_quotes()
    new_record_count = F.when(in_quotes, F.col("new_if_inside")).otherwise(
        F.col("new_if_outside")
    )
    numbered = (
        _track_quote_state(materialize(run_stats), file_key, ["run_no"])
        .scan(sums={"begun": new_record_count})
        .rows
    )
    first_record = F.col("begun") - in_quotes.cast("int")
    return numbered.select(
        *file_key,
        "run_no",
        in_quotes.alias("inside"),
        first_record.alias("first_record"),
    )


def extract_records_from_blocks(
    blocks: DataFrame, file_key: Sequence[str]
) -> DataFrame:
    """Extract CSV records from files stored as ``block_text`` ordered by ``block_no``. Block boundaries are arbitrary.

    Blocks are deduplicated, and a byte order mark at the start of a file is stripped. Running totals use only per-block
    statistics, not the text, and only records that span runs of lines need a per-record aggregation.
    """
    without_bom = F.when(
        F.col("run_no") == 0, F.regexp_replace("lines", r"\A\uFEFF", "")
    ).otherwise(F.col("lines"))
    runs = materialize(
        _align_blocks_to_lines(blocks, file_key).withColumn("lines", without_bom)
    )
    is_continuation = F.expr("inside and place = 0")
    fragment = F.col("piece")
    fragments = (
        runs.join(
            materialize(_compute_run_start_states(runs, file_key)),
            [*file_key, "run_no"],
            "left",
        )
        .select(
            "*", F.posexplode(_split_records(F.col("inside"))).alias("place", "piece")
        )
        .select(
            *file_key,
            "run_no",
            F.expr("first_record + place as record_no"),
            F.when(is_continuation, F.substr(fragment, F.lit(2)))
            .otherwise(fragment)
            .alias("line"),
            (is_continuation | has_unclosed_quote(fragment)).alias("partial"),
        )
    )
    complete_df = fragments.filter("not partial").selectExpr(
        *file_key, "record_no", "line as record_text", "false as unclosed"
    )
    merged_df = (
        fragments.filter("partial")
        .groupBy(*file_key, "record_no")
        .agg(_concat_lines(["run_no"]).alias("record_text"))
    )
    return complete_df.unionByName(
        merged_df.withColumn("unclosed", has_unclosed_quote(F.col("record_text")))
    )


def read_file_records(
    spark: SparkSession, path: str, file_key: Mapping[str, Column]
) -> DataFrame:
    """Read CSV records from files, identifying each file by the ``_metadata`` expressions in ``file_key``."""
    raw_df = spark.read.text(path, lineSep="\n").select(
        *[expr.alias(name) for name, expr in file_key.items()],
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("line_id"),
        F.concat(F.lit("\n"), "value").alias("text"),
    )
    lines = raw_df.select(
        "*", F.posexplode(_split_lines(F.col("text"))).alias("place", "line")
    ).drop("text")
    return _records(lines, list(file_key), ["split_start", "line_id", "place"])


def read_csv_text(
    spark: SparkSession, path: str, index_col: str | None = None
) -> DataFrame:
    """Read CSV files from any producer as string columns. Headers must match, and only empty fields become null.

    If the input is a single file without ``index_col``, that column is added as a zero-based row index.
    """
    records = materialize(
        read_file_records(spark, path, {"file": F.col("_metadata.file_path")})
    )
    parsed_df = records.select(
        "record_no", parse_csv_fields(F.col("record_text")).alias("fields")
    )
    headers = parsed_df.filter("record_no = 0").groupBy("fields").count().take(2)
    if len(headers) > 1:
        raise InputError(f"the files of {path} have different headers")
    names, file_count = headers[0] if headers else ([], 0)
    columns = [
        F.nullif(F.get("fields", names.index(name)), F.lit("")).alias(name)
        for name in dict.fromkeys(names)
    ]
    if index_col and index_col not in names and file_count == 1:
        columns.append((F.col("record_no") - 1).alias(index_col))
    return parsed_df.filter("record_no > 0").select(*columns)
