"""Type-aware accessors for JSON stored as ``variant``, which distinguishes between 10, "10" and {"pk": 10}."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.numeric import finite_or_null
from shelfcast.functions.text import parse_number


def with_parsed_json(df: DataFrame, text_column: str) -> DataFrame:
    """Parse ``text_column`` into a ``document`` column, which is null unless the text is exactly one JSON value.

    JSON allows duplicate keys, with the last value taking precedence. Spark rejects them by default, so this
    function enables ``spark.sql.variant.allowDuplicateKeys`` on the session.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    text = F.col(text_column)
    # Spark ignores trailing content after the first value. Wrap the text in an array with a sentinel to detect it.
    sentinel = F.xxhash64(text).cast("string")
    wrapped = F.col("document")
    return df.withColumn(
        "document",
        F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), sentinel, F.lit("]"))),
    ).withColumn(
        "document",
        F.when(
            F.try_variant_get(wrapped, "$[1]", "string") == sentinel,
            get_field(wrapped, "[0]"),
        ),
    )


def get_field(value: Column, path: str) -> Column:
    """Return the value at a case-sensitive path such as 'a.b' or '[0]', or null if missing."""
    return F.try_variant_get(
        value, f"${path}" if path.startswith("[") else f"$.{path}", "variant"
    )


def coalesce_fields(value: Column, *keys: str) -> Column:
    """Return the value of the first key that is present and not JSON null. 0, false and "" are valid values."""
    *candidates, fallback = [get_field(value, key) for key in keys]
    return F.coalesce(
        *[F.when(~F.is_variant_null(candidate), candidate) for candidate in candidates],
        fallback,
    )


def is_object(value: Column) -> Column:
    """Check whether the value is a JSON object. Never returns null."""
    return value.try_cast("struct<any:variant>").isNotNull()


def is_string(value: Column) -> Column:
    """Check whether the value is a JSON string."""
    return F.schema_of_variant(value) == "STRING"


def is_number(value: Column) -> Column:
    """Check whether the value is a JSON number."""
    return F.substring_index(F.schema_of_variant(value), "(", 1).isin(
        "BIGINT", "DECIMAL", "DOUBLE"
    )


def as_array(value: Column) -> Column:
    """Cast a JSON array to an array of variants. Returns null for other types."""
    return value.try_cast("array<variant>")


def as_map(value: Column) -> Column:
    """Cast a JSON object to a map. Returns null for other types."""
    return value.try_cast("map<string,variant>")


def extract_foreign_key(value: Column) -> Column:
    """Return a nested record's ``pk``, falling back to its ``id`` and then to the value itself."""
    return F.coalesce(coalesce_fields(value, "pk", "id"), value)


def as_text(value: Column) -> Column:
    """Return the content of a non-empty string or the JSON text of a number or boolean, and null otherwise."""
    variant_type = F.schema_of_variant(value)
    text = value.try_cast("string")
    # The cast renders 10.0 as 10. Integers in bigint range are never stored as decimals, so restore the ".0".
    needs_fraction = (
        variant_type.startswith("DECIMAL") & text.try_cast("bigint").isNotNull()
    )
    return F.when(needs_fraction, F.concat(text, F.lit(".0"))).when(
        ~variant_type.endswith(">") & (text != ""), text
    )


def as_boolean(value: Column) -> Column:
    """Extract a JSON boolean. Returns null for any other value, including 1 and "true"."""
    return F.when(F.schema_of_variant(value) == "BOOLEAN", value.try_cast("boolean"))


def as_number(value: Column) -> Column:
    """Cast a finite JSON number to double. Returns null for any other value."""
    return F.when(is_number(value), finite_or_null(value.try_cast("double")))


def as_quantity(value: Column) -> Column:
    """Parse a JSON number or a strictly numeric string as a double. Returns null for any other value."""
    return parse_number(value.try_cast("string"))
