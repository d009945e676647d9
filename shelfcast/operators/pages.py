"""Parse landed pages from the inventory system's list API into raw records and typed tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions import variants
from shelfcast.functions.text import snapshot_id
from shelfcast.operators.keyed import union_all
from shelfcast.operators.validation import failing_cells
from shelfcast.schemas import NORMALIZED_CONTRACTS, Contract

RECORD_KEY = ("page_id", "record_pos")


class Field(NamedTuple):
    """Source mapping for a column. Uses the first of ``keys`` that has a value; foreign keys may be nested."""

    keys: tuple[str, ...]
    read: Callable[[Column], Column] = variants.as_text
    is_foreign_key: bool = False


_ID = Field(("pk", "id"))

RESOURCE_FIELDS: dict[str, dict[str, Field]] = {
    "parts": {
        "id": _ID,
        "name": Field(("name",)),
        "description": Field(("description",)),
        "ipn": Field(("IPN", "ipn")),
        "category_id": Field(("category",), is_foreign_key=True),
        "active": Field(("active",), variants.as_boolean),
        "virtual": Field(("virtual",), variants.as_boolean),
    },
    "stock_records": {
        "id": _ID,
        "part_id": Field(("part",), is_foreign_key=True),
        "quantity": Field(("quantity",), variants.as_quantity),
        "location_id": Field(("location",), is_foreign_key=True),
        "status": Field(("status",)),
        "batch": Field(("batch",)),
    },
    "categories": {
        "id": _ID,
        "name": Field(("name",)),
        "parent_id": Field(("parent",), is_foreign_key=True),
        "description": Field(("description",)),
    },
    "companies": {
        "id": _ID,
        "name": Field(("name",)),
        "is_supplier": Field(("is_supplier",), variants.as_boolean),
        "is_manufacturer": Field(("is_manufacturer",), variants.as_boolean),
        "is_customer": Field(("is_customer",), variants.as_boolean),
    },
}


def parse_page_elements(pages_df: DataFrame) -> DataFrame:
    """Parse each payload once and explode it into one row per element, or a single row if it has none.

    A valid page is a JSON array, or an object with an array under ``results``. Any other payload has ``is_page`` set
    to false and retains its raw text. The result is the ``elements_df`` input to other functions in this module.
    """
    document = F.col("document")
    elements = F.coalesce(
        variants.as_array(variants.get_field(document, "results")),
        variants.as_array(document),
    )
    return (
        variants.with_parsed_json(pages_df, "payload")
        .withColumn("elements", elements)
        .selectExpr(
            "page_id",
            "snapshot_at",
            "resource",
            "elements is not null as is_page",
            "if(elements is null, payload, null) as payload",
            "elements",
        )
        .selectExpr(
            "* except (elements)", "posexplode_outer(elements) as (record_pos, record)"
        )
        .withColumn("is_record", variants.is_object(F.col("record")))
    )


def get_invalid_pages(elements_df: DataFrame) -> DataFrame:
    """Return the raw payloads that are not valid pages."""
    return elements_df.filter("not is_page").select(
        "page_id", "snapshot_at", "resource", "payload"
    )


def extract_page_records(elements_df: DataFrame) -> DataFrame:
    """Return the elements that are JSON objects, serialized as JSON strings."""
    return elements_df.filter("is_record").select(
        *RECORD_KEY, "snapshot_at", "resource", F.to_json("record").alias("record_json")
    )


def normalize(
    elements_df: DataFrame, resource: str, columns: Iterable[str] | None = None
) -> DataFrame:
    """Convert a resource's records to a typed table with flattened foreign keys, optionally limited to ``columns``.

    Duplicate ids are retained.
    """
    fields = {
        name: RESOURCE_FIELDS[resource][name]
        for name in columns or RESOURCE_FIELDS[resource]
    }
    records_df = elements_df.filter(
        F.col("is_record") & (F.col("resource") == resource)
    )
    values = [
        variants.coalesce_fields(F.col("record"), *field.keys).alias(name)
        for name, field in fields.items()
    ]
    return (
        records_df.select(*RECORD_KEY, "snapshot_at", *values)
        .withColumns(
            {
                name: variants.extract_foreign_key(F.col(name))
                for name in fields
                if fields[name].is_foreign_key
            }
        )
        .withColumns({name: field.read(F.col(name)) for name, field in fields.items()})
    )


def validate_normalized_tables(elements_df: DataFrame) -> DataFrame:
    """Return every cell in the four normalized tables that violates its data contract."""

    def get_violations(resource: str, contract: Contract) -> DataFrame:
        df = failing_cells(
            normalize(elements_df, resource, contract),
            contract,
            [*RECORD_KEY, "snapshot_at"],
        )
        return df.select(
            *RECORD_KEY,
            "column_name",
            "snapshot_at",
            F.lit(resource).alias("resource"),
            "check_name",
        )

    return union_all(
        get_violations(resource, contract)
        for resource, contract in NORMALIZED_CONTRACTS.items()
    )


def summarize_snapshots(pages_df: DataFrame) -> DataFrame:
    """Summarize the landed snapshots in one row without reading any payloads."""
    page_counts_df = pages_df.groupBy("snapshot_at", "resource").count()
    return page_counts_df.agg(
        F.count_distinct("snapshot_at").alias("snapshot_count"),
        snapshot_id(F.max("snapshot_at")).alias("latest_snapshot_id"),
        F.array_join(F.sort_array(F.collect_set("resource")), ",").alias("resources"),
        F.zeroifnull(F.sum("count")).alias("page_count"),
    )


def get_latest_snapshot(pages_df: DataFrame, resource: str) -> DataFrame:
    """Return the normalized records from a resource's latest non-empty snapshot.

    This is almost always the most recent snapshot, in which case no older payloads are parsed.
    """
    resource_df = pages_df.filter(F.col("resource") == resource)

    def normalize_latest(df: DataFrame) -> DataFrame:
        latest_timestamp = df.agg(F.max("snapshot_at").cast("string")).first()[0]
        is_latest = F.col("snapshot_at") == F.lit(latest_timestamp).cast(
            "timestamp_ntz"
        )
        return normalize(parse_page_elements(resource_df.filter(is_latest)), resource)

    records_df = normalize_latest(resource_df)
    return (
        normalize_latest(parse_page_elements(resource_df).filter("is_record"))
        if records_df.isEmpty()
        else records_df
    )
