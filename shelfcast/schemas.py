"""Input table schemas and column validation rules. Types and constraints are declared together in one place."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from shelfcast.errors import InputError

DEMAND_PATTERNS = ("regular", "intermittent")
MOVEMENT_TYPES = ("in", "out", "adjustment")

# Row position in the source export. Used as the tiebreaker for duplicate keys; not part of a table's contract.
LINE_NO = "line_no"


@dataclass(frozen=True)
class Rule:
    """Type and constraints for one column. ``accepts`` is an optional extra predicate on the typed value."""

    type: str = "string"
    required: bool = True
    allowed: tuple[str | int, ...] = ()
    minimum: float | None = None
    maximum: float | None = None
    min_length: int = 0
    accepts: Callable[[Column], Column] | None = None


Contract = dict[str, Rule]

TEXT = Rule()
OPTIONAL_TEXT = Rule(required=False)
AMOUNT = Rule("double", minimum=0)
DAYS = Rule("bigint", minimum=0)
FLAG = Rule("bigint", allowed=(0, 1))
PATTERN = Rule(allowed=DEMAND_PATTERNS)

INVENTORY_CONTRACTS: dict[str, Contract] = {
    "part_categories": {
        "category_id": TEXT,
        "name": TEXT,
        "parent_id": OPTIONAL_TEXT,
        "description": OPTIONAL_TEXT,
    },
    "supplier_master": {
        "supplier_id": TEXT,
        "name": TEXT,
        "country": Rule(min_length=2),
        "lead_time_days": DAYS,
        "reliability_score": Rule("double", minimum=0, maximum=1),
    },
    "part_master": {
        "part_id": TEXT,
        "sku": TEXT,
        "name": TEXT,
        "category_id": TEXT,
        "supplier_id": TEXT,
        "unit_cost": AMOUNT,
        "reorder_point": AMOUNT,
        "safety_stock": AMOUNT,
        "lead_time_days": DAYS,
        "current_stock": AMOUNT,
        "stockout_flag": FLAG,
        "demand_pattern": PATTERN,
    },
    "stock_movements": {
        "movement_id": TEXT,
        "part_id": TEXT,
        "moved_at": Rule("timestamp_ntz"),
        "movement_type": Rule(allowed=MOVEMENT_TYPES),
        "quantity": Rule("double"),
        "reference": OPTIONAL_TEXT,
    },
    "demand_history": {
        "part_id": TEXT,
        "demand_date": Rule("date"),
        "quantity_demand": AMOUNT,
        "stockout_flag": FLAG,
        "demand_pattern": PATTERN,
    },
}

# Contracts for the tables normalized from API records, keyed by resource. Unlisted columns are not validated.
NORMALIZED_CONTRACTS: dict[str, Contract] = {
    "parts": {"id": TEXT, "name": TEXT},
    "stock_records": {"id": TEXT, "quantity": AMOUNT},
    "categories": {"id": TEXT, "name": TEXT},
    "companies": {"id": TEXT, "name": TEXT},
}


def _column_types(table: str) -> dict[str, str]:
    return {name: rule.type for name, rule in INVENTORY_CONTRACTS[table].items()}


TABLES: dict[str, dict[str, str]] = {
    "part_categories": _column_types("part_categories"),
    "supplier_master": _column_types("supplier_master"),
    "part_master": {**_column_types("part_master"), LINE_NO: "bigint"},
    "stock_movements": _column_types("stock_movements"),
    "demand_history": {**_column_types("demand_history"), LINE_NO: "bigint"},
    "api_pages": {
        "page_id": "bigint",
        "snapshot_at": "timestamp_ntz",
        "resource": "string",
        "payload": "string",
    },
    "csv_records": {
        "delivery_id": "bigint",
        "file_name": "string",
        "record_no": "bigint",
        "record_text": "string",
    },
    "delivery_blocks": {
        "delivery_id": "bigint",
        "file_name": "string",
        "block_no": "bigint",
        "block_text": "string",
    },
    "model_runs": {
        "run_id": "string",
        "site_id": "bigint",
        "experiment": "string",
        "start_time": "timestamp_ntz",
        "run_status": "string",
        "validation_passed": "boolean",
        "metrics": "array<struct<key:string,value:double>>",
        "params": "array<struct<key:string,value:string>>",
    },
    "registry_events": {
        "event_id": "bigint",
        "site_id": "bigint",
        "model_name": "string",
        "event_at": "timestamp_ntz",
        "event_type": "string",
        "run_id": "string",
        "confirmed": "boolean",
    },
    "job_artifacts": {
        "artifact_id": "bigint",
        "site_id": "bigint",
        "artifact": "string",
        "written_at": "timestamp_ntz",
        "body": "string",
    },
    "api_requests": {
        "request_id": "bigint",
        "site_id": "bigint",
        "requested_at": "timestamp_ntz",
        "http_method": "string",
        "url_path": "string",
        "status_code": "int",
        "duration_seconds": "double",
    },
    "metric_samples": {
        "site_id": "bigint",
        "metric": "string",
        "sampled_at": "timestamp_ntz",
        "sample_value": "double",
    },
}


def table_schema(table: str) -> str:
    """Return the declared schema of an input table as a DDL string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in TABLES[table].items())


def require_columns(
    df: DataFrame, required_columns: Iterable[str], dataset_name: str
) -> None:
    """Raise ``InputError`` listing any required columns missing from ``df``."""
    existing_columns = set(df.columns)
    missing_columns = [
        name for name in required_columns if name not in existing_columns
    ]
    if missing_columns:
        raise InputError(f"{dataset_name} lacks the columns {missing_columns}")
