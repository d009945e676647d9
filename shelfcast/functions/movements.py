"""Row-level checks and encodings for stock movements. These expressions never return null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.functions.numeric import first_matching_label
from shelfcast.schemas import MOVEMENT_TYPES

_WHITESPACE_PATTERN = r"\p{IsWhite_Space}*+"

# Recognized ledger reference formats: cycle counts, initial receipts, purchase orders and sales orders.
_KNOWN_REFERENCE_PATTERN = r"CYCLE-COUNT|INIT-RECEIPT|PO-[0-9]{4,}|SO-[0-9]{4,}"

RISKY_LEVELS = ("HIGH", "CRITICAL")


def _is_true(condition: Column) -> Column:
    return condition.eqNullSafe(True)


def is_known_reference(reference: Column) -> Column:
    """Check whether the reference matches a known format (case-sensitive), ignoring surrounding whitespace."""
    return _is_true(
        reference.rlike(
            rf"\A{_WHITESPACE_PATTERN}(?:{_KNOWN_REFERENCE_PATTERN}){_WHITESPACE_PATTERN}\z"
        )
    )


def is_known_type(movement_type: Column) -> Column:
    """Check whether the type exactly matches one of ``MOVEMENT_TYPES``."""
    return _is_true(movement_type.isin(*MOVEMENT_TYPES))


def is_extreme_negative(
    movement_type: Column, quantity: Column, threshold: float
) -> Column:
    """Check whether the movement is an adjustment with a quantity below ``threshold``."""
    return _is_true((movement_type == "adjustment") & (quantity < threshold))


def is_after_hours(moved_at: Column, opening_hour: int, closing_hour: int) -> Column:
    """Check whether the timestamp is before ``opening_hour``, or at or after ``closing_hour``."""
    return _is_true(~F.hour(moved_at).between(opening_hour, closing_hour - 1))


def encode_movement_type(movement_type: Column) -> Column:
    """Return the type's index in ``MOVEMENT_TYPES``, ignoring case and padding. Unknown types get the next index."""
    normalized = F.regexp_extract(
        F.lower(movement_type),
        rf"\A{_WHITESPACE_PATTERN}([a-z]++){_WHITESPACE_PATTERN}\z",
        1,
    )
    codes = [
        F.when(normalized == name, code) for code, name in enumerate(MOVEMENT_TYPES)
    ]
    return F.coalesce(*codes, F.lit(len(MOVEMENT_TYPES)))


def movement_risk_level(score: Column) -> Column:
    """Classify a risk score as 'LOW' (< 0.3), 'MEDIUM' (<= 0.6), 'HIGH' (<= 0.85) or otherwise 'CRITICAL'."""
    return first_matching_label(
        {"LOW": score < 0.3, "MEDIUM": score <= 0.6, "HIGH": score <= 0.85}, "CRITICAL"
    )
