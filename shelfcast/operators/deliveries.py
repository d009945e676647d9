"""Validate delivered CSV files, stored as one record per row, against their table contracts.

Record validation is distributed. Only headers are aggregated, into one small row per file, so one large delivery
scales the same way as many small ones.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.numeric import first_matching_label
from shelfcast.functions.text import (
    parse_csv_fields,
    has_unclosed_quote,
    parse_cell,
    parse_value,
)
from shelfcast.operators.validation import failed_text_check
from shelfcast.schemas import INVENTORY_CONTRACTS, TABLES, Contract
from shelfcast.sources.folders import materialize
from shelfcast.sources.tables import repartition_small_scan

FILE_KEY = ["delivery_id", "file_name"]

_HEADER_ERRORS_SQL = """concat(
    transform(array_except(expected.column_name, header), name -> struct(name, 'missing_column' as check_name)),
    transform(array_except(header, expected.column_name), name -> struct(name, 'extra_column' as check_name)))"""


class Deliveries:
    """Validate and parse delivered records. A file NAME.csv is processed only if NAME has a contract.

    Columns are resolved by name from the header (record 0) and may appear in any order.
    """

    def __init__(
        self,
        records: DataFrame,
        contracts: Mapping[str, Contract] = INVENTORY_CONTRACTS,
    ) -> None:
        self._contracts = {
            f"{table}.csv": contract for table, contract in contracts.items()
        }
        self._rules = list(
            dict.fromkeys(
                rule for contract in contracts.values() for rule in contract.values()
            )
        )
        self._deliveries = records.select("delivery_id").distinct()
        self._records = records.filter(F.col("file_name").isin(*self._contracts))
        self.files = materialize(self._describe_files())

    def _describe_files(self) -> DataFrame:
        """Return per-file metadata: data record count, header errors and the position of each expected column."""

        def contract_to_sql(contract: Contract) -> str:
            return ", ".join(
                f"struct('{name}' as column_name, {self._rules.index(rule)} as rule_no)"
                for name, rule in contract.items()
            )

        when_clauses = [
            f"when '{file}' then array({contract_to_sql(contract)})"
            for file, contract in self._contracts.items()
        ]
        position_sql = "int(array_position(header, wanted.column_name)) - 1 as place"
        return (
            self._records.groupBy(*FILE_KEY)
            .agg(
                F.expr("count_if(record_no != 0) as row_count"),
                F.expr("max(record_text) filter (where record_no = 0) as header"),
            )
            .withColumns(
                {
                    "header": F.coalesce(parse_csv_fields(F.col("header")), F.array()),
                    "expected": F.expr(f"case file_name {' '.join(when_clauses)} end"),
                }
            )
            .selectExpr(
                *FILE_KEY,
                "row_count",
                "size(header) as field_count",
                f"{_HEADER_ERRORS_SQL} as header_faults",
                f"transform(expected, wanted -> struct(wanted.column_name, wanted.rule_no, {position_sql})) as expected",
            )
        )

    def _split_records(self) -> DataFrame:
        """Join data records to their file metadata and add the parsed ``fields`` and a ``malformed`` flag."""
        record_text = F.col("record_text")
        return (
            repartition_small_scan(self._records.filter("record_no != 0"))
            .join(self.files, FILE_KEY, "left")
            .withColumn("fields", parse_csv_fields(record_text))
            .withColumn(
                "malformed",
                has_unclosed_quote(record_text) | F.expr("size(fields) != field_count"),
            )
        )

    def failures(self) -> DataFrame:
        """Return all header errors, malformed records and invalid cells. Cells in malformed records are skipped."""
        header_failures = self.files.selectExpr(
            *FILE_KEY,
            "0L as record_no",
            "inline(header_faults) as (column_name, check_name)",
            "string(null) as cell_text",
        )
        placeholder_sql = "array(struct('' as column_name, -1 as rule_no, -1 as place))"
        cell = F.col("cell_text")
        rule_no = F.col("rule_no")
        failed_check = F.when(F.col("malformed"), "malformed")
        rule_ids_by_type = defaultdict(list)
        for rule_id, rule in enumerate(self._rules):
            failed_check = failed_check.when(
                rule_no == rule_id,
                failed_text_check(cell, F.col(f"as_{rule.type}"), rule),
            )
            rule_ids_by_type[rule.type].append(rule_id)
        parsed_cols = {
            f"as_{data_type}": F.when(
                rule_no.isin(rule_ids), parse_cell(cell, data_type)
            )
            for data_type, rule_ids in rule_ids_by_type.items()
        }
        cell_failures = (
            self._split_records()
            .selectExpr(
                "*", f"inline_outer(if(malformed, {placeholder_sql}, expected))"
            )
            .filter("malformed or place >= 0")
            .withColumn("cell_text", F.expr("nullif(get(fields, place), '')"))
            .withColumns(parsed_cols)
            # The explode blocks predicate pushdown, which would re-parse each cell for every check.
            .select(
                *FILE_KEY,
                "record_no",
                "column_name",
                F.explode(F.array(failed_check)).alias("check_name"),
                "cell_text",
            )
            .filter("check_name is not null")
        )
        return header_failures.unionByName(cell_failures)

    def verdicts(self, failures: DataFrame) -> DataFrame:
        """Return the status ('missing', 'invalid' or 'valid') and counts for each expected file in each delivery."""
        expected_files = self._deliveries.select(
            "*", F.explode(F.lit(list(self._contracts))).alias("file_name")
        )
        failure_counts = failures.groupBy(*FILE_KEY).agg(
            F.count("*").alias("failure_count"),
            F.expr("count(distinct nullif(record_no, 0)) as failed_rows"),
        )
        return (
            expected_files.join(self.files, FILE_KEY, "left")
            .join(failure_counts, FILE_KEY, "left")
            .selectExpr(
                *FILE_KEY,
                "if(row_count is null, 'missing', if(failure_count > 0, 'invalid', 'valid')) as status",
                *[
                    f"zeroifnull({name}) as {name}"
                    for name in ("row_count", "failure_count", "failed_rows")
                ],
            )
            .selectExpr(
                "*",
                "every(status = 'valid') over (partition by delivery_id) as delivery_valid",
            )
        )

    def typed_rows(self, table: str) -> DataFrame:
        """Parse one table's records into typed columns. ``reasons`` lists validation errors and is empty if none."""
        contract = self._contracts[f"{table}.csv"]
        raw_cols = {
            f"{name}_text": F.expr(f"get(fields, expected[{i}].place)")
            for i, name in enumerate(contract)
        }
        parsed_cols = {
            name: parse_cell(F.col(f"{name}_text"), rule.type)
            for name, rule in contract.items()
        }
        cell_reasons = [
            F.concat(
                F.lit(f"{name}: "),
                failed_text_check(F.col(f"{name}_text"), F.col(name), rule),
            )
            for name, rule in contract.items()
        ]
        header_reasons = "array_join(transform(header_faults, fault -> fault.name || ': ' || fault.check_name), '; ')"
        reasons = (
            F.when(F.size("header_faults") > 0, F.expr(header_reasons))
            .when(F.col("malformed"), "malformed")
            .otherwise(F.concat_ws("; ", *cell_reasons))
        )
        return (
            self._split_records()
            .filter(F.col("file_name") == f"{table}.csv")
            .withColumns(raw_cols)
            .withColumns(parsed_cols)
            .select(
                *contract,
                "delivery_id",
                "record_no",
                "record_text",
                reasons.alias("reasons"),
            )
        )


def parse_ledger_records(records: DataFrame) -> DataFrame:
    """Parse stored ledger records into typed movements, keeping ``record_text`` and adding a ``status``.

    The status is 'malformed' for an unclosed quote or a field count that differs from the header, 'unreadable' for an
    unparseable timestamp or quantity, 'incomplete' for a missing ID, part, timestamp or quantity, and 'ok' otherwise.
    """
    schema = TABLES["stock_movements"]
    fields = parse_csv_fields(F.col("record_text"))
    headers = materialize(
        records.filter("record_no = 0").select(*FILE_KEY, fields.alias("header"))
    )
    cells = {
        name: F.get("fields", F.array_position("header", name).cast("int") - 1)
        for name in schema
    }
    raw_cols = {
        f"{name}_text": F.when(~F.col("malformed") & (cell != ""), cell)
        for name, cell in cells.items()
    }
    error_conditions = {
        "malformed": F.col("malformed"),
        "unreadable": F.expr(
            " or ".join(
                f"{name} is null and {name}_text is not null" for name in schema
            )
        ),
        "incomplete": F.expr(
            "movement_id is null or part_id is null or moved_at is null or quantity is null"
        ),
    }
    return (
        records.filter("record_no > 0")
        .join(headers, FILE_KEY)
        .withColumn("fields", fields)
        .withColumn("malformed", F.expr("unclosed or size(fields) != size(header)"))
        .withColumns(raw_cols)
        .withColumns(
            {
                name: parse_value(F.col(f"{name}_text"), data_type)
                for name, data_type in schema.items()
            }
        )
        .select(
            "delivery_id",
            "record_no",
            *schema,
            first_matching_label(error_conditions, "ok").alias("status"),
            "record_text",
        )
    )
