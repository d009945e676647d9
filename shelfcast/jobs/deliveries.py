"""Jobs that land and validate CSV deliveries and load their demand and stock movement records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators.deliveries import FILE_KEY, Deliveries, parse_ledger_records
from shelfcast.operators.keyed import keep_latest, get_latest_rows
from shelfcast.operators.panel import PANEL_KEY
from shelfcast.schemas import INVENTORY_CONTRACTS, TABLES
from shelfcast.sources.files import write_table
from shelfcast.sources.folders import materialize, make_scratch_folder
from shelfcast.sources.landing import read_deliveries
from shelfcast.sources.tables import append_new, read_table
from shelfcast.sources.upserts import BATCH, UpsertTable
from shelfcast.threads import run_concurrently

_DEMAND_TABLE = "demand_history"
_LEDGER_TABLE = "stock_movements"
_RECORD_ORDER = ["delivery_id", "record_no"]


def land_deliveries(
    spark: SparkSession, deliveries_dir: str, data_dir: str | None = None
) -> DataFrame:
    """Split delivered CSV files into records and append them to the ``csv_records`` table.

    The input directory contains either a ``delivery_blocks`` table or numbered subdirectories of raw files. Landing
    a delivery is idempotent. Returns the input records with an ``unclosed`` flag for unterminated quotes.
    """
    records = materialize(read_deliveries(spark, deliveries_dir))
    append_new(
        records,
        data_dir or make_scratch_folder(spark),
        "csv_records",
        [*FILE_KEY, "record_no"],
    )
    return records


def load_ledger_files(
    spark: SparkSession, deliveries_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load delivered stock movement files into a ledger for auditing and return every record with its status.

    Accepts the same input as ``land_deliveries``. Overwrites ``stock_movements`` in the output directory with the
    valid records, and ``ledger_quarantine`` with the raw text and status of the rejected ones.
    """
    output_dir = output_dir or make_scratch_folder(spark)
    parsed = parse_ledger_records(
        materialize(read_deliveries(spark, deliveries_dir, f"{_LEDGER_TABLE}.csv"))
    )
    records = materialize(
        parsed.withColumn("record_text", F.expr("if(status = 'ok', null, record_text)"))
    )
    rejected = records.filter("status != 'ok'").select(
        *_RECORD_ORDER, "record_text", "status"
    )
    run_concurrently(
        spark,
        lambda: write_table(
            records.filter("status = 'ok'").select(*TABLES[_LEDGER_TABLE]),
            f"{output_dir}/{_LEDGER_TABLE}.parquet",
        ),
        lambda: write_table(rejected, f"{output_dir}/ledger_quarantine"),
    )
    return records.drop("record_text")


def validate_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate each delivery's five expected files, write all ``failures`` and return each file's status."""
    output_dir = output_dir or make_scratch_folder(spark)
    deliveries = Deliveries(read_table(spark, data_dir, "csv_records"))
    failures = write_table(deliveries.failures(), f"{output_dir}/failures")
    return write_table(deliveries.verdicts(failures), f"{output_dir}/verdicts")


def _deduplicate_demand(demand: DataFrame) -> DataFrame:
    return get_latest_rows(demand, PANEL_KEY, _RECORD_ORDER)


def load_demand_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert valid records from delivered demand files into the ``demand`` table and return the table.

    Keeps the latest record per key by delivery id and record number, so loads are idempotent and order-independent.
    Rejected records are written to ``quarantine`` with their reasons and never overwrite an accepted record.
    """
    output_dir = output_dir or make_scratch_folder(spark)
    deliveries = Deliveries(
        read_table(spark, data_dir, "csv_records"),
        {_DEMAND_TABLE: INVENTORY_CONTRACTS[_DEMAND_TABLE]},
    )
    records = materialize(deliveries.typed_rows(_DEMAND_TABLE))
    rejected = records.filter("reasons != ''").select(
        *_RECORD_ORDER, "record_text", "reasons"
    )
    accepted = _deduplicate_demand(
        records.filter("reasons = ''").drop("record_text", "reasons")
    )

    quarantine_table = UpsertTable(
        spark,
        f"{output_dir}/quarantine",
        rejected.schema,
        keep_latest(_RECORD_ORDER, BATCH),
    )
    demand_table = UpsertTable(
        spark, f"{output_dir}/demand", accepted.schema, _deduplicate_demand
    )
    run_concurrently(
        spark,
        lambda: quarantine_table.upsert(rejected),
        lambda: demand_table.upsert(accepted),
    )
    return demand_table.read()
