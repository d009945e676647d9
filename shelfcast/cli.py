"""Command-line interface: ``python -m shelfcast COMMAND INPUT OUTPUT``.

The exit code is 0 on success, 1 if validation or retraining failed, and 2 if the job could not run.
"""

from __future__ import annotations

import inspect
import sys
from argparse import ArgumentParser
from collections.abc import Callable, Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from shelfcast.errors import ShelfcastError
from shelfcast.jobs.audit import audit_delivered_ledger, audit_movements
from shelfcast.jobs.champions import score_champion
from shelfcast.jobs.deliveries import (
    land_deliveries,
    load_demand_deliveries,
    load_ledger_files,
    validate_deliveries,
)
from shelfcast.jobs.ingest import check_tables, ingest_snapshots, land_pages
from shelfcast.jobs.monitoring import monitor_models
from shelfcast.jobs.outputs import check_outputs, collect_outputs
from shelfcast.jobs.refresh import STAGES, refresh
from shelfcast.jobs.registry import register_champions
from shelfcast.jobs.replenishment import plan_replenishment
from shelfcast.jobs.retraining import retrain
from shelfcast.jobs.rollback import roll_back
from shelfcast.jobs.training import score_demand, train_forecasters
from shelfcast.plans import (
    audit,
    decisions,
    features,
    forecasts,
    governance,
    ingest,
    models,
    monitoring,
)
from shelfcast.session import build_session
from shelfcast.settings import ERROR_METRICS, load_settings
from shelfcast.sources.files import write_csv, write_json_lines, write_table
from shelfcast.sources.folders import materialize
from shelfcast.streaming import inventory, service
from shelfcast.streaming.runner import Pace
from shelfcast.streaming.scoring import score_stream

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        ingest,
        features,
        forecasts,
        models,
        decisions,
        audit,
        monitoring,
        governance,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

_OUTPUT_WRITERS = {"csv": write_csv, "jsonl": write_json_lines}


def run_query(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    name: str,
    file_format: str = "parquet",
) -> DataFrame:
    """Run a built-in query and write the result to a path named after the query."""
    query = QUERIES[name]
    path = f"{output_dir}/{name}.{file_format}"
    dirs = (
        (data_dir, output_dir)
        if "output_dir" in inspect.signature(query).parameters
        else (data_dir,)
    )
    if file_format not in _OUTPUT_WRITERS:
        return write_table(query(spark, *dirs), path)
    result = materialize(query(spark, *dirs))
    _OUTPUT_WRITERS[file_format](result, path)
    return result


class Command(NamedTuple):
    """A job and the SQL predicate that identifies failure rows in its result."""

    job: Callable[..., DataFrame]
    fault: str = "false"


COMMANDS = {
    "land-pages": Command(land_pages),
    "ingest": Command(ingest_snapshots),
    "validate-tables": Command(check_tables, fault="true"),
    "land-deliveries": Command(land_deliveries),
    "validate-deliveries": Command(validate_deliveries, fault="status != 'valid'"),
    "load-demand": Command(load_demand_deliveries),
    "load-ledger": Command(load_ledger_files),
    "forecast": Command(forecasts.forecast_ahead),
    "train": Command(train_forecasters),
    "score": Command(score_demand),
    "score-champion": Command(score_champion),
    "plan": Command(plan_replenishment),
    "audit": Command(audit_movements),
    "audit-deliveries": Command(audit_delivered_ledger),
    "monitor": Command(monitor_models),
    "register": Command(register_champions),
    "retrain": Command(retrain, fault="status = 'failed'"),
    "rollback": Command(roll_back),
    "refresh": Command(refresh),
    "collect-outputs": Command(collect_outputs),
    "check-outputs": Command(check_outputs, fault="is_latest"),
    "stream-rates": Command(service.request_rates),
    "stream-latency": Command(service.latency_quantile),
    "stream-alerts": Command(service.sustained_alerts),
    "stream-stock": Command(inventory.stream_stock_upsert),
    "stream-features": Command(inventory.stream_demand_features),
    "stream-review": Command(inventory.stream_movement_review),
    "stream-scores": Command(score_stream),
    "query": Command(run_query),
}

# CLI options by job parameter name. A command exposes only those its job accepts; omitted ones use the job's default.
_OPTIONS: dict[str, tuple[str, dict[str, Any]]] = {
    "settings": (
        "--settings",
        {"metavar": "FILE", "help": "TOML file that overrides the default settings"},
    ),
    "model_dir": (
        "--model",
        {"required": True, "metavar": "FOLDER", "help": "a saved tree model"},
    ),
    "tune": (
        "--tune",
        {"action": "store_true", "help": "search the tree settings first"},
    ),
    "metric": (
        "--metric",
        {"choices": ERROR_METRICS, "help": "the error by which to tune and to promote"},
    ),
    "horizon": (
        "--horizon",
        {
            "type": int,
            "metavar": "DAYS",
            "help": "how far to forecast; 14 unless given",
        },
    ),
    "confirm": (
        "--confirm",
        {
            "action": "store_true",
            "help": "carry the rollback out; without it, a dry run",
        },
    ),
    "reason": ("--reason", {"help": "why, for the history of the manifest"}),
    "stop_after": (
        "--stop-after",
        {"choices": list(STAGES), "help": "the last stage to run"},
    ),
    "own_runs": (
        "--own-runs",
        {"action": "store_true", "help": "monitor the run that this chain has trained"},
    ),
    "logs_dir": (
        "--logs",
        {
            "metavar": "FOLDER",
            "help": "where the runs are logged, if not in the input folder",
        },
    ),
    "pace": (
        "--every",
        {
            "metavar": "INTERVAL",
            "help": "keep running, with a batch every '30 seconds' or the like",
        },
    ),
    "name": (
        "--name",
        {
            "required": True,
            "choices": sorted(QUERIES),
            "metavar": "NAME",
            "help": "%(choices)s",
        },
    ),
    "file_format": (
        "--format",
        {"choices": ["parquet", *_OUTPUT_WRITERS], "help": "parquet unless given"},
    ),
}


def _parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="shelfcast", description="Inventory analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, command in COMMANDS.items():
        description = inspect.getdoc(command.job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument("input", help="the folder to read")
        subparser.add_argument("output", help="the folder to write to")
        for parameter in inspect.signature(command.job).parameters:
            if parameter in _OPTIONS:
                flag, kwargs = _OPTIONS[parameter]
                subparser.add_argument(flag, dest=parameter, **kwargs)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, show the first rows of its result and return the exit code."""
    options = {
        name: value
        for name, value in vars(_parser().parse_args(argv)).items()
        if value is not None
    }
    command = COMMANDS[options.pop("command")]
    dirs = (options.pop("input"), options.pop("output"))
    try:
        if "settings" in options:
            options["settings"] = load_settings(options["settings"])
        if "pace" in options:
            options["pace"] = Pace(interval=options["pace"])
        result = command.job(
            SparkSession.getActiveSession() or build_session(), *dirs, **options
        )
    except ShelfcastError as error:
        print(f"error: {error}", file=sys.stderr)
        return 2
    failures = result.filter(command.fault)
    has_failures = not failures.isEmpty()
    (failures if has_failures else result).show(truncate=40)
    return int(has_failures)
