"""Run a batch job, a streaming service or a predefined query.

Each command's options are derived from the signature of the function that implements it.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from siloscope.jobs import (
    exports,
    history,
    intake,
    messaging,
    records,
    reports,
    requests,
    scoring,
)
from siloscope.operators.windows import ReportSettings
from siloscope.plans.catalog import discover_queries
from siloscope.registry.entities import ENTITIES, Entity
from siloscope.session import build_session
from siloscope.sources.connectors import stream_kafka_log
from siloscope.sources.schemas import SCHEMAS
from siloscope.sources.store import TableStore, replace
from siloscope.sources.tables import InputTables, stream_table
from siloscope.streaming import bridge, ingest, presence
from siloscope.streaming import reports as live_reports
from siloscope.streaming import requests as live_requests
from siloscope.streaming.service import Schedule
from siloscope.streaming.watermarks import holding_clock


def run_query(tables: InputTables, store: TableStore, name: str) -> None:
    """Write the result of a predefined query to the store, as a table of the same name."""
    if tables.stores:
        raise ValueError("a ready-made query reads all its tables from --input")
    store.commit(replace(name, discover_queries()[name](tables.spark, tables.folder)))


def show(store: TableStore, table: str | None = None, rows: int = 20) -> None:
    """Print the first rows of a table, or the store's version, tables and progress if no table is given."""
    if table:
        store.read(table).show(rows, truncate=False)
    else:
        print(
            f"version: {store.version}\ntables: {', '.join(store.tables)}\nprogress: {store.progress}"
        )


def compact(store: TableStore) -> None:
    """Compact a store's small files and print its unused folders. The store's job must not be running."""
    store.compact()
    print("\n".join(store.unused_folders()))


JOBS = {
    "report": reports.report_windows,
    "report-cycle": reports.report_cycle,
    "record-cycle": records.record_cycle,
    "backfill": reports.backfill_late_windows,
    "daily-rollup": reports.roll_up_days,
    "sketch-devices": reports.sketch_active_devices,
    "store-history": history.store_history,
    "trim-history": history.trim_history,
    "legacy-bridge": messaging.bridge_legacy_messages,
    "decode-log": messaging.decode_log,
    "dispatch-commands": messaging.dispatch_commands,
    "messages-to-alerts": messaging.messages_to_alerts,
    "take-in-records": intake.take_in_records,
    "take-in-alerts": intake.take_in_alerts,
    "validate-requests": requests.validate_requests,
    "apply-requests": requests.apply_requests,
    "replay-requests": requests.replay_requests,
    "cascade-delete": requests.delete_with_cascades,
    "export-registry": exports.export_registry,
    "export-rosters": exports.export_rosters,
    "export-pages": exports.export_pages,
    "rebuild-feed": exports.rebuild_company_feed,
    "train": scoring.train_model,
    "score": scoring.score_records,
    "query": run_query,
    "show": show,
    "compact": compact,
}

SERVICES = {
    "stream-bridge": bridge.start_bridge,
    "stream-ingest": ingest.start_ingest,
    "stream-last-state": ingest.start_last_state,
    "stream-device-feed": ingest.start_device_feed,
    "stream-chart-tail": ingest.start_chart_tail,
    "stream-dedupe": ingest.start_dedupe,
    "stream-report": live_reports.start_window_report,
    "stream-alerts": live_reports.start_threshold_alerts,
    "stream-live-report": live_reports.start_live_report,
    "stream-registry-sync": presence.start_registry_sync,
    "stream-watchdog": presence.start_watchdog,
    "stream-transitions": presence.start_transitions,
    "stream-requests": live_requests.start_request_merge,
    "stream-live-limits": live_requests.start_live_limit_alerts,
}

# Maps a service's input stream parameter to the table that defines the stream's schema.
_STREAM_TABLES = {
    "messages": "raw_messages",
    "log": "envelope_log",
    "history": "sensor_history",
    "requests": "api_requests",
}


def _parse_entity(name: str) -> Entity:
    for entity in ENTITIES:
        if entity.name == name:
            return entity
    raise argparse.ArgumentTypeError(
        f"choose from {', '.join(entity.name for entity in ENTITIES)}"
    )


def _parse_table_location(text: str) -> tuple[str, str]:
    table, _, location = text.partition("=")
    if table not in SCHEMAS or not location:
        raise argparse.ArgumentTypeError(
            f"expected TABLE=STORE, with a table among {', '.join(SCHEMAS)}"
        )
    return table, location


_OPTIONS = {
    "window_seconds": {"type": int, "help": "length of a window"},
    "baseline_ohms": {"type": float, "help": "clean-air resistance of the gas sensors"},
    "cutoff_s": {
        "type": int,
        "help": "handle the readings stored up to this epoch second",
    },
    "now_s": {"type": int, "help": "the present, in epoch seconds"},
    "max_delay_seconds": {
        "type": int,
        "help": "leave out readings stored later than this",
    },
    "allowed_delay_seconds": {
        "type": int,
        "help": "how late a reading may be and still count as on time",
    },
    "retention_seconds": {"type": int, "help": "how long history is kept"},
    "timeout_seconds": {
        "type": int,
        "help": "how long a heartbeat keeps a device online",
    },
    "day": {
        "type": date.fromisoformat,
        "help": "redo only this UTC day, as YYYY-MM-DD",
    },
    "require_online": {
        "action": argparse.BooleanOptionalAction,
        "help": "refuse commands for offline devices",
    },
    "entity": {
        "type": _parse_entity,
        "help": "the table to change, as requests name it",
    },
    "verbs": {
        "nargs": "+",
        "choices": ["POST", "PATCH", "DELETE"],
        "help": "the requests to apply",
    },
    "model_folder": {"help": "where the spoilage model is saved"},
    "log_partitions": {"type": int, "help": "number of partitions of the log"},
    "points": {"type": int, "help": "chart points to keep per device"},
    "page_size": {"type": int, "help": "items per page of a list"},
    "partitions": {
        "type": int,
        "help": "partitions of the training rows, if not by their number",
    },
    "files_per_batch": {
        "type": int,
        "help": "work off the backlog at the start in batches of this many files",
    },
    "every_seconds": {
        "type": int,
        "help": "keep running, with a batch this often; 0 stops when caught up",
    },
    "checkpoint": {"help": "folder for offsets, if not inside the store"},
    "name": {
        "choices": sorted(discover_queries()),
        "metavar": "QUERY",
        "help": "one of: %(choices)s",
    },
    "table": {"help": "the table to print"},
    "rows": {"type": int, "help": "how many rows to print"},
}


def _add_option(parser: argparse.ArgumentParser, name: str, default: object) -> None:
    option = dict(_OPTIONS[name])
    if default is inspect.Parameter.empty:
        option["required"] = True
    elif default is not None:
        option.update(default=default, help=f"{option['help']} (default: {default})")
    parser.add_argument(f"--{name.replace('_', '-')}", **option)


def _add_parameter(
    parser: argparse.ArgumentParser, name: str, default: object, is_first: bool
) -> None:
    if name == "tables":
        parser.add_argument(
            "--input",
            required=True,
            help="folder that holds the tables as <name>.parquet",
        )
        parser.add_argument(
            "--table-from",
            type=_parse_table_location,
            action="append",
            metavar="TABLE=STORE",
            help="read this table from another job's store instead",
        )
    elif name == "store":
        parser.add_argument(
            "--store", required=True, help="folder of the output tables"
        )
    elif name in _STREAM_TABLES:
        formats = ["parquet", "json"]
        source_help = f"folder in which {_STREAM_TABLES[name]} rows land"
        if name == "log":
            formats = [*formats, "kafka"]
            source_help = f"{source_help}, or SERVERS/TOPIC for Kafka"
        prefix = "--" if is_first else f"--{name}-"
        parser.add_argument(
            f"{prefix}source", dest=f"{name}_source", required=True, help=source_help
        )
        parser.add_argument(
            f"{prefix}format", dest=f"{name}_format", default="parquet", choices=formats
        )
        if is_first:
            _add_option(parser, "files_per_batch", None)
    elif isinstance(default, (ReportSettings, Schedule)):
        for field, value in vars(default).items():
            _add_option(parser, field, value)
    else:
        _add_option(parser, name, default)


def _resolve_argument(
    spark: SparkSession, name: str, args: argparse.Namespace
) -> object:
    if name == "tables":
        return InputTables(spark, args.input, dict(args.table_from or ()))
    if name == "store":
        return TableStore(spark, args.store)
    if name == "settings":
        return ReportSettings(args.window_seconds, args.baseline_ohms)
    if name == "schedule":
        return Schedule(args.every_seconds or None, args.checkpoint)
    if name in _STREAM_TABLES:
        return _read_input_stream(spark, name, args)
    return getattr(args, name)


def _read_input_stream(
    spark: SparkSession,
    name: str,
    args: argparse.Namespace,
    files_per_batch: int | None = None,
) -> DataFrame:
    source = getattr(args, f"{name}_source")
    file_format = getattr(args, f"{name}_format")
    if file_format == "kafka":
        return stream_kafka_log(spark, *source.rsplit("/", 1))
    return stream_table(
        spark,
        _STREAM_TABLES[name],
        source,
        file_format=file_format,
        files_per_batch=files_per_batch,
    )


def _get_cli_parameters(function: Callable) -> list[inspect.Parameter]:
    """Return the parameters exposed on the CLI. Keyword-only parameters are reserved for Python callers."""
    return [
        param
        for param in inspect.signature(function).parameters.values()
        if param.kind != param.KEYWORD_ONLY
    ]


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per job and service."""
    parser = argparse.ArgumentParser(
        prog="siloscope", description=__doc__.splitlines()[0]
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, function in {**JOBS, **SERVICES}.items():
        description = inspect.getdoc(function).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(function=function)
        for index, param in enumerate(_get_cli_parameters(function)):
            _add_parameter(subparser, param.name, param.default, is_first=index == 0)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, reusing the active Spark session if there is one."""
    args = build_parser().parse_args(argv)
    function: Callable = args.function
    spark = SparkSession.getActiveSession() or build_session(
        f"siloscope {args.command}"
    )
    kwargs = {
        param.name: _resolve_argument(spark, param.name, args)
        for param in _get_cli_parameters(function)
    }
    if args.command not in SERVICES:
        function(**kwargs)
        return
    if args.files_per_batch:
        backlog_streams = {
            name: _read_input_stream(spark, name, args, args.files_per_batch)
            for name in kwargs
            if name in _STREAM_TABLES
        }
        with holding_clock(kwargs["store"]):
            function(
                **{
                    **kwargs,
                    **backlog_streams,
                    "schedule": Schedule(checkpoint=args.checkpoint),
                }
            ).awaitTermination()
    function(**kwargs).awaitTermination()
