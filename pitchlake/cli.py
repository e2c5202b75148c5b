"""Load, clean and analyse football event and tracking feeds.

A job prints its report as one line of JSON. A command that returns a table prints the first rows, or writes
all of them to a new Parquet folder with --output.
"""

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict, is_dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from pitchlake.analytics import queries as analytics
from pitchlake.analytics.facts import FieldNames, read_facts
from pitchlake.models import queries as models
from pitchlake.plans import fetch, inventory
from pitchlake.plans import queries as plans
from pitchlake.plans.bronze import LoadReport, load_bronze
from pitchlake.plans.bronze_import import import_feed_tables
from pitchlake.plans.bronze_tables import (
    BRONZE_TABLES,
    read_bronze_feeds,
    read_bronze_matches,
)
from pitchlake.plans.end_to_end import RunReport, run_pipeline
from pitchlake.plans.gold import (
    FEATURES_TABLE,
    GOLD_TABLES,
    TEAM_METRICS,
    GoldReport,
    build_match_overview,
    refresh_gold,
    write_action_features,
)
from pitchlake.plans.quarantine import QUARANTINE_TABLE
from pitchlake.plans.silver import RefreshReport, refresh_silver
from pitchlake.plans.silver_tables import SILVER_TABLES, TEAM_SHEETS_TABLE
from pitchlake.plans.silver_views import read_as_feed_tables
from pitchlake.quality import queries as quality
from pitchlake.runtime import get_session
from pitchlake.sources.schemas import FEED_TABLE_SCHEMAS, FEEDS
from pitchlake.sources.warehouse import Warehouse
from pitchlake.streaming import ingest
from pitchlake.streaming.runner import await_streams

REPORTS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (analytics, models, quality, plans)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def _create_warehouse(options: Namespace) -> Warehouse:
    return Warehouse(
        get_session(options.master),
        options.warehouse,
        options.namespace,
        options.matches_per_block,
    )


def _get_field_names(options: Namespace) -> FieldNames:
    return FieldNames(options.xg_field, options.recipient_field)


def _plan_fetch(options: Namespace) -> DataFrame:
    """List the feed files that need downloading for the seasons in the catalog."""
    catalog = fetch.read_catalog(get_session(options.master), options.catalog)
    return fetch.plan_fetch(catalog, options.raw, options.competition, options.force)


def _load(options: Namespace) -> RunReport:
    """Load a raw folder into bronze and refresh silver; with --gold, also refresh gold."""
    settings = {
        "force": options.force,
        "gold": options.gold,
        "fields": _get_field_names(options),
    }
    return run_pipeline(
        _create_warehouse(options), options.raw, options.competition, **settings
    )


def _bronze(options: Namespace) -> LoadReport:
    """Load a raw folder into the bronze tables."""
    return load_bronze(
        _create_warehouse(options),
        options.raw,
        options.competition,
        force=options.force,
        feeds=options.feeds,
        discover_fields=not options.declared_fields_only,
    )


def _import_tables(options: Namespace) -> list[str]:
    """Load a folder of Parquet feed tables into the bronze tables."""
    return import_feed_tables(_create_warehouse(options), options.data)


def _silver(options: Namespace) -> RefreshReport:
    """Refresh the silver tables from bronze."""
    warehouse = _create_warehouse(options)
    feeds = read_bronze_feeds(warehouse, options.competition, options.since)
    return refresh_silver(warehouse, feeds, check_keys=options.check_keys)


def _gold(options: Namespace) -> GoldReport:
    """Refresh the gold tables from silver."""
    return refresh_gold(
        _create_warehouse(options),
        changed_since=options.since,
        fields=_get_field_names(options),
    )


def _features(options: Namespace) -> list[str]:
    """Rebuild the feature table for passes, carries and shots from silver."""
    warehouse = _create_warehouse(options)
    spark = warehouse.spark
    tables = read_as_feed_tables(warehouse)
    frames = tables.get(
        "raw_frames", spark.createDataFrame([], FEED_TABLE_SCHEMAS["raw_frames"])
    )
    write_action_features(
        warehouse, read_facts(spark, tables), frames, read_bronze_matches(warehouse)
    )
    return [FEATURES_TABLE]


def _stream(options: Namespace) -> DataFrame:
    """Append feed files to bronze as they land, for the matches listed at startup."""
    warehouse = _create_warehouse(options)
    load_bronze(warehouse, options.raw, force=True, feeds=())
    await_streams(
        *ingest.start_bronze_streams(
            warehouse,
            options.raw,
            options.feeds,
            options.files_per_batch,
            options.every,
        )
    )
    ingest.quarantine_empty_files(warehouse, options.raw, options.feeds)
    return inventory.bronze_by_competition(warehouse)


def _inventory(options: Namespace) -> DataFrame:
    """Count the rows of every table in a warehouse."""
    tables = (
        *BRONZE_TABLES,
        QUARANTINE_TABLE,
        *SILVER_TABLES,
        TEAM_SHEETS_TABLE,
        *GOLD_TABLES,
        FEATURES_TABLE,
    )
    return inventory.rows_by_table(
        Warehouse(get_session(options.master), options.warehouse), tables
    ).sort("table_name")


def _report(options: Namespace) -> DataFrame:
    """Run a report over a folder of feed tables, or an analysis or model over a warehouse's silver tables."""
    spark = get_session(options.master)
    report = REPORTS[options.name]
    if options.data:
        return report(spark, options.data)
    if report.__module__ not in (analytics.__name__, models.__name__):
        raise SystemExit(
            f"{options.name} looks at feeds as they were delivered, so it needs --data"
        )
    return report(
        spark,
        read_as_feed_tables(
            Warehouse(spark, options.warehouse), _get_field_names(options)
        ),
    )


def _overview(options: Namespace) -> DataFrame:
    """Show each team's per-match metrics from the gold tables."""
    warehouse = Warehouse(get_session(options.master), options.warehouse)
    return build_match_overview(
        warehouse, "competition_id", "passes", "shots", "goals", "xg", *TEAM_METRICS
    )


def _list_reports(options: Namespace) -> str:
    """List the available reports with their descriptions."""
    return "\n".join(
        f"{name}: {inspect.getdoc(report)}" for name, report in sorted(REPORTS.items())
    )


def _instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


_OPTIONS = {
    "name": {
        "choices": sorted(REPORTS),
        "metavar": "NAME",
        "help": "one of those that 'reports' lists",
    },
    "--data": {"required": True, "help": "folder of Parquet feed tables"},
    "--catalog": {
        "required": True,
        "help": "JSON file or Parquet table of competitions and seasons",
    },
    "--raw": {"required": True, "help": "folder where the JSON files land"},
    "--warehouse": {"required": True, "help": "folder of the tables"},
    "--namespace": {"help": "also register the tables for SQL under this namespace"},
    "--matches-per-block": {
        "type": int,
        "help": "match ids per unit of rewrite in new tables; 1000 by default",
    },
    "--xg-field": {
        "default": FieldNames.xg,
        "help": "the field of a stored shot that holds its expected goals",
    },
    "--recipient-field": {
        "default": FieldNames.recipient,
        "help": "the field of a stored pass for its recipient",
    },
    "--competition": {
        "type": int,
        "action": "append",
        "help": "only this competition; can be repeated",
    },
    "--feeds": {
        "nargs": "*",
        "choices": FEEDS,
        "default": list(FEEDS),
        "help": "only these feeds",
    },
    "--force": {"action": "store_true", "help": "also redo what is already there"},
    "--gold": {"action": "store_true", "help": "also refresh the gold tables"},
    "--declared-fields-only": {
        "action": "store_true",
        "help": "do not search the files for new fields",
    },
    "--check-keys": {
        "action": "store_true",
        "help": "read each table back and fail if it holds a key twice",
    },
    "--since": {
        "type": _instant,
        "help": "only input rows written at or after this ISO time, UTC by default",
    },
    "--every": {
        "help": "keep running with this pause, such as '30 seconds'; by default stop when caught up"
    },
    "--files-per-batch": {
        "type": int,
        "help": "the most files of a feed that one batch takes",
    },
    "--output": {"help": "write the result to this new Parquet folder"},
}

_WAREHOUSE_OPTIONS = ("--warehouse", "--namespace", "--matches-per-block")
_FIELD_OPTIONS = ("--xg-field", "--recipient-field")
_COMMANDS = {
    "plan-fetch": (
        _plan_fetch,
        ("--catalog", "--raw", "--competition", "--force", "--output"),
    ),
    "load": (
        _load,
        (
            "--raw",
            *_WAREHOUSE_OPTIONS,
            "--competition",
            "--force",
            "--gold",
            *_FIELD_OPTIONS,
        ),
    ),
    "bronze": (
        _bronze,
        (
            "--raw",
            *_WAREHOUSE_OPTIONS,
            "--competition",
            "--force",
            "--feeds",
            "--declared-fields-only",
        ),
    ),
    "import-tables": (_import_tables, ("--data", *_WAREHOUSE_OPTIONS)),
    "silver": (
        _silver,
        (*_WAREHOUSE_OPTIONS, "--competition", "--since", "--check-keys"),
    ),
    "gold": (_gold, (*_WAREHOUSE_OPTIONS, "--since", *_FIELD_OPTIONS)),
    "features": (_features, _WAREHOUSE_OPTIONS),
    "stream": (
        _stream,
        (
            "--raw",
            *_WAREHOUSE_OPTIONS,
            "--feeds",
            "--every",
            "--files-per-batch",
            "--output",
        ),
    ),
    "inventory": (_inventory, ("--warehouse", "--output")),
    "overview": (_overview, ("--warehouse", "--output")),
    "report": (_report, ("name", "--data|--warehouse", *_FIELD_OPTIONS, "--output")),
    "reports": (_list_reports, ()),
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="pitchlake", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master; leave it out under spark-submit"
    )
    subparsers = parser.add_subparsers(
        title="commands", metavar="COMMAND", required=True
    )
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            if option in _OPTIONS:
                subparser.add_argument(option, **_OPTIONS[option])
            else:
                exclusive_group = subparser.add_mutually_exclusive_group(required=True)
                for flag in option.split("|"):
                    exclusive_group.add_argument(flag, help=_OPTIONS[flag]["help"])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv``, by default the process's command-line arguments, and run the selected command."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("pitchlake").setLevel(logging.INFO)
    result = options.run(options)
    if isinstance(result, DataFrame) and options.output:
        result.write.parquet(options.output)
    elif isinstance(result, DataFrame):
        result.show(40, truncate=60)
    elif isinstance(result, str):
        print(result)
    else:
        print(
            json.dumps(asdict(result) if is_dataclass(result) else result, default=str)
        )
