"""Run the library's jobs and queries. Inputs other than the lake and the photos are Parquet."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime, timezone
from functools import reduce
from pathlib import Path
from pkgutil import resolve_name

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch import schemas
from shelfwatch.functions.detections import DEFAULT_THRESHOLD, ImageRules
from shelfwatch.models import detection
from shelfwatch.models.onnx_model import onnx_detector
from shelfwatch.operators.collection import LINK_MARKER
from shelfwatch.plans import (
    checks,
    collect,
    enrich,
    load,
    refresh,
    reporting,
    transform,
)
from shelfwatch.plans.counters import refresh_post_counters
from shelfwatch.plans.export import export_messages
from shelfwatch.plans.mentions import refresh_product_mentions
from shelfwatch.plans.serving import serve_reports_from_lake
from shelfwatch.plans.warehouse import MENTION_SUM_TABLES, Warehouse
from shelfwatch.queries.index import all_queries
from shelfwatch.session import build_session
from shelfwatch.sources.database import Connection
from shelfwatch.sources.dataset import TABLES
from shelfwatch.sources.manifests import Manifests
from shelfwatch.sources.notifications import stream_notifications
from shelfwatch.sources.photos import Photos
from shelfwatch.streaming.ingest import ingest_incremental
from shelfwatch.streaming.runner import StreamOptions
from shelfwatch.vocabulary import PRODUCTS

Arguments = argparse.Namespace

ROWS_SHOWN = 50

OPTIONS = {
    "warehouse": {"required": True, "help": "folder of the stored tables"},
    "lake": {"required": True, "help": "root of the JSON lake"},
    "photos": {"required": True, "help": "folder that holds images/<channel>/<id>.jpg"},
    "lists": {"required": True, "help": "table of channel lists"},
    "posts": {"required": True, "help": "table of fetched posts"},
    "detected": {"help": "table of an outside detector's outputs"},
    "network": {"type": Path, "help": "ONNX file of a detection network"},
    "classes": {"type": Path, "help": "the network's class names, one per line"},
    "decoder": {
        "type": resolve_name,
        "help": "module:function from a file's bytes to RGB pixels",
    },
    "threshold": {
        "type": float,
        "default": DEFAULT_THRESHOLD,
        "help": "least confidence",
    },
    "skip-scored": {
        "action": "store_true",
        "help": "leave out photos that are already loaded",
    },
    "inventory": {"help": "table of the folder's files, which is then not listed"},
    "limit": {"type": int, "help": "posts per channel, or rows of a report"},
    "report": {"required": True, "choices": reporting.REPORTS, "help": "the report"},
    "channel": {"help": "report on this channel only"},
    "days": {"type": int, "help": "length of a report's period"},
    "query": {"help": "what to search for"},
    "messages": {
        "choices": MENTION_SUM_TABLES,
        "help": "table to read, or else the first that exists",
    },
    "products": {"nargs": "+", "help": "the products to count, if not the usual ones"},
    "events": {
        "help": "folder to which the store's notifications of new objects are delivered"
    },
    "prefix": {
        "default": "",
        "help": "the lake's root within the bucket that sends the events",
    },
    "manifests": {
        "action": "store_true",
        "help": "take notice of files from the lake's manifests",
    },
    "link-marker": {
        "default": LINK_MARKER,
        "help": "what precedes a channel's name in a link",
    },
    "as-of": {
        "type": datetime.fromisoformat,
        "help": "the run's time in UTC; by default now",
    },
    "day": {"help": "load only this day's folder"},
    "every": {"help": "keep running, with a batch this often, such as '1 minute'"},
    "database": {"default": "shelfwatch", "help": "catalog database to publish in"},
    "url": {"required": True, "help": "JDBC address"},
    "table": {"required": True, "help": "name of the table"},
    "source": {"required": True, "help": "existing Parquet file or folder"},
    "name": {
        "required": True,
        "choices": all_queries(),
        "metavar": "NAME",
        "help": "the query",
    },
    "dataset": {"required": True, "help": "folder with one <table>.parquet per input"},
    "output": {
        "help": "new folder for the result as Parquet; without it the first rows are shown"
    },
}


def _read(spark: SparkSession, path: str, table: str) -> DataFrame:
    return spark.read.schema(TABLES[table]).parquet(path)


def _read_inventory(spark: SparkSession, args: Arguments) -> DataFrame | None:
    return (
        spark.read.schema(schemas.INVENTORY).parquet(args.inventory)
        if args.inventory
        else None
    )


def _build_scoring_config(
    spark: SparkSession, args: Arguments
) -> enrich.PhotoScoringConfig:
    if args.detected:
        detector = detection.recorded_detector(
            _read(spark, args.detected, "detector_outputs")
        )
    elif args.network and args.classes:
        classes = args.classes.read_text(encoding="utf-8").splitlines()
        detector = onnx_detector(args.network.read_bytes(), classes, args.threshold)
    else:
        raise SystemExit("give either --detected, or --network and --classes")
    inventory = _read_inventory(spark, args)
    return enrich.PhotoScoringConfig(
        args.photos, detector, args.skip_scored, inventory, args.decoder
    )


def _show(df: DataFrame) -> None:
    df.show(ROWS_SHOWN, truncate=60)


def _write_or_show(df: DataFrame, args: Arguments) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        _show(df)


def _collect(spark: SparkSession, args: Arguments) -> None:
    """Land the latest posts from the listed channels in the lake."""
    collect.collect_channels(
        _read(spark, args.lists, "channel_lists"),
        _read(spark, args.posts, "source_posts"),
        Photos.in_folder(spark, args.photos).files,
        args.lake,
        args.limit,
        args.link_marker,
    )


def _snapshot(spark: SparkSession, args: Arguments) -> None:
    """Write each channel's latest posts to the lake partition for the run date."""
    posts = _read(spark, args.posts, "source_posts")
    collect.snapshot_channels(posts, args.lake, args.as_of, args.limit)


def _cycle(spark: SparkSession, args: Arguments) -> None:
    """Take a snapshot and load its new posts and updated counters into the raw table."""
    warehouse = Warehouse(spark, args.warehouse)
    posts = _read(spark, args.posts, "source_posts")
    refresh_post_counters(warehouse, posts, args.lake, args.as_of, args.limit)


def _import_table(spark: SparkSession, args: Arguments) -> None:
    """Initialize raw_messages or image_detections from a copy of existing Parquet data."""
    Warehouse(spark, args.warehouse).adopt(args.table, args.source)


def _load(spark: SparkSession, args: Arguments) -> None:
    """Upsert the whole lake, or a single day's partition, into the raw table."""
    warehouse = Warehouse(spark, args.warehouse)
    inventory = _read_inventory(spark, args)
    report = load.load_messages(
        warehouse, args.lake, args.as_of, args.day, inventory=inventory
    )
    _show(report.rows_per_channel)


def _load_serving(spark: SparkSession, args: Arguments) -> None:
    """Recursively load lake files into the serving table and print summary reports."""
    warehouse = Warehouse(spark, args.warehouse)
    inventory = _read_inventory(spark, args)
    serving_result = serve_reports_from_lake(
        warehouse, args.lake, args.as_of, inventory=inventory
    )
    for name, response in serving_result.answers:
        print(name)
        _show(response.rows)


def _ingest(spark: SparkSession, args: Arguments) -> None:
    """Upsert only the lake files that haven't been loaded yet."""
    streams = (
        [stream_notifications(spark, args.events, args.prefix)] if args.events else []
    )
    streams += [Manifests(spark, args.lake).stream()] if args.manifests else []
    ingest_incremental(
        Warehouse(spark, args.warehouse),
        args.lake,
        options=StreamOptions(every=args.every),
        notifications=reduce(DataFrame.union, streams) if streams else None,
        inventory=_read_inventory(spark, args),
    ).awaitTermination()


def _build_mention_counts(spark: SparkSession, args: Arguments) -> None:
    """Materialize product mention counts. Subsequent loads keep them up to date."""
    warehouse = Warehouse(spark, args.warehouse)
    source_table = args.messages or warehouse.reported_messages()
    refresh_product_mentions(warehouse, args.products, source_table)


def _enrich(spark: SparkSession, args: Arguments) -> None:
    """Classify stored photos using a model or precomputed detections, and load the results."""
    warehouse = Warehouse(spark, args.warehouse)
    rules = ImageRules(args.threshold)
    scoring_config = _build_scoring_config(spark, args)
    enrich.enrich_photo_store(
        warehouse, scoring_config, warehouse.exports, args.as_of, rules
    )


def _build(spark: SparkSession, args: Arguments) -> None:
    """Rebuild and publish the star schema."""
    warehouse = Warehouse(spark, args.warehouse)
    database = transform.build_star_schema(warehouse, args.database, args.as_of)
    _show(transform.describe_models(database))


def _update(spark: SparkSession, args: Arguments) -> None:
    """Incrementally refresh the marts for the days changed by loads."""
    transform.refresh_marts(Warehouse(spark, args.warehouse), args.as_of)


def _publish(spark: SparkSession, args: Arguments) -> None:
    """Register the warehouse tables in the SQL catalog. Subsequent loads keep them up to date."""
    Warehouse(spark, args.warehouse).publish(args.database)


def _report(spark: SparkSession, args: Arguments) -> None:
    """Run a report against the warehouse; exit with status 1 if the request is rejected."""
    params = {name: getattr(args, name) for name in reporting.PARAMETER_TYPES}
    warehouse = Warehouse(spark, args.warehouse)
    response = reporting.run_report(
        warehouse, args.report, args.as_of, args.messages, **params
    )
    if response.rows is None:
        raise SystemExit(response.reason)
    _write_or_show(response.rows, args)


def _check(spark: SparkSession, args: Arguments) -> None:
    """Run the data quality checks; exit with status 1 if any fail."""
    warehouse = Warehouse(spark, args.warehouse)
    report = checks.run_checks(
        warehouse.models(), args.as_of, warehouse.table("check_failures")
    )
    _show(report.results.orderBy(F.desc("failures"), "model", "column_name", "rule"))
    if not report.passed:
        raise SystemExit(f"{len(report.failed)} checks failed")


def _refresh(spark: SparkSession, args: Arguments) -> None:
    """Run the daily pipeline: load, enrich, rebuild and check."""
    if args.photos:
        images = _build_scoring_config(spark, args)
    else:
        images = (
            _read(spark, args.detected, "detector_outputs") if args.detected else None
        )
    warehouse = Warehouse(spark, args.warehouse)
    rules = ImageRules(args.threshold)
    totals = refresh.refresh_warehouse(
        warehouse, args.lake, images, args.database, args.as_of, rules, args.day
    )
    _show(totals)


def _export(spark: SparkSession, args: Arguments) -> None:
    """Upsert the raw table into a SQL database."""
    raw_messages = Warehouse(spark, args.warehouse).read("raw_messages")
    _show(export_messages(raw_messages, Connection(args.url), args.table).totals)


def _query(spark: SparkSession, args: Arguments) -> None:
    """Run one of the named queries on a dataset."""
    _write_or_show(all_queries()[args.name](spark, args.dataset), args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shelfwatch", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, options: str, **defaults: object
    ) -> None:
        """Register a subcommand. A '?' suffix makes a normally required option optional."""
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in options.split():
            overrides = {"required": False} if option.endswith("?") else {}
            option = option.removesuffix("?")
            subparser.add_argument(f"--{option}", **OPTIONS[option] | overrides)
        subparser.set_defaults(
            run=handler, as_of=datetime.now(timezone.utc), **defaults
        )

    scoring_options = "detected network classes decoder threshold skip-scored inventory"
    report_options = " ".join(reporting.PARAMETER_TYPES)
    add_command(
        "collect",
        _collect,
        "lists posts photos lake limit link-marker",
        limit=collect.DEFAULT_COLLECT_LIMIT,
    )
    add_command(
        "snapshot",
        _snapshot,
        "posts lake limit as-of",
        limit=collect.DEFAULT_SNAPSHOT_LIMIT,
    )
    add_command(
        "cycle",
        _cycle,
        "posts lake warehouse limit as-of",
        limit=collect.DEFAULT_SNAPSHOT_LIMIT,
    )
    add_command("adopt", _import_table, "warehouse table source")
    add_command("load", _load, "lake warehouse day inventory as-of")
    add_command("load-serving", _load_serving, "lake warehouse inventory as-of")
    add_command(
        "ingest", _ingest, "lake warehouse every events prefix manifests inventory"
    )
    add_command(
        "mentions",
        _build_mention_counts,
        "warehouse products messages",
        products=PRODUCTS,
    )
    add_command("enrich", _enrich, f"photos warehouse {scoring_options} as-of")
    add_command("build", _build, "warehouse database as-of")
    add_command("update", _update, "warehouse as-of")
    add_command("publish", _publish, "warehouse database")
    add_command(
        "report", _report, f"warehouse report {report_options} messages as-of output"
    )
    add_command("check", _check, "warehouse as-of")
    add_command(
        "refresh",
        _refresh,
        f"lake warehouse day photos? {scoring_options} database as-of",
    )
    add_command("export", _export, "warehouse url table")
    add_command("query", _query, "name dataset output")
    subparsers.add_parser("list", help="List the named queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: the command line) and run the selected command."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in all_queries().items():
            print(f"{name:32}{inspect.getdoc(query).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    args.run(SparkSession.getActiveSession() or build_session(), args)
