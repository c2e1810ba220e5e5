"""Default query parameters, and helpers for reading inputs and creating scratch warehouses."""

import uuid
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.functions.dates import utc_literal
from shelfwatch.models.detection import Detector
from shelfwatch.models.onnx_model import onnx_detector
from shelfwatch.operators.merges import to_serving_rows
from shelfwatch.operators.staging import stage_messages
from shelfwatch.plans.warehouse import Warehouse
from shelfwatch.session import run_concurrently, new_scratch_path
from shelfwatch.sources.dataset import read_table, table_path, table_size
from shelfwatch.sources.file_tree import num_tasks_for_size
from shelfwatch.streaming.runner import StreamOptions

RUN_TIME = datetime(2026, 4, 1)
TODAY = RUN_TIME.date()
LOAD_DAY = date(2026, 3, 30)
SNAPSHOT_TIMES = (
    datetime(2026, 3, 30, 18),
    datetime(2026, 3, 31, 6),
    datetime(2026, 3, 31, 18),
)
BACKFILL_AFTER = datetime(2026, 3, 1)
BACKFILL_BEFORE = datetime(2026, 3, 29)

# Models are trained on data before these cutoffs and score the rest.
MESSAGE_CUTOFF = date(2026, 3, 1)
PHOTO_CUTOFF = date(2026, 3, 25)

LINK_MARKER = "t.example/"
CHANNEL = "quelvora_pharma"
SEARCH_QUERY = "paracetamol"

# Sample calls to the report job. The last two are expected to be rejected.
REPORT_CALLS = (
    ("message_stats", {}),
    ("top_products", {"channel": "brindavo_cosmetics", "limit": 3}),
    ("channel_activity", {"channel": "Ostrevik_Medical", "days": 30}),
    (
        "search_messages",
        {"query": "CRE_M", "channel": "brindavo_cosmetics", "limit": 25},
    ),
    ("visual_overall", {}),
    ("visual_by_channel", {}),
    ("daily_trends", {"days": 14}),
    ("image_analysis", {}),
    ("channel_activity", {"channel": "no_such_channel", "days": 7}),
    ("top_products", {"limit": 51}),
)

# Standard reports to run after loading the serving table.
SERVING_CALLS = (
    ("message_stats", {}),
    ("top_products", {}),
    ("channel_activity", {"channel": CHANNEL}),
    ("search_messages", {"query": SEARCH_QUERY}),
    ("visual_overall", {}),
    ("visual_by_channel", {}),
    ("daily_trends", {}),
    ("image_analysis", {}),
)


def raw_messages(spark: SparkSession, dataset: str) -> DataFrame:
    """Read the dataset's raw message table."""
    return read_table(spark, dataset, "raw_messages")


def read_staged_messages(spark: SparkSession, dataset: str) -> DataFrame:
    """Read the dataset's messages and apply the staging transformation."""
    return stage_messages(raw_messages(spark, dataset))


def read_overlapping_batches(spark: SparkSession, dataset: str) -> list[DataFrame]:
    """Return two overlapping batches: records landed before ``LOAD_DAY``, then all records."""
    records_df = read_table(spark, dataset, "lake_records")
    return [
        records_df.filter(records_df["landed_at"] < utc_literal(LOAD_DAY)),
        records_df,
    ]


def load_dataset_detector(spark: SparkSession, dataset: str) -> Detector:
    """Load the dataset's pretrained ONNX detector, using the lowest model id if there are several."""
    model = read_table(spark, dataset, "detector_models").orderBy("model_id").first()
    if model is None:
        raise ValueError(f"{dataset} holds no network in detector_models")
    return onnx_detector(bytes(model.content), model.class_names)


def create_warehouse(spark: SparkSession, dataset: str, *seed_tables: str) -> Warehouse:
    """Create a scratch warehouse seeded with copies of the named dataset tables."""
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    copy_tasks = (
        partial(warehouse.adopt, name, table_path(dataset, name))
        for name in seed_tables
    )
    run_concurrently(spark, *copy_tasks)
    return warehouse


def create_serving_warehouse(spark: SparkSession, dataset: str) -> Warehouse:
    """Create a warehouse containing only a serving table loaded with the dataset's messages."""
    warehouse = create_warehouse(spark, dataset)
    warehouse.table("serving_messages").overwrite(
        to_serving_rows(raw_messages(spark, dataset))
    )
    return warehouse


def unique_database_name() -> str:
    """Generate a database name that is unique across runs."""
    return f"shelfwatch_{uuid.uuid4().hex}"


def catch_up_options(spark: SparkSession, dataset: str, table: str) -> StreamOptions:
    """Return options to stream all available data, with state partitions scaled to the table size."""
    return StreamOptions(
        state_partitions=num_tasks_for_size(spark, table_size(spark, dataset, table))
    )
