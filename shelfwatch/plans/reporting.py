"""Report job: run a predefined report against the warehouse with caller-supplied parameters.

Reports minimize I/O where the table layout allows. Date-range reports prune earlier partitions,
channel reports skip other channels' row groups, and top products uses precomputed aggregates.
"""

import logging
from collections.abc import Callable, Mapping
from datetime import date
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from shelfwatch import schemas
from shelfwatch.operators import image_reports, products, reports, search
from shelfwatch.plans.mentions import get_current_mention_sums
from shelfwatch.plans.warehouse import MENTION_SUM_TABLES, Warehouse
from shelfwatch.sources.tables import NULL_DAY_PARTITION, empty_dataframe
from shelfwatch.vocabulary import PRODUCTS

logger = logging.getLogger(__name__)

PARAMETER_TYPES = {
    "channel": str,
    "query": str,
    "days": int,
    "limit": int,
    "products": list,
}


class Stored(NamedTuple):
    """Report input: a warehouse and the name of its message table, ``source``."""

    warehouse: Warehouse
    source: str

    def messages(self) -> DataFrame:
        return self.warehouse.read(self.source)

    def messages_from(self, start_date: date) -> DataFrame:
        """Read messages from ``start_date`` onward, without listing or scanning other partitions."""
        table = self.warehouse.table(self.source)
        pointer = table.pointer()
        # Years after 9999 are prefixed with a plus sign, which sorts before every digit.
        partitions = [
            day
            for day in pointer.folders
            if day >= start_date.isoformat() or day[0] == "+"
        ]
        return table.read(set(partitions) - {NULL_DAY_PARTITION}, at=pointer)


class ReportSpec(NamedTuple):
    """A report's function, key column, and required and optional parameters.

    If ``of_one_channel`` is set, requesting a channel with no messages returns 'not_found'.
    """

    function: Callable[..., DataFrame]
    key: str | None = None
    required: tuple[str, ...] = ()
    optional: tuple[str, ...] = ()
    of_one_channel: bool = False


def _all_time_report(report_fn: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    return lambda stored, **parameters: report_fn(stored.messages(), **parameters)


def _period_report(report_fn: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    def wrapper(
        stored: Stored, today: date, days: int = 7, **parameters: object
    ) -> DataFrame:
        recent_df = stored.messages_from(reports.period_start(today, days))
        return report_fn(recent_df, today=today, days=days, **parameters)

    return wrapper


def _top_products(stored: Stored, **parameters: object) -> DataFrame:
    sums_df = get_current_mention_sums(
        stored.warehouse, parameters.get("products", PRODUCTS), stored.source
    )
    if sums_df is None:
        return products.top_products(stored.messages(), **parameters)
    return products.top_products_from_sums(sums_df, **parameters)


def _channel_activity(
    stored: Stored, channel: str | None = None, **period: object
) -> DataFrame:
    messages_df = stored.messages()
    if not channel:
        messages_df = messages_df.withColumn("channel_name", F.lit("all"))
        channel = "all"
    return reports.channel_activity(messages_df, channel, **period)


def _image_analysis(stored: Stored) -> DataFrame:
    table = stored.warehouse.table("image_detections")
    if table.exists():
        return image_reports.image_analysis(table.read())
    logger.warning("there is no detection table yet; run the image job first")
    return image_reports.image_analysis(
        empty_dataframe(table.spark, schemas.IMAGE_DETECTIONS)
    )


REPORTS = {
    "message_stats": ReportSpec(_all_time_report(reports.message_stats)),
    "top_products": ReportSpec(
        _top_products, "product", optional=("channel", "limit", "products")
    ),
    "channel_activity": ReportSpec(
        _channel_activity, "post_day", optional=("channel", "days"), of_one_channel=True
    ),
    "channel_daily_activity": ReportSpec(
        _period_report(reports.channel_daily_activity),
        "post_day",
        ("channel",),
        ("days",),
    ),
    "channel_activity_summary": ReportSpec(
        _all_time_report(reports.channel_activity_summary),
        "channel_name",
        required=("channel",),
        of_one_channel=True,
    ),
    "search_messages": ReportSpec(
        _all_time_report(search.search_messages),
        "message_id",
        ("query",),
        ("channel", "limit"),
    ),
    "visual_overall": ReportSpec(_all_time_report(reports.visual_overall)),
    "visual_by_channel": ReportSpec(
        _all_time_report(reports.visual_by_channel), "channel_name"
    ),
    "daily_trends": ReportSpec(
        _period_report(reports.daily_trends), "post_day", optional=("days",)
    ),
    "image_analysis": ReportSpec(_image_analysis, "category"),
    "channel_summary": ReportSpec(
        _all_time_report(reports.channel_summary), "channel_name"
    ),
    "keyword_mentions": ReportSpec(
        _all_time_report(products.keyword_mentions), "keyword"
    ),
    "most_viewed": ReportSpec(_all_time_report(search.most_viewed), "message_id"),
}


class Answer(NamedTuple):
    """A report's ordered ``rows``, or the ``reason`` the call was rejected."""

    status: Literal["ok", "invalid", "not_found"]
    rows: DataFrame | None = None
    reason: str | None = None


def run_report(
    warehouse: Warehouse,
    name: str,
    today: date,
    source: str | None = None,
    **parameters: object,
) -> Answer:
    """Run a read-only report against the latest committed state of the tables.

    Messages are read from ``source``, which defaults to the serving table and falls back to the raw
    table. Omitted or ``None`` parameters default to all channels, 7 days, 10 products and 20 search
    results. A malformed call returns 'invalid'; activity for an unknown channel returns 'not_found'.
    A missing warehouse raises ``FileNotFoundError``; a missing detection table only logs a warning.
    """
    stored = Stored(warehouse, source or warehouse.reported_messages())
    provided_params = {
        key: value for key, value in parameters.items() if value is not None
    }
    if stored.source not in MENTION_SUM_TABLES:
        return Answer("invalid", reason=f"{source!r} is no table of messages")
    if validation_error := _validate_report_call(name, provided_params):
        return Answer("invalid", reason=validation_error)
    spec = REPORTS[name]
    period = {"today": today} if "days" in spec.optional else {}
    try:
        report_df = spec.function(stored, **period, **provided_params)
    except ValueError as exc:
        return Answer("invalid", reason=str(exc))
    if spec.of_one_channel and provided_params.get("channel"):
        if reports.filter_by_channel(
            stored.messages(), provided_params["channel"]
        ).isEmpty():
            return Answer(
                "not_found",
                reason=f"there is no channel {provided_params['channel']!r}",
            )
    return Answer(
        "ok", report_df.orderBy("place") if "place" in report_df.columns else report_df
    )


def result_to_measures(spark: SparkSession, name: str, result: Answer) -> DataFrame:
    """Unpivot a report result to a common long-format schema so reports can share one table.

    Returns ``report``, ``status``, ``item``, ``measure`` and ``value``, with one row per input row
    and numeric column. A rejected call yields a single row with the last three columns null.
    """
    metadata_cols = [F.lit(name).alias("report"), F.lit(result.status).alias("status")]
    if result.rows is None:
        null_exprs = [
            "string(NULL) AS item",
            "string(NULL) AS measure",
            "double(NULL) AS value",
        ]
        return spark.range(1, numPartitions=1).select(
            *metadata_cols, *map(F.expr, null_exprs)
        )
    key = REPORTS[name].key
    measure_cols = [
        F.col(field.name).cast("double")
        for field in result.rows.schema
        if isinstance(field.dataType, NumericType) and field.name != key
    ]
    item_col = (F.col(key) if key else F.lit(None)).cast("string").alias("item")
    return result.rows.select(*metadata_cols, item_col, *measure_cols).unpivot(
        ["report", "status", "item"], None, "measure", "value"
    )


def _validate_report_call(
    name: str, provided_params: Mapping[str, object]
) -> str | None:
    if name not in REPORTS:
        return f"there is no report {name!r}"
    spec = REPORTS[name]
    for key, value in provided_params.items():
        if key not in (*spec.required, *spec.optional):
            return f"{name} takes no {key}"
        if type(value) is not PARAMETER_TYPES[key]:
            return f"{key} must be of type {PARAMETER_TYPES[key].__name__}"
    return next(
        (
            f"{name} needs a {key}"
            for key in spec.required
            if key not in provided_params
        ),
        None,
    )
