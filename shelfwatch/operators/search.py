"""Keyword search and most-viewed message rankings."""

import logging
from collections.abc import Sequence
from functools import reduce
from itertools import islice

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from shelfwatch.functions.text import fold_case, matches_search
from shelfwatch.operators.arguments import require_between
from shelfwatch.operators.ordering import top_per_group
from shelfwatch.operators.reports import filter_by_channel
from shelfwatch.session import checkpoint

logger = logging.getLogger(__name__)

DEFAULT_RESULT_LIMIT = 20
MAX_RESULTS = 100
PREVIEW_LENGTH = 50
REQUESTS_PER_SCAN = 256


def _order_by_views_desc() -> list[Column]:
    return [F.desc_nulls_last("views"), F.asc("message_id")]


def _top_by_views(messages: DataFrame, limit: int) -> DataFrame:
    """Rank the top ``limit`` messages by views.

    Each task applies the limit first, so the unpartitioned window sees at most ``limit`` rows.
    """
    top_messages = messages.orderBy(*_order_by_views_desc()).limit(limit)
    return top_messages.withColumn(
        "place", F.row_number().over(Window.orderBy(*_order_by_views_desc()))
    )


def match_keyword(raw: DataFrame, query: str, channel: str | None = None) -> DataFrame:
    """Return messages containing the query, ignoring ASCII case; ``%`` and ``_`` are wildcards."""
    folded_text, (folded_query,) = fold_case(F.col("message_text"), [query])
    return filter_by_channel(raw, channel).filter(
        matches_search(folded_text, folded_query)
    )


def search_messages(
    raw: DataFrame,
    query: str,
    channel: str | None = None,
    limit: int = DEFAULT_RESULT_LIMIT,
) -> DataFrame:
    """Return the most-viewed matches from :func:`match_keyword`.

    ``total_results`` is the number of rows returned, after applying ``limit``.
    """
    if not query:
        raise ValueError("query must not be empty")
    require_between("limit", limit, 1, MAX_RESULTS)
    return _top_by_views(match_keyword(raw, query, channel), limit).select(
        "message_id",
        "place",
        "channel_name",
        "message_date",
        "message_text",
        "views",
        F.max("place").over(Window.partitionBy()).alias("total_results"),
    )


def most_viewed(raw: DataFrame, limit: int = 5) -> DataFrame:
    """Return the most-viewed messages with non-empty text, each with a short text preview."""
    text = F.col("message_text")
    truncated_text = F.concat(F.substring(text, 1, PREVIEW_LENGTH), F.lit("..."))
    preview = F.when(F.length(text) > PREVIEW_LENGTH, truncated_text).otherwise(text)
    return _top_by_views(raw.filter(text != ""), limit).select(
        "message_id", "place", "channel_name", preview.alias("preview"), "views"
    )


def _request_validation_error() -> Column:
    error = F.when(F.coalesce("query_text", F.lit("")) == "", "empty_query")
    return error.when(
        ~F.col("max_results").between(1, MAX_RESULTS), "limit_out_of_range"
    )


def invalid_requests(requests: DataFrame) -> DataFrame:
    """Return the search requests that fail validation, with the reason in ``problem``."""
    return requests.withColumn("problem", _request_validation_error()).filter(
        F.col("problem").isNotNull()
    )


def search_batch(raw: DataFrame, requests: DataFrame) -> DataFrame:
    """Run saved searches in batches, with the same matching and ranking as :func:`search_messages`.

    Each batch of ``REQUESTS_PER_SCAN`` requests is inlined as literal patterns in a single scan, so
    message text is never shuffled or joined to requests. Invalid requests are logged and skipped.
    """
    invalid = invalid_requests(requests).select("request_id", "problem")
    for request in invalid.toLocalIterator():
        logger.warning(
            "search request %s is invalid: %s", request.request_id, request.problem
        )
    valid = requests.filter(_request_validation_error().isNull()).fillna(
        {"max_results": DEFAULT_RESULT_LIMIT}
    )
    request_iter = valid.toLocalIterator()
    batch_results = []
    while (
        len(batch := list(islice(request_iter, REQUESTS_PER_SCAN))) == REQUESTS_PER_SCAN
    ):
        batch_results.append(checkpoint(_run_search_requests(raw, batch)))
    return reduce(
        DataFrame.unionByName, batch_results, _run_search_requests(raw, batch)
    )


def _run_search_requests(raw: DataFrame, requests: Sequence[Row]) -> DataFrame:
    text, queries = fold_case(
        F.col("message_text"), [request.query_text for request in requests]
    )
    predicates = []
    for request, query in zip(requests, queries):
        predicate = matches_search(F.col("_text"), query)
        if request.channel_name:
            predicate = (F.col("channel_name") == request.channel_name) & predicate
        predicates.append(predicate)
    output_columns = ["message_id", "channel_name", "message_date", "views"]
    match_flags = F.posexplode(F.array(*predicates).cast("array<boolean>"))
    matches = (
        raw.select(*output_columns, text.alias("_text"))
        .select(*output_columns, match_flags.alias("_request", "_matches"))
        .filter("_matches")
    )

    def get_request_field(field: str) -> Column:
        values = F.lit([request[field] for request in requests]).cast("array<bigint>")
        return values[F.col("_request")]

    return (
        top_per_group(matches, ["_request"], _order_by_views_desc(), MAX_RESULTS)
        .filter(F.col("place") <= get_request_field("max_results"))
        .select(
            get_request_field("request_id").alias("request_id"),
            "place",
            *output_columns,
        )
    )
