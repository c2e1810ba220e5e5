"""Serve reports from a single table loaded from the lake, bypassing the star schema."""

from collections.abc import Iterable, Mapping
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from shelfwatch.plans.load import LoadReport, load_serving_table
from shelfwatch.plans.reporting import Answer, run_report
from shelfwatch.plans.warehouse import Warehouse
from shelfwatch.session import run_concurrently

LOAD_SUMMARY_REPORTS = ("channel_summary", "keyword_mentions", "most_viewed")

ReportCall = tuple[str, Mapping[str, object]]


class ServingResult(NamedTuple):
    """The load report and a (name, result) pair per report, with the summary reports first."""

    load: LoadReport
    answers: list[tuple[str, Answer]]


def serve_reports_from_lake(
    warehouse: Warehouse,
    lake_path: str,
    as_of: datetime,
    calls: Iterable[ReportCall] = (),
    inventory: DataFrame | None = None,
) -> ServingResult:
    """Load the lake into the serving table, then run the summary reports and ``calls`` against it.

    No other warehouse table is required. Later calls to :func:`run_report` see the same rows.
    """
    load_report = load_serving_table(warehouse, lake_path, as_of, inventory=inventory)

    def run_call(name: str, parameters: Mapping[str, object]) -> tuple[str, Answer]:
        return name, run_report(
            warehouse, name, as_of, "serving_messages", **parameters
        )

    all_calls = [*((name, {}) for name in LOAD_SUMMARY_REPORTS), *calls]
    tasks = (partial(run_call, *call) for call in all_calls)
    return ServingResult(load_report, run_concurrently(warehouse.spark, *tasks))
