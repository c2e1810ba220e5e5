"""Data quality jobs that run checks and store the failing rows."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.operators import quality
from shelfwatch.operators.quality import CHECKS, Check
from shelfwatch.sources.tables import Table

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class CheckReport:
    """Outcome of a run: ``results`` has one row per check and ``failed`` lists the failed checks."""

    results: DataFrame
    failed: list[Check]

    @property
    def passed(self) -> bool:
        return not self.failed


def run_checks(
    models: Mapping[str, DataFrame],
    as_of: datetime,
    failures_table: Table,
    checks: Sequence[Check] = CHECKS,
) -> CheckReport:
    """Run all checks in one job and overwrite ``failures_table`` with the failing rows."""
    missing_models = sorted({check.model for check in checks} - set(models))
    if missing_models:
        raise ValueError(
            f"can't check {', '.join(missing_models)} before the star schema is built"
        )
    failures_table.overwrite(quality.find_failing_rows(models, as_of, checks))
    results = quality.summarize_checks(failures_table.read(), checks)
    failures = (
        results.filter(F.col("status") == "fail")
        .select(*Check._fields, "failures")
        .collect()
    )
    for *check, count in failures:
        logger.warning("check failed on %s.%s (%s): %d rows", *check, count)
    return CheckReport(results, sorted(Check(*check) for *check, _ in failures))


def store_message_failures(
    staged: DataFrame, as_of: datetime, failures_table: Table
) -> DataFrame:
    """Store and return the messages that fail a row-level check, clustered by check name."""
    failures = quality.message_check_failures(staged, as_of)
    failures_table.overwrite(
        failures.hint("rebalance", "check_name").sortWithinPartitions("check_name")
    )
    return failures_table.read()
