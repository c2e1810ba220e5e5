"""Data quality checks. A check passes when no row violates it.

Row-level checks return a predicate that matches failing rows, so many checks can share one scan.
The other checks return the failing rows as a DataFrame.
"""

import operator
from collections import defaultdict
from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch import vocabulary
from shelfwatch.functions.dates import utc_literal
from shelfwatch.functions.text import sql_text
from shelfwatch.operators.joins import without_keys
from shelfwatch.session import checkpoint_table


class Check(NamedTuple):
    """A data quality rule applied to one column of a model."""

    model: str
    column_name: str
    rule: str


def _build_checks(model: str, **columns_by_rule: str) -> list[Check]:
    return [
        Check(model, column, rule)
        for rule, columns in columns_by_rule.items()
        for column in columns.split()
    ]


CHECKS = (
    *_build_checks(
        "stage_messages",
        not_null="message_id channel_name message_date has_media views forwards replies",
        unique="message_id",
    ),
    *_build_checks(
        "dim_channels",
        not_null="channel_key channel_name total_posts",
        unique="channel_key channel_name",
        accepted_values="channel_type",
    ),
    *_build_checks(
        "dim_dates", not_null="date_key date_full", unique="date_key date_full"
    ),
    *_build_checks(
        "fct_messages",
        not_null="message_key message_id views forwards has_media",
        unique="message_key",
        relationship="channel_key date_key",
        min_zero="views forwards",
        positive_views="views",
        no_future="message_date",
    ),
)

# Maps each foreign key of the message fact table to the dimension table it references.
DIMENSIONS = {"channel_key": "dim_channels", "date_key": "dim_dates"}

CHANNEL_TYPES = (*vocabulary.CHANNEL_TYPES, vocabulary.OTHER_CHANNEL_TYPE)


def check_not_null(column: str) -> Column:
    """Match rows where the column is null."""
    return F.col(column).isNull()


def check_range(column: str, min_value: float = 0) -> Column:
    """Match rows with a value below ``min_value``. Nulls pass."""
    return F.col(column) < min_value


def check_views(column: str = "views") -> Column:
    """Match messages with negative views. Zero passes."""
    return check_range(column)


def check_channel_types(column: str = "channel_type") -> Column:
    """Match channels whose type is not an accepted value. Nulls pass."""
    return ~F.col(column).isin(*CHANNEL_TYPES)


def check_no_future(as_of: datetime, column: str = "message_date") -> Column:
    """Match messages dated after the run time ``as_of``."""
    return F.col(column) > utc_literal(as_of)


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Return duplicate non-null values with their number of ``occurrences``."""
    grouped = df.filter(F.col(column).isNotNull()).groupBy(column)
    return grouped.agg(F.count("*").alias("occurrences")).filter(
        F.col("occurrences") > 1
    )


def check_relationship(
    child: DataFrame, column: str, parent: DataFrame, parent_key: str
) -> DataFrame:
    """Return child rows whose non-null foreign key ``column`` has no matching ``parent_key``.

    Distinct keys are checked first. In the common case that all match, the child rows are not
    shuffled or scanned again.
    """
    child_keys = child.select(column).dropna().distinct()
    orphan_keys = without_keys(
        child_keys, parent.select(F.col(parent_key).alias(column))
    )
    return child.join(checkpoint_table(orphan_keys), column, "left_semi").select(
        child.columns
    )


def message_check_failures(staged: DataFrame, as_of: datetime) -> DataFrame:
    """Return one row per message and failed check. Metric checks skip messages with a null date."""
    is_undated = check_not_null("message_date")
    predicates = {
        "null_date": is_undated,
        "future_date": check_no_future(as_of),
        "negative_views": ~is_undated & check_views(),
        "negative_forwards": ~is_undated & check_range("forwards"),
    }
    failures = _explode_failures(
        staged, [(F.lit(name), predicate) for name, predicate in predicates.items()]
    )
    output_cols = ["message_id", "channel_name", "message_date", "views", "forwards"]
    return failures.select(F.col("_check").alias("check_name"), *output_cols)


def _explode_failures(
    df: DataFrame, row_checks: Sequence[tuple[Column, Column]]
) -> DataFrame:
    """Explode each row into one row per failed check, labelled in ``_check``, in a single scan."""
    failures = df.filter(
        reduce(operator.or_, (predicate for _, predicate in row_checks))
    )
    labels = F.array(*(F.when(predicate, label) for label, predicate in row_checks))
    return failures.withColumn("_check", F.explode(labels)).filter(
        F.col("_check").isNotNull()
    )


def _check_label(check: Check) -> Column:
    field_exprs = (
        f"{sql_text(value)} AS {name}" for name, value in check._asdict().items()
    )
    return F.expr(f"struct({', '.join(field_exprs)})")


def find_failing_rows(
    models: Mapping[str, DataFrame], as_of: datetime, checks: Sequence[Check] = CHECKS
) -> DataFrame:
    """Return ``model``, ``column_name``, ``rule`` and the JSON ``failing_row`` for each failure.

    All row-level checks on a model share a single scan.
    """
    row_rules = {
        "not_null": check_not_null,
        "min_zero": check_range,
        "positive_views": check_views,
        "accepted_values": check_channel_types,
        "no_future": partial(check_no_future, as_of),
    }
    failure_dfs = []
    row_checks_by_model = defaultdict(list)
    for check in checks:
        df = models[check.model]
        column = check.column_name
        if check.rule == "unique":
            failure_dfs.append(
                check_unique(df, column).withColumn("_check", _check_label(check))
            )
        elif check.rule == "relationship":
            keys = df.select("message_id", column)
            orphans = check_relationship(
                keys, column, models[DIMENSIONS[column]], column
            )
            failure_dfs.append(orphans.withColumn("_check", _check_label(check)))
        else:
            # The fact table stores only the date, so timestamps are checked on the staging model.
            model = "stage_messages" if check.rule == "no_future" else check.model
            row_checks_by_model[model].append(
                (_check_label(check), row_rules[check.rule](column))
            )
    failure_dfs += [
        _explode_failures(models[model], row_checks)
        for model, row_checks in row_checks_by_model.items()
    ]
    return reduce(DataFrame.unionByName, map(_serialize_failures, failure_dfs))


def _serialize_failures(failures: DataFrame) -> DataFrame:
    row_struct = F.struct(*(name for name in failures.columns if name != "_check"))
    row_json = F.to_json(row_struct, {"ignoreNullFields": "false"})
    return failures.select("_check.*", row_json.alias("failing_row"))


def summarize_checks(
    failures: DataFrame, checks: Sequence[Check] = CHECKS
) -> DataFrame:
    """Summarize :func:`find_failing_rows` as a ``failures`` count and ``status`` per check."""
    all_checks = failures.sparkSession.range(1, numPartitions=1).select(
        F.inline(F.array(*map(_check_label, checks))), F.lit(0).alias("failed")
    )
    return (
        failures.select(*Check._fields, F.lit(1).alias("failed"))
        .unionByName(all_checks)
        .groupBy(*Check._fields)
        .agg(F.sum("failed").alias("failures"))
        .withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("fail"))
    )
