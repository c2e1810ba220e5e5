"""Staging transformations that clean raw messages for the marts.

Staging is also published as a view, so the logic is written as SQL expressions shared by the
DataFrame and view definitions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch import vocabulary
from shelfwatch.functions.text import DOTTED_I, KeywordRules, sql_text

# The name is validated before trimming, so a name containing only spaces passes and becomes ''.
_VALID_MESSAGE_PREDICATE = "message_id IS NOT NULL AND channel_name <> ''"


def _channel_type_sql(column: str, rules: KeywordRules) -> str:
    folded_name = f"lower(replace({column}, '{DOTTED_I}', 'i'))"
    when_clauses = []
    for label, keywords in rules.items():
        condition = " OR ".join(
            f"contains({folded_name}, {sql_text(keyword)})" for keyword in keywords
        )
        when_clauses.append(f"WHEN {condition} THEN {sql_text(label)}")
    return f"CASE {' '.join(when_clauses)} ELSE {sql_text(vocabulary.OTHER_CHANNEL_TYPE)} END"


def _staged_columns(rules: KeywordRules) -> list[str]:
    return [
        "message_id",
        "trim(channel_name) AS channel_name",
        "message_date",
        "coalesce(message_text, '') AS message_text",
        "coalesce(has_media, false) AS has_media",
        "image_path",
        *(
            f"coalesce({counter}, 0) AS {counter}"
            for counter in ("views", "forwards", "replies")
        ),
        "scraped_at",
        "coalesce(length(message_text), 0) AS message_length",
        f"{_channel_type_sql('channel_name', rules)} AS channel_type",
    ]


def channel_type(
    column: str = "channel_name", rules: KeywordRules = vocabulary.CHANNEL_TYPES
) -> Column:
    """Classify a channel by the first rule with a keyword in its name, defaulting to 'Other'."""
    return F.expr(_channel_type_sql(column, rules))


def filter_valid_messages(raw: DataFrame) -> DataFrame:
    """Return messages with a non-null id and a non-empty channel name."""
    return raw.filter(_VALID_MESSAGE_PREDICATE)


def stage_messages(
    raw: DataFrame, rules: KeywordRules = vocabulary.CHANNEL_TYPES
) -> DataFrame:
    """Keep valid messages, trim channel names, fill nulls, and add text length and channel type."""
    return filter_valid_messages(raw).selectExpr(*_staged_columns(rules))


def staging_view_sql(
    raw_table: str, rules: KeywordRules = vocabulary.CHANNEL_TYPES
) -> str:
    """Return the SQL equivalent of :func:`stage_messages` over the catalog table ``raw_table``."""
    return f"SELECT {', '.join(_staged_columns(rules))} FROM {raw_table} WHERE {_VALID_MESSAGE_PREDICATE}"


def filter_dated(messages: DataFrame) -> DataFrame:
    """Return messages with a non-null ``message_date``."""
    return messages.filter(F.col("message_date").isNotNull())
